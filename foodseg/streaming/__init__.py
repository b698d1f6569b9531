"""Structured Streaming jobs over the product change feed."""

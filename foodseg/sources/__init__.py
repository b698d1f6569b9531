"""Sources and sinks: parquet catalog tables and tab-separated files."""

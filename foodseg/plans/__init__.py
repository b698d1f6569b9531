"""Jobs: each takes a SparkSession and the folder of catalog tables and returns a DataFrame."""

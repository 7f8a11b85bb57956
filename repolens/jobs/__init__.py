"""Runnable jobs: each takes a SparkSession and the folder holding the feed tables
(``<name>.parquet``) and returns the query's result as a DataFrame."""

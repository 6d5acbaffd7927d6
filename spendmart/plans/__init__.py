"""Batch jobs. Each takes a SparkSession and a source and returns its result as a DataFrame."""

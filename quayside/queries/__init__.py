"""Predefined reports and jobs. Each takes a SparkSession and a directory of Parquet tables."""

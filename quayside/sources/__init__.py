"""Readers for CSV files, JSON APIs and SQL databases."""

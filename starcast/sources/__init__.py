"""Readers and writers: Parquet tables, CSV and JSON feeds, predictions and stored tables."""

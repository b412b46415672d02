"""Readers and writers: parquet tables, CSV files and CSV export lines."""

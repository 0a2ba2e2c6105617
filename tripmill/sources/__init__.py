"""Readers for published files, CSV text, Parquet lakes and plain tables."""

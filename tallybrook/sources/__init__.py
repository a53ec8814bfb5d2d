"""Data sources: Parquet tables, CSV folders and message topics."""

"""Readers and writers: CSV files, Parquet tables, the bus capture."""

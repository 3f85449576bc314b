"""Readers and writers: the Parquet rating tables, delimited text sources, reports."""

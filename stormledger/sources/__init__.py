"""Readers and writers: Parquet, delimited text, report folders, stores and databases."""

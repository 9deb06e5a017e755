"""Readers and writers: CSV, Parquet datasets, catalog tables and relational databases."""

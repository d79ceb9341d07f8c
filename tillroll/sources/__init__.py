"""Readers and writers: raw tables, CSV and Parquet files, named tables."""

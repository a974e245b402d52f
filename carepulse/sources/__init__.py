"""Readers and writers: Parquet tables, landed CSV files and ZIP archives."""

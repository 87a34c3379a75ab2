"""Readers: Parquet tables and lake batches, delimited text, JSON, text lines, JDBC and landing files."""

"""Readers and writers for text files, Parquet tables and state persisted between runs."""

"""Readers and writers for Parquet tables, text files, sorted output directories and stored tables."""

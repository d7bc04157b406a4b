"""Readers and writers: delimited dumps, ORC folders, catalog tables and versioned Parquet folders."""

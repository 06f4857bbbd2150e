"""Readers and writers: parquet tables, text logs, CSV, partitioned and versioned tables."""

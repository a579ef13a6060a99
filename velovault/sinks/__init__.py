"""Versioned Parquet tables, partitioned document folders and CSV output."""

"""Readers for landing tables, CSV files, zip archives and feed folders."""

"""Readers and writers for delimited files, Parquet tables, reports and fitted state."""

"""Readers and writers for CSV feeds and uploads, CSV exports, SQL databases and Parquet tables."""

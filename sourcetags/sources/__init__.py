"""Readers and writers: Parquet tables, CSV extracts, JSON API pages, catalog files."""

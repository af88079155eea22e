"""Readers and writers: Parquet tables, ZIP archives of JSON lines, stored article tables."""

"""Readers and writers: landed records, Parquet tables, bronze JSON files, models."""

"""Readers and writers: Parquet tables, raw CSV uploads, split folders, models."""

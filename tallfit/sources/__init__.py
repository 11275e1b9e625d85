"""Readers and writers: Parquet tables, text point files, binary point files, model tables."""

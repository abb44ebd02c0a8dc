"""Readers and writers for the JSON feed, Parquet tables and the shared working directory."""

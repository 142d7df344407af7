"""Readers and writers for staged files, CSV, Parquet, catalog tables and scratch storage."""

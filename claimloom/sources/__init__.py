"""Readers and writers for archives, fixed-width feeds, lookups, Parquet tables and databases."""

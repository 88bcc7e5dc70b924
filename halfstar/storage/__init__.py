"""Parquet storage: scratch tables that truncate lineage, and published tables for consumers."""

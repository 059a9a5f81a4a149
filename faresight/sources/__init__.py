"""Readers: stored tables, typed CSV/Parquet scans, monthly files, JSON bodies."""

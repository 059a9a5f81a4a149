"""Relational building blocks: lookups, deduplication, windows, unions, top-k."""

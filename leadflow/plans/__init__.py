"""Queries, marts and reports: each takes (spark, base_dir, ...) and returns a DataFrame."""

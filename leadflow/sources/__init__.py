"""Readers and writers: warehouse-style tables, all-string sheets, published datasets."""

"""Structured Streaming jobs: call ingest, daily call counts, status audit merge, current status."""

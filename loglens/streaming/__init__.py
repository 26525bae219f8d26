"""Structured Streaming versions of the ingest and reports."""

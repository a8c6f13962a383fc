"""Incremental ingest of order export files with Structured Streaming."""

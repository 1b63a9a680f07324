"""Incremental bronze ingest with Structured Streaming."""

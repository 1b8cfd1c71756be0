"""Continuous ingest of incident feeds with Structured Streaming."""

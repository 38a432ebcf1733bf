"""Continuous ingestion of delivered archives with Structured Streaming."""

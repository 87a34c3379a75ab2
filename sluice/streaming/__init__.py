"""Structured Streaming forms of the landing ingestion and of request scoring."""

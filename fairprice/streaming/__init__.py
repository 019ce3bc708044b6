"""Structured Streaming versions of ingestion and detection."""

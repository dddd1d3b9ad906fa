"""Structured Streaming ingestion and continuous report maintenance."""

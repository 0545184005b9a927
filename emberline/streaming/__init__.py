"""Structured Streaming ingestion and monitoring jobs."""

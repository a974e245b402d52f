"""Structured Streaming versions of the daily, gold and ingestion jobs."""

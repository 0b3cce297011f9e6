"""Structured Streaming jobs: file-arrival ingestion and continuous dedup."""

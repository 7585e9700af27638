"""Structured Streaming jobs: lead ingestion, request-feed views and
incremental cleaning."""

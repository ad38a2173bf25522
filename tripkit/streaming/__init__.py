"""Structured Streaming jobs: file ingest, change-log drains and a running zone summary."""

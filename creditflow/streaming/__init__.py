"""Structured Streaming jobs: keyed revisions and file-arrival ingestion."""

"""Structured Streaming jobs: feed landing, running aggregates, deduplication and late-data reports."""

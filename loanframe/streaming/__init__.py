"""Structured Streaming jobs: incremental cleaning, application scoring, hourly counts."""

"""Structured Streaming jobs: the summary pipeline and the message ingest."""

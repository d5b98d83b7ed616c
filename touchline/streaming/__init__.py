"""Structured Streaming jobs: exactly-once ingest and live current state."""

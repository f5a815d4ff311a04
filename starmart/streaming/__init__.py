"""Structured Streaming jobs: continuous ingestion of sales drops and daily revenue that closes days."""

"""Structured Streaming jobs: file ingestion and continuously maintained revenue."""

"""Structured Streaming jobs: topic ingest with dead-lettering and continuous models."""

"""Structured Streaming jobs: saves, session effort and document ingest kept current."""

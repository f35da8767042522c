"""Structured Streaming jobs: ingest into stores and keep results current."""

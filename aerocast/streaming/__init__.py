"""Structured Streaming jobs: incremental fact refresh and streaming staging ingest."""

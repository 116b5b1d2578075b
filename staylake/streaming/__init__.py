"""Continuous ingest of landed listing files (Structured Streaming)."""

"""Incremental jobs over folders that keep receiving files (Structured Streaming)."""

"""Incremental versions of the reports over arriving rows (Structured Streaming)."""

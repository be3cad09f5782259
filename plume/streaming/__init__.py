"""Structured Streaming jobs: the same operators as batch, on streams of files."""

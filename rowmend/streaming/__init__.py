"""Structured Streaming jobs that validate and repair incoming records and files."""

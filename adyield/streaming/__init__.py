"""Structured Streaming jobs that keep the staged tables and the report current."""

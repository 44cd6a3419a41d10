"""Structured Streaming jobs that keep marts and monitors current as rows land."""

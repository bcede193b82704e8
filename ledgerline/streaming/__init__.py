"""Structured Streaming jobs that keep the served tables current."""

"""Readers for topic tables, console load lines and API request logs."""

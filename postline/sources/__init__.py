"""Readers for tables, topic logs and landing folders, and the sinks jobs write to."""

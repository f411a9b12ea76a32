"""Structured Streaming jobs over landing folders of clickstream exports."""

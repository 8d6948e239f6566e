"""Structured Streaming jobs for the live feed and incoming files."""

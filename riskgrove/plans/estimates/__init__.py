"""Approximate queries with bounded error."""

"""Validating, loading and profiling transactions."""

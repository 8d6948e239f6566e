"""Streaming and merge jobs that update tables incrementally instead of recomputing them."""

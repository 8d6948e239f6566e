"""Batch screening pipeline that reads transactions and publishes alerts."""

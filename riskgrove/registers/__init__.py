"""Persistent tables that deliveries are merged into: profiles, alerts, verdicts and models.

A merge writes only the changed rows, as one new store version. Merges are atomic and idempotent:
an interrupted merge is invisible to readers, and a repeated merge changes nothing.
"""

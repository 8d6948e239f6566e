"""Scores, risk levels and reports from the production model."""

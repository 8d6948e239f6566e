"""Evaluation of scores and alerts against labels and verdicts."""

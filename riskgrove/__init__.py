"""Spark jobs that screen payment customers for anomalous behaviour."""

from riskgrove.config import ScreeningConfig

__all__ = ["ScreeningConfig"]

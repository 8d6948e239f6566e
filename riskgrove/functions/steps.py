"""Conversions for the payment system's hourly time steps, which are numbered from 1."""

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

STEP_ORIGIN = datetime(2025, 3, 1, tzinfo=timezone.utc)
STEPS_PER_DAY = 24
STEPS_PER_WEEK = 168
_MICROS_PER_STEP = 3_600_000_000


def period_no(steps_per_period: int, step: str = "step") -> Column:
    """Return the 1-based number of the period that contains ``step``."""
    return F.expr(f"int(floor((bigint({step}) - 1) / {steps_per_period}) + 1)")


def day_no() -> Column:
    """Return the day number of a transaction's step."""
    return period_no(STEPS_PER_DAY).alias("day_no")


def week_no() -> Column:
    """Return the week number of a transaction's step."""
    return period_no(STEPS_PER_WEEK).alias("week_no")


def timestamp_to_step(timestamp: str, origin: datetime = STEP_ORIGIN) -> Column:
    """Return the first step that ends at or after ``timestamp``, regardless of the session time zone."""
    elapsed = f"unix_micros({timestamp}) - {int(origin.timestamp()) * 1_000_000}"
    return F.expr(f"ceil(({elapsed}) / {_MICROS_PER_STEP})")

"""Derive investigator verdicts from reviews that may be duplicated, undated or misspelled."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskgrove.schema import CUSTOMER

VERDICTS = ("FRAUD", "CLEARED", "OPEN")
# The pattern is case-insensitive for ASCII only; upper() would also map some non-ASCII letters to ASCII.
_VERDICT_PATTERN = rf"(?i)\A *(?:{'|'.join(VERDICTS)}) *\z"


def _is_valid_review() -> Column:
    return (
        F.isnotnull(CUSTOMER)
        & F.isnotnull("verdict")
        & F.col("verdict").rlike(_VERDICT_PATTERN)
    )


def find_invalid_reviews(reviews: DataFrame) -> DataFrame:
    """Return reviews with a null customer or a null or unknown verdict."""
    return reviews.filter(~_is_valid_review())


def latest_verdicts(candidates: DataFrame) -> DataFrame:
    """Keep the latest record per customer (null timestamps sort earliest) and sum ``n_reviews``."""
    latest = F.max(F.struct("reviewed_at", "review_id", "verdict", "note")).alias(
        "latest"
    )
    aggregated = candidates.groupBy(CUSTOMER).agg(
        latest, F.sum("n_reviews").alias("n_reviews")
    )
    return aggregated.select(CUSTOMER, "latest.*", "n_reviews")


def current_verdicts(reviews: DataFrame) -> DataFrame:
    """Deduplicate valid reviews and return each customer's latest review and review count."""
    valid_reviews = reviews.filter(_is_valid_review()).selectExpr(
        CUSTOMER,
        "reviewed_at",
        "review_id",
        "upper(trim(verdict)) AS verdict",
        "note",
        "1L AS n_reviews",
    )
    return latest_verdicts(valid_reviews.distinct())

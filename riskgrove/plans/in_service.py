"""Score the transaction history with the production model. Most reports build on these results."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from riskgrove.config import DEFAULTS
from riskgrove.operators.grading import find_cutoffs, grade
from riskgrove.operators.model import score_and_materialize
from riskgrove.operators.profiles import customer_profiles
from riskgrove.sources.models import read_production_detector
from riskgrove.sources.tables import read_history


def scored_history(
    spark: SparkSession, data_dir: str, keep: Sequence[str]
) -> DataFrame:
    """Materialize each customer's ``score`` along with the ID, feature or label columns listed in ``keep``."""
    profiles = customer_profiles(read_history(spark, data_dir), labelled=True)
    return score_and_materialize(
        read_production_detector(spark, data_dir), profiles, keep
    )


def graded_history(
    spark: SparkSession, data_dir: str, keep: Sequence[str]
) -> DataFrame:
    """Add the anomaly flag, risk score and risk level to ``scored_history``, using cutoffs from the same scores."""
    scored = scored_history(spark, data_dir, keep)
    return grade(scored, find_cutoffs(scored, DEFAULTS.contamination_rate))

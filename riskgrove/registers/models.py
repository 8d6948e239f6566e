"""Model registry and deployment decision log."""

import logging
from dataclasses import asdict, astuple, dataclass

from pyspark.sql import DataFrame

from riskgrove.operators.model import RiskModel
from riskgrove.sources.models import load_model, save_model
from riskgrove.sources.store import Store, Version
from riskgrove.workspace import local_table

log = logging.getLogger(__name__)

_DECISION_FILE = "decision.json"


@dataclass(frozen=True)
class Decision:
    """An entry in the registry's decision log.

    ``action`` is INSTALLED, KEPT (no drift), DEFERRED (drift, but too few verdicts to evaluate a new
    model), PROMOTED, REJECTED (the retrained model is worse) or ROLLED_BACK. The ``rival_*`` fields describe
    the challenger that the production model was compared with.
    """

    as_of_step: int
    action: str
    model_in_service: int
    fallback_model: int | None = None
    max_drift: float | None = None
    drifted_feature: str | None = None
    n_verdicts: int | None = None
    incumbent_auc: float | None = None
    rival_model: int | None = None
    rival_auc: float | None = None


_DECISION_SCHEMA = """
    decision_no int, as_of_step bigint, action string, model_in_service int, fallback_model int, max_drift double,
    drifted_feature string, n_verdicts bigint, incumbent_auc double, rival_model int, rival_auc double
"""


def _read_decision(version: Version) -> Decision:
    return Decision(**version.read_json(_DECISION_FILE))


class ModelRegistry:
    """Versioned models with their calibration profiles, and a decision log that tracks which is in production."""

    def __init__(self, store: Store):
        self._models = store.child("models")
        self._log = store.child("decisions")

    def add(self, model: RiskModel, baseline: DataFrame) -> int:
        """Register a model without deploying it, and return its version number."""
        with self._models.publish("model") as version:
            save_model(model, version)
            version.write("baseline", baseline)
        return version.number

    def model(self, version_number: int) -> RiskModel:
        """Load a model by version number."""
        return load_model(Version(self._models, version_number))

    def baseline(self, version_number: int) -> DataFrame:
        """Read a model's calibration profiles, the baseline for measuring drift."""
        return Version(self._models, version_number).read("baseline")

    def record(self, decision: Decision) -> Decision:
        """Publish a decision, which takes effect immediately, and return it."""
        with self._log.publish(decision.action) as version:
            version.write_json(_DECISION_FILE, asdict(decision))
        log.info("%s", decision)
        return decision

    def standing(self) -> Decision | None:
        """Return the latest decision, or ``None`` if the log is empty."""
        return _read_decision(self._log.latest()) if self._log.count() else None

    def decisions(self) -> DataFrame:
        """Return all recorded decisions, numbered from 0."""
        rows = [
            (version.number, *astuple(_read_decision(version)))
            for version in self._log.versions()
        ]
        return local_table(self._log.spark, rows, _DECISION_SCHEMA)

"""Test the model lifecycle: installation, retention, promotion after drift, rollback and challenger rejection."""

import pyarrow as pa

from riskgrove.config import ScreeningConfig
from riskgrove.operators.forest import NODE_COLUMNS, Forest
from riskgrove.operators.model import Detector
from riskgrove.operators.scaling import Scaler
from riskgrove.registers.models import ModelRegistry
from riskgrove.schema import CUSTOMER_FEATURES
from riskgrove.sources.store import Store
from riskgrove.streaming import promotion
from riskgrove.streaming.monitors import read_tracked_risk
from riskgrove.streaming.runner import stream_feed
from tests import tables
from tests.tables import make_df, make_message, make_review, make_txn

POLICY = promotion.PromotionPolicy(
    min_verdicts=2, training=ScreeningConfig(n_estimators=30)
)
ORDINARY = ["C48", "C49", "C50"]
LARGE = ["L1", "L2", "L3"]


def make_small_amount_detector() -> Detector:
    root = (0, 1, 0, 256, CUSTOMER_FEATURES.index("max_amount"), 1e5)
    nodes = [root, (0, 2, 1, 1, None, None), (0, 3, 1, 255, None, None)]
    forest = Forest.of(pa.table(list(zip(*nodes, strict=True)), names=NODE_COLUMNS))
    return Detector(Scaler.identity(CUSTOMER_FEATURES), forest)


def test_model_lifecycle(spark, tmp_path):
    history = make_df(
        spark, [make_txn(f"C{n}", amount=100.0 + n, step=100) for n in range(100)]
    )
    store = Store(spark, tmp_path / "scores")
    registry = ModelRegistry(Store(spark, tmp_path / "registry"))

    def score_batch(messages):
        feed = stream_feed(spark, tables.write(tmp_path / "data", txn_feed=messages))
        promotion.serve(feed, history, registry, store).awaitTermination()

    def evaluate_model(confirmed, cleared, hour=0):
        verdicts = [(name, "FRAUD") for name in confirmed] + [
            (name, "CLEARED") for name in cleared
        ]
        reviews = make_df(
            spark,
            [make_review(n, *verdict, hour) for n, verdict in enumerate(verdicts)],
            "case_reviews",
        )
        decision = promotion.evaluate_production_model(
            registry, history, store.appended("transactions"), reviews, POLICY
        )
        return decision.action, decision.model_in_service

    for _ in range(2):
        promotion.initialize_registry(
            registry, make_small_amount_detector(), history, POLICY
        )
    score_batch([make_message(1000, "early", amount=150.0, step=101)])
    assert evaluate_model(LARGE, ORDINARY) == ("KEPT", 0)

    amounts = {f"C{n}": 5000.0 + n for n in range(100)} | {
        name: 1e6 * n for n, name in enumerate(LARGE, 1)
    }
    score_batch(
        [
            make_message(n, name, amount=amount, step=400)
            for n, (name, amount) in enumerate(amounts.items())
        ]
    )
    assert evaluate_model(LARGE, ORDINARY, hour=900) == ("DEFERRED", 0)
    assert evaluate_model(LARGE, ORDINARY) == ("PROMOTED", 1)

    score_batch([make_message(1001, "late", amount=5050.0, step=401)])
    model_by_sender = {
        row.nameOrig: row.model for row in read_tracked_risk(store).collect()
    }
    assert model_by_sender == dict.fromkeys(["early", *amounts], 0) | {"late": 1}
    assert evaluate_model(ORDINARY, LARGE) == ("ROLLED_BACK", 0)
    assert evaluate_model(ORDINARY, LARGE) == ("REJECTED", 0)
    actions = [row.action for row in registry.decisions().collect()]
    assert actions == [
        "INSTALLED",
        "KEPT",
        "DEFERRED",
        "PROMOTED",
        "ROLLED_BACK",
        "REJECTED",
    ]


def test_all_senders_are_scored_despite_late_skewed_or_missing_timestamps(
    spark, tmp_path, configure
):
    configure({"spark.sql.shuffle.partitions": "2"})
    history = make_df(
        spark, [make_txn(f"C{n}", amount=1e6, step=300) for n in range(200)]
    )
    store = Store(spark, tmp_path / "scores")
    registry = ModelRegistry(Store(spark, tmp_path / "registry"))
    promotion.initialize_registry(
        registry, make_small_amount_detector(), history, POLICY
    )
    batches = [
        [
            make_message(1, "late", step=120, hours_late=180),
            make_message(2, "wrong clock", step=301, hours_late=90_000),
        ],
        [
            make_message(3, "undated", step=None, hours_late=302),
            make_message(4, "C1", step=467),
            make_message(5, "C2", step=468),
        ],
    ]
    for messages in batches:
        feed = stream_feed(spark, tables.write(tmp_path / "data", txn_feed=messages))
        promotion.serve(feed, history, registry, store).awaitTermination()

    # Only C1's one-week lookback window still includes a large amount.
    flagged = {
        row.nameOrig: row.risk_score > 0 for row in read_tracked_risk(store).collect()
    }
    assert flagged == dict.fromkeys(["late", "wrong clock", "undated", "C2"], True) | {
        "C1": False
    }
    empty_reviews = make_df(spark, [], "case_reviews")
    assert (
        promotion.evaluate_production_model(
            registry, history, store.appended("transactions"), empty_reviews, POLICY
        ).as_of_step
        == 300
    )

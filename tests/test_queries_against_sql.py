"""Check that each query with reference SQL matches it on typical, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from riskgrove.errors import LoadError, NoCustomersError
from riskgrove.plans.catalog import all_queries, list_sql_queries
from tests.compare import assert_matches_sql
from tests.conftest import LARGE_DATA_SETTINGS

QUERIES = all_queries()
QUERIES_REQUIRING_CUSTOMERS = [
    "scaler_fit",
    "scaler_transform",
    "scaled_summary",
    "scaler_apply_to_feed",
]
DATA_DIR_FIXTURES = {
    "typical": "small_dir",
    "awkward": "awkward_dir",
    "empty": "empty_dir",
}
CASES = [
    (name, kind)
    for name in list_sql_queries()
    for kind in DATA_DIR_FIXTURES
    if kind != "empty" or name not in QUERIES_REQUIRING_CUSTOMERS
]


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Run the selected cases concurrently in separate sessions, since one small query leaves most cores idle."""
    data_dirs = {
        kind: request.getfixturevalue(fixture)
        for kind, fixture in DATA_DIR_FIXTURES.items()
    }
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]

    def compare(name: str, kind: str) -> None:
        session = spark.newSession()
        session.conf.set(
            "spark.riskgrove.jdbc.url", f"jdbc:derby:memory:{kind};create=true"
        )
        if kind == "awkward":
            for setting, value in LARGE_DATA_SETTINGS.items():
                session.conf.set(setting, value)
        assert_matches_sql(
            QUERIES[name](session, data_dirs[kind]), name, data_dirs[kind]
        )

    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        (case["name"], case["kind"]): pool.submit(compare, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name, kind", CASES)
def test_query_matches_reference_sql(comparisons, name, kind):
    assert comparisons[name, kind].result() is None


@pytest.mark.parametrize(
    "name",
    [
        *QUERIES_REQUIRING_CUSTOMERS,
        "forest_fit",
        "forest_train_predict",
        "screening_run",
    ],
)
def test_fitting_on_empty_tables_raises_descriptive_error(spark, empty_dir, name):
    with pytest.raises((NoCustomersError, LoadError), match="no customers"):
        QUERIES[name](spark, empty_dir)


@pytest.mark.parametrize(
    "name",
    [
        "alert_shapley_values",
        "approx_active_customers",
        "approx_busiest_accounts",
        "approx_contamination_cut",
        "approx_unique_destinations",
        "forest_sample",
        "fraud_exposure_rank",
        "layering_trace",
        "review_sample",
        "screening_config_runs",
        "supervised_fraud_baseline",
        "transaction_anomaly_scores",
        "transfer_networks",
        "weekly_retraining",
    ],
)
def test_other_queries_return_no_rows_on_empty_tables(spark, empty_dir, name):
    assert QUERIES[name](spark, empty_dir).collect() == []

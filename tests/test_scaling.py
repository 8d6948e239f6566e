from math import inf, nan

import pytest

from riskgrove.operators import scaling
from riskgrove.workspace import local_table


def test_invalid_values_become_zero_before_fitting(spark):
    df = local_table(spark, enumerate([None, nan, inf, -inf, 5.0]), "id int, x double")
    assert [row.x for row in scaling.clean_features(df, ["id"], ["x"]).collect()] == [
        0,
        0,
        0,
        0,
        5,
    ]
    scaler = scaling.fit_scaler(df, ["x"])
    assert (scaler.n_rows, *scaler.means, *scaler.scales) == pytest.approx((5, 1, 2))
    assert tuple(scaling.audit_nonfinite(df, ["x"]).first()) == ("x", 5, 2, 2)


def test_constant_features_scale_to_exactly_zero(spark):
    features = [f"f{i}" for i in range(11)]
    df = spark.range(47).selectExpr(
        "id", "0.1D AS f0", "3 AS f1", *(f"id % {n} AS f{n}" for n in range(2, 11))
    )
    scaled = scaling.fit_scaler(df, features).transform(df, ["id"])
    assert scaled.filter("f0 != 0 OR f1 != 0").count() == 0
    assert tuple(scaling.describe_matrix(scaled, features).first()) == (
        47,
        11,
        2,
        0,
        0.9045,
    )


def test_scales_values_whose_squares_overflow(spark):
    df = local_table(
        spark, [(1, 1e300, 1.0), (2, 3e300, 2.0)], "id int, huge double, small double"
    )
    scaled = scaling.fit_scaler(df, ["huge", "small"]).transform(df, ["id"])
    assert [tuple(row) for row in scaled.collect()] == [
        pytest.approx((1, -1, -1)),
        pytest.approx((2, 1, 1)),
    ]


def test_fits_one_scaler_per_group(spark):
    df = local_table(
        spark, [("a", 0.0), ("a", 10.0), ("b", 7.0)], "kind string, x double"
    )
    scalers = scaling.fit_scalers(df, ["x"], by="kind")
    rows = scaling.with_group_vectors(df, scalers, "kind", ["x"]).orderBy("x").collect()
    assert [(row.population, row.feature_vector) for row in rows] == [
        (2, [-1]),
        (1, [0]),
        (2, [1]),
    ]

"""A supervised baseline for the isolation forest: transaction-level logistic regression.

All features are discretized, so the number of distinct training rows is bounded. The history is
scanned once to count them, and the optimizer then iterates only over distinct rows weighted by count.
"""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskgrove.functions import sql
from riskgrove.functions.numbers import finite_sql
from riskgrove.schema import KNOWN_TYPES, MONEY_COLUMNS
from riskgrove.workspace import materialize

# Log amounts are binned in steps of 0.25, giving fewer than 3,000 bins over the full range of doubles.
_STEPS_PER_UNIT = 4


def _feature_expressions() -> dict[str, str]:
    """Return the model's features as SQL expressions over a transaction's type, amount and balances."""
    amount, before, after, receiver_before, receiver_after = (
        finite_sql(name, "0") for name in MONEY_COLUMNS
    )
    log_amount = (
        f"rint(ln(1 + greatest({amount}, 0)) * {_STEPS_PER_UNIT}) / {_STEPS_PER_UNIT}"
    )
    conditions = {
        **{
            f"is_{txn_type.lower()}": f"type <=> '{txn_type}'"
            for txn_type in KNOWN_TYPES
        },
        "empties_account": f"{before} > 0 AND {after} = 0",
        "takes_most": f"{before} > 0 AND {amount} > {before} / 2",
        "sender_unrecorded": f"{before} = 0 AND {after} = 0",
        "receiver_unrecorded": f"{receiver_before} = 0 AND {receiver_after} = 0",
        "sender_adds_up": f"abs(abs({before} - {after}) - {amount}) < 0.005",
        "receiver_adds_up": f"abs(abs({receiver_before} - {receiver_after}) - {amount}) < 0.005",
    }
    indicators = {
        name: f"double({condition})" for name, condition in conditions.items()
    }
    return {"size": log_amount, "size_squared": f"pow({log_amount}, 2)", **indicators}


def fit_fraud_probability(train_df: DataFrame, regularization: float = 1e-4) -> Column:
    """Fit on labelled transactions and return the fraud probability as a native expression that is never null."""
    features = _feature_expressions()
    columns = (f"{expr} AS {name}" for name, expr in features.items())
    features_df = train_df.selectExpr("double(isFraud) AS label", *columns)
    weighted_df = materialize(
        features_df.groupBy(*features_df.columns).count().orderBy(*features_df.columns),
        "cells",
    )
    min_label, max_label = weighted_df.agg(F.min("label"), F.max("label")).first()
    if min_label == max_label:
        return F.lit(max_label or 0.0)
    assembled_df = VectorAssembler(
        inputCols=list(features), outputCol="features"
    ).transform(weighted_df)
    model = LogisticRegression(weightCol="count", regParam=regularization).fit(
        assembled_df
    )
    weights = map(sql.number, model.coefficients.toArray())
    terms = (
        f"{weight} * {expr}"
        for weight, expr in zip(weights, features.values(), strict=True)
    )
    log_odds = sql.total([sql.number(model.intercept), *terms])
    return F.expr(f"1 / (1 + exp(-{log_odds}))")

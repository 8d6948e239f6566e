"""Tests that training samples respect their size limits and don't depend on partitioning."""

import pytest

from riskgrove.errors import ConfigError
from riskgrove.llm.sampling import MAX_LABELS, SampleLimits, sample_labelled_texts
from tests.llm.corpora import documents, random_text


def test_sample_is_balanced_across_labels_within_limits(spark):
    rows = [
        (doc_id, random_text(doc_id, 20), "rare" if doc_id % 20 == 0 else "common")
        for doc_id in range(2000)
    ]
    docs = documents(
        spark,
        [*rows, (None, "no id", "rare"), (1, "no label", None), (2, None, "rare")],
        "label string",
    )
    limits = SampleLimits(rows=100, text_bytes=6000)
    sample = sample_labelled_texts(docs, limits)
    for label in ("rare", "common"):
        assert (
            2800
            < sum(
                len(row["text"]) for row in sample.to_pylist() if row["label"] == label
            )
            <= 3000
        )
    assert set(sample["text"].to_pylist()) <= {text for _, text, _ in rows}
    assert sample_labelled_texts(docs.repartition(2, "text"), limits) == sample


def test_rejects_too_many_labels(spark):
    with pytest.raises(ConfigError):
        sample_labelled_texts(
            spark.range(MAX_LABELS + 1).selectExpr("id AS doc_id", "id AS label"),
            SampleLimits(),
        )

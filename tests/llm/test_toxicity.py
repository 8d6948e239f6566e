"""Tests for network gradients and toxicity detection at any position in a text. The toxic words are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from riskgrove.llm.queries import toxicity_scores
from riskgrove.llm.recurrent import (
    NetworkWeights,
    compute_gradients,
    init_network,
    window_logits,
)
from riskgrove.llm.toxicity import train_toxicity_classifier, predict_toxicity
from riskgrove.llm.toxicity_model import ToxicitySettings
from riskgrove.workspace import local_table
from tests.llm.corpora import edge_case_rows, documents, random_text

TOXIC_WORDS = ["grumbold", "grumbish", "grumbaz"]


def make_toxic_text(
    seed: int, n_words: int, position: int | None = None, word: str | None = None
) -> str:
    rng = random.Random(seed)
    words = random_text(seed, n_words, vocabulary=300).split()
    words[rng.randrange(n_words) if position is None else position] = (
        word or rng.choice(TOXIC_WORDS)
    )
    return " ".join(words)


def labels(spark, rows):
    return local_table(spark, rows, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (
            n,
            (
                make_toxic_text(n, 5 + n)
                if n % 2
                else random_text(n, 5 + n, vocabulary=300)
            ),
        )
        for n in range(200)
    ]
    label_rows = [(n, n % 2) for n in range(200)] + [
        (1, 0),
        (3, 1),
        (None, 1),
        (2, None),
        (4, 7),
        (999, 1),
        (1000, 1),
    ]
    docs = documents(spark, rows + edge_case_rows())
    return train_toxicity_classifier(
        docs, labels(spark, label_rows), settings=ToxicitySettings(steps=80)
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = NetworkWeights(
        *(
            weights + rng.normal(size=weights.shape) / 4
            for weights in init_network(4, 3, rng)
        )
    )
    features = rng.normal(size=(6, 4))
    targets = np.array([1, 0, 1])
    windows = np.array([[1, 2, 3, 4, 1], [5, 5, 2, 0, 0], [3, 0, 0, 0, 0]]).T

    def compute_loss() -> float:
        logits = window_logits(network, features, windows)
        return np.mean(np.logaddexp(0, logits) - targets * logits)

    d_network, d_features = compute_gradients(network, features, windows, targets)
    for weights, gradients in zip(
        [*network, features], [*d_network, d_features], strict=True
    ):
        for index in np.ndindex(weights.shape):
            base_loss = compute_loss()
            weights[index] += 1e-7
            assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
                gradients[index], abs=1e-5
            )
            weights[index] -= 1e-7


def test_detects_single_toxic_word_at_any_position_and_text_length(model):
    texts = [make_toxic_text(500, 130, position) for position in range(130)] + [
        make_toxic_text(501, 60_000, -1),
        make_toxic_text(502, 1),
    ]
    assert model.scores(pa.array(texts)).min() > 0.5
    assert (
        model.scores(
            pa.array(
                [
                    random_text(503, n_words, vocabulary=300)
                    for n_words in (1, 130, 60_000)
                ]
            )
        ).max()
        < 0.5
    )


def test_character_features_detect_unseen_spelling(model):
    assert model.scores(pa.array([make_toxic_text(600, 80, word="GRUMBOLDS")]))[0] > 0.5


def test_edge_case_batch_scores_match_individual_scores(spark, model):
    rows = (
        documents(spark, edge_case_rows())
        .select("text", predict_toxicity(spark, model))
        .collect()
    )
    assert len(rows) == len(edge_case_rows())
    for text, score in rows:
        assert score == pytest.approx(model.scores(pa.array([text or ""]))[0], abs=1e-5)
        assert 0 < score < 1 if (text or "").strip() else score == 0
    assert documents(spark, []).select(predict_toxicity(spark, model)).collect() == []


@pytest.mark.parametrize("marks, expected", [([], 0), ([(1, 0)], 0), ([(1, 1)], 1)])
def test_score_is_constant_with_fewer_than_two_classes(spark, marks, expected):
    model = train_toxicity_classifier(
        documents(spark, [(1, "some words")]), labels(spark, marks)
    )
    assert model.scores(pa.array(["any words", ""])).tolist() == [expected, 0]


def test_held_out_accuracy(spark, medium_dir):
    true_labels = {
        row["doc_id"]: row["toxic"]
        for row in pq.read_table(f"{medium_dir}/labels.parquet").to_pylist()
    }
    rows = [
        row
        for row in toxicity_scores(spark, medium_dir).collect()
        if row.held_out and row.doc_id in true_labels
    ]
    assert all(row.predicted == (row.score >= 0.5) for row in rows)
    assert np.mean([row.predicted for row in rows if true_labels[row.doc_id]]) >= 0.7
    assert (
        np.mean([row.predicted for row in rows if not true_labels[row.doc_id]]) <= 0.05
    )

"""Tests for language identification: held-out accuracy, score calibration and rejection of ambiguous texts."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from riskgrove.llm.language_id import (
    drop_unidentified,
    predict_language,
    train_language_classifier,
)
from riskgrove.llm.language_model import LanguageSettings, NormalizedTexts
from riskgrove.llm.queries import document_languages
from tests.llm.corpora import edge_case_rows, documents, collect_sorted

# Three synthetic languages that share some syllables.
SYLLABLES = {"aa": "ka lo mi ta ne", "bb": "ka lo rü zö ne", "cc": "ka mi zö qué ño"}
FAST_SETTINGS = LanguageSettings(passages_per_language=3000)


def generate_language_text(language: str, seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language].split(), k=rng.randint(1, 3)))
        for _ in range(n_words)
    )


def judged(spark, model, rows) -> list:
    return (
        documents(spark, rows)
        .select("text", predict_language(spark, model).alias("of"))
        .select("text", "of.*")
        .collect()
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (doc_id, generate_language_text(lang, doc_id, 80), lang)
        for doc_id, lang in enumerate([*SYLLABLES] * 30)
    ]
    rows += [
        (None, "ka", "dd"),
        (100, None, "ee"),
        (101, "123", "ff"),
        (102, "lo", None),
        rows[0],
    ]
    return train_language_classifier(
        documents(spark, rows, "lang string"), settings=FAST_SETTINGS
    )


def test_single_word_scores_are_calibrated(model):
    true_labels = np.arange(3000) % 3
    texts = pa.array(
        [
            generate_language_text(model.languages[label], 1000 + i, 1)
            for i, label in enumerate(true_labels)
        ]
    )
    predictions, scores = model.predict(NormalizedTexts(texts))
    is_correct = predictions == true_labels
    assert 0.55 < is_correct.mean() < 0.9
    for bin_mask in (scores < 0.7, scores >= 0.7):
        assert scores[bin_mask].mean() == pytest.approx(
            is_correct[bin_mask].mean(), abs=0.08
        )


def test_prediction_uses_full_text(spark, model):
    [row] = judged(
        spark,
        model,
        [
            (
                1,
                f"{generate_language_text('aa', 1, 5000)} {generate_language_text('cc', 2, 60_000).upper()}",
            )
        ],
    )
    assert (row.lang_pred, row.rejected) == ("cc", False)


def test_prediction_handles_edge_cases(spark, model):
    rows = judged(spark, model, edge_case_rows())
    assert model.languages == [*SYLLABLES] and len(rows) == len(edge_case_rows())
    for row in rows:
        if any(character.isalpha() for character in row.text or ""):
            assert row.lang_pred in SYLLABLES and 0 <= row.score <= 1
        else:
            assert (row.lang_pred, row.score, row.rejected) == ("und", 0, True)
    assert judged(spark, model, []) == []


def test_drops_rejected_rows(spark, model):
    unambiguous_text = generate_language_text("bb", 500, 40)
    docs = documents(
        spark,
        [
            (1, unambiguous_text),
            (1, unambiguous_text),
            (None, unambiguous_text),
            (2, "ka"),
            (3, "Это другой язык"),
            (4, None),
        ],
    )
    identified_df = drop_unidentified(docs, model)
    assert identified_df.columns == docs.columns and collect_sorted(
        identified_df, "doc_id"
    ) == [(1,), (1,), (None,)]


def test_model_without_labels_rejects_only_texts_without_letters(spark):
    model = train_language_classifier(documents(spark, [], "lang string"))
    assert sorted(map(tuple, judged(spark, model, [(1, "ka"), (2, "12")]))) == [
        ("12", "und", 0, True),
        ("ka", "und", 0, False),
    ]


def test_held_out_accuracy_without_label_leakage(spark, medium_dir, tmp_path):
    docs = pq.read_table(f"{medium_dir}/documents.parquet").to_pylist()
    held_out = {
        doc["doc_id"]: doc["lang"]
        for doc in docs
        if zlib.crc32(str(doc["doc_id"]).encode()) % 5 == 0
    }
    masked_docs = [
        doc | {"lang": "hidden"} if doc["doc_id"] in held_out else doc for doc in docs
    ]
    pq.write_table(pa.Table.from_pylist(masked_docs), tmp_path / "documents.parquet")

    rows = document_languages(spark, str(tmp_path)).collect()
    assert len(rows) == len(docs) and {
        row.doc_id for row in rows if row.held_out
    } == set(held_out)
    assert (
        np.mean(
            [
                row.lang_pred == held_out[row.doc_id] and not row.rejected
                for row in rows
                if row.held_out
            ]
        )
        > 0.99
    )

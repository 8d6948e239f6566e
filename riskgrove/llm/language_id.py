"""Document language identification, using a model trained on a bounded sample and applied without a shuffle."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskgrove.llm.arrays import split_batches
from riskgrove.llm.corpus import configure_arrow_batch_size, sanitize_text
from riskgrove.llm.language_model import (
    LanguageModel,
    LanguageSettings,
    NormalizedTexts,
    fit_language_model,
)
from riskgrove.llm.sampling import SampleLimits, sample_labelled_texts

UNDETERMINED = "und"
MIN_PROBABILITY = 0.6
_BLOCK_BYTES = 1 << 17


def train_language_classifier(
    docs: DataFrame,
    limits: SampleLimits = SampleLimits(),
    settings: LanguageSettings = LanguageSettings(),
) -> LanguageModel:
    """Train a classifier on ``text`` and ``lang``, ignoring rows with no id, no language or no letters."""
    sample = sample_labelled_texts(
        docs.selectExpr("doc_id", "string(lang) AS label", "text"), limits
    )
    return fit_language_model(
        sample["text"].combine_chunks(), sample["label"].combine_chunks(), settings
    )


def _predict_batch(
    model: LanguageModel, texts: pa.Array, min_probability: float
) -> pa.Array:
    normalized = NormalizedTexts(texts)
    n_letters = normalized.count(normalized.alphabet)
    label_idx = np.zeros(len(texts), np.int64)
    score = np.zeros(len(texts))
    rejected = n_letters == 0
    if model.languages:
        predicted_idx, probability = model.predict(normalized)
        label_idx = np.where(n_letters > 0, predicted_idx + 1, 0)
        score = (
            probability * normalized.count(model.alphabet) / np.maximum(n_letters, 1)
        )
        rejected |= score < min_probability
    predictions = pa.array([UNDETERMINED, *model.languages]).take(label_idx)
    return pa.record_batch(
        {"lang_pred": predictions, "score": score, "rejected": rejected}
    ).to_struct_array()


def predict_language(
    spark: SparkSession, model: LanguageModel, min_probability: float = MIN_PROBABILITY
) -> Column:
    """Return a struct column with the language predicted from each row's full ``text``.

    ``lang_pred`` is the most likely language, with ties broken by name. ``score`` is its calibrated
    probability times the fraction of the text's letters seen in training, so an unseen script scores
    low. ``rejected`` is true if the score is below ``min_probability``.

    Text that is null or has no letters is labelled ``und``, scores 0 and is rejected. A model with no
    languages labels every text ``und`` but rejects only those without letters. Rows are scored
    independently, so duplicate rows get identical results and an empty table yields no rows.
    """
    configure_arrow_batch_size(spark)
    model_bc = spark.sparkContext.broadcast(model)

    def predict(texts: pa.Array) -> pa.Array:
        batches = split_batches([pa.record_batch({"text": texts})], _BLOCK_BYTES)
        return pa.concat_arrays(
            [
                _predict_batch(model_bc.value, batch["text"], min_probability)
                for batch in batches
            ]
        )

    return F.arrow_udf(predict, "lang_pred string, score double, rejected boolean")(
        sanitize_text()
    )


def drop_unidentified(
    docs: DataFrame, model: LanguageModel, min_probability: float = MIN_PROBABILITY
) -> DataFrame:
    """Drop the rows that ``predict_language`` rejects, preserving all columns."""
    return docs.filter(
        ~predict_language(docs.sparkSession, model, min_probability).rejected
    )

"""Score document toxicity with a model that is trained on a bounded sample and applied without a shuffle."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskgrove.llm.arrays import split_batches
from riskgrove.llm.corpus import configure_arrow_batch_size, sanitize_text
from riskgrove.llm.sampling import SampleLimits, sample_labelled_texts
from riskgrove.llm.toxicity_model import ToxicityModel, ToxicitySettings

_BLOCK_BYTES = 2 << 20


def train_toxicity_classifier(
    docs: DataFrame,
    labels: DataFrame,
    limits: SampleLimits = SampleLimits(),
    settings: ToxicitySettings = ToxicitySettings(),
) -> ToxicityModel:
    """Train a classifier on documents labelled 0 or 1 in ``labels``, which has columns ``doc_id`` and ``toxic``.

    Other label values, null ids and labels with no matching document are ignored. Conflicting labels resolve to 1.
    """
    valid_labels = labels.selectExpr("doc_id", "int(toxic) AS label").filter(
        "label IN (0, 1)"
    )
    sample = sample_labelled_texts(
        valid_labels.groupBy("doc_id").agg(F.max("label").alias("label")), limits, docs
    )
    return ToxicityModel.fit(
        sample["text"].combine_chunks(), sample["label"].to_numpy(), settings
    )


def predict_toxicity(spark: SparkSession, model: ToxicityModel) -> Column:
    """Return the maximum toxicity probability over all windows of ``text``, regardless of its length.

    A null or blank text scores 0. All other texts score 1 if the model was trained only on toxic examples, and 0 if it
    saw none. Rows are scored independently, so duplicate rows get the same score and empty input returns no rows.
    """
    configure_arrow_batch_size(spark)
    broadcast_model = spark.sparkContext.broadcast(model)

    def score(texts: pa.Array) -> pa.Array:
        blocks = split_batches([pa.record_batch({"text": texts})], _BLOCK_BYTES)
        return pa.array(
            np.concatenate(
                [broadcast_model.value.scores(block["text"]) for block in blocks]
            )
        )

    return F.arrow_udf(score, "double")(sanitize_text())

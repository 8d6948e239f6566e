"""Size-limited stratified sampling of labelled texts for classifier training."""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskgrove.errors import ConfigError
from riskgrove.llm.corpus import doc_id, sanitize_text
from riskgrove.workspace import with_group_values

MAX_LABELS = 1000
_HASH_RANGE = 1 << 48


@dataclass(frozen=True)
class SampleLimits:
    """Size limits for a training sample, split equally across labels.

    Attributes:
        rows: The approximate number of rows to sample by id hash, with a hard cap of twice this value.
        text_bytes: The maximum total size of the sampled texts, which are deduplicated and never truncated.
    """

    rows: int = 8000
    text_bytes: int = 12 << 20


def sample_labelled_texts(
    labelled: DataFrame, limits: SampleLimits, docs: DataFrame | None = None
) -> pa.Table:
    """Return a sample of ``label`` and ``text`` that is independent of row order and partitioning.

    Args:
        labelled: ``doc_id``, ``label`` and, unless ``docs`` is given, ``text``. Rows with a null are ignored.
        docs: Documents to join on ``doc_id`` to look up the texts of the sampled rows.
    """
    labelled = labelled.dropna(subset=["doc_id", "label"])
    label_counts = labelled.groupBy("label").count().limit(MAX_LABELS + 1).collect()
    if len(label_counts) > MAX_LABELS:
        raise ConfigError(f"A classifier can't learn more than {MAX_LABELS} labels.")
    rates = {
        label: [limits.rows / len(label_counts) / n_rows]
        for label, n_rows in label_counts
    }
    hash_fraction = F.pmod(F.xxhash64(doc_id()), F.lit(_HASH_RANGE)) / _HASH_RANGE
    sampled = with_group_values(labelled, "label", rates, "rate double").filter(
        hash_fraction < F.col("rate")
    )
    if docs is not None:
        sampled_ids = (
            sampled.select("doc_id", "label")
            .orderBy(hash_fraction, "label")
            .limit(2 * limits.rows)
        )
        sampled = docs.select("doc_id", "text").join(F.broadcast(sampled_ids), "doc_id")

    text_bytes = F.octet_length("text")
    bytes_per_label = limits.text_bytes // max(len(label_counts), 1)
    sort_keys = [F.xxhash64("text"), "label"]
    texts = (
        sampled.select("label", sanitize_text())
        .filter(text_bytes.between(1, bytes_per_label))
        .distinct()
    )
    texts = texts.orderBy(*sort_keys).limit(2 * limits.rows)
    with_cumsum = texts.withColumn(
        "reach", F.sum(text_bytes).over(Window.partitionBy("label").orderBy(*sort_keys))
    )
    sample = with_cumsum.filter(F.col("reach") <= bytes_per_label).toArrow()
    return sample.sort_by(
        [("label", "ascending"), ("reach", "ascending")]
    ).drop_columns("reach")

"""Sample distinct SentencePiece segmentations of full texts for subword regularisation, and decode them.

Adding Gumbel noise to every segmentation's log-probability and taking the top k gives a sample without
replacement. A* finds the top k without full enumeration (Maddison, Tarlow and Minka, "A* sampling", 2014;
Kool, van Hoof and Welling, "Stochastic beams and where to find them", 2019). Its priority queue holds disjoint
sets of segmentations, each ranked by its maximum perturbed score. The lattice provides each set's exact
probability, so the best member of the best set is found in one traversal, without backtracking.
"""

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass, field
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskgrove.errors import ConfigError
from riskgrove.llm.arrays import split_batches, sizes_to_offsets, list_array
from riskgrove.llm.corpus import doc_id, configure_arrow_batch_size, sanitize_text
from riskgrove.llm.lattice import (
    Lattice,
    PieceVocabulary,
    PieceTrie,
    load_piece_vocabulary,
)

_BLOCK_BYTES = 1 << 20
_SAMPLES_SCHEMA = """
    doc_id long, sample_no long, piece_ids array<int>, n_pieces long,
    log_prob double, perturbed_score double, log_inclusion double, round_trip boolean
"""


@dataclass(order=True)
class _SearchBranch:
    """The set of segmentations that share ``prefix`` up to position ``place`` and continue with an edge in ``options``."""

    cost: float
    prefix: np.ndarray = field(compare=False)
    log_prob: float = field(compare=False)
    place: int = field(compare=False)
    options: list[int] = field(compare=False)


class _SegmentationSearch:
    """A* search state for one text. The caller runs the lattice traversals, batched across texts."""

    def __init__(self, lattice: Lattice, text_idx: int, seed: int, k: int):
        self._lattice = lattice
        self._k = k
        self._rng = np.random.default_rng(seed)
        start, self._end = lattice.bounds[text_idx : text_idx + 2].tolist()
        root = _SearchBranch(
            -self._rng.gumbel(),
            np.empty(0, np.int64),
            0.0,
            start,
            list(lattice.edges_at(start)),
        )
        is_empty = self._end == start + 1
        self.agenda = [] if is_empty else [root]
        self._found = [(root.prefix, 0.0, -root.cost)] if is_empty else []

    def set_out(self, draws: np.ndarray) -> tuple[_SearchBranch, int]:
        """Pop the best branch, sample its next edge, and fill ``draws`` with random numbers for the rest of the path."""
        branch = heapq.heappop(self.agenda)
        edge = max(
            branch.options,
            key=lambda option: self._lattice.log_taken[option] + self._rng.gumbel(),
        )
        self._rng.random(
            out=draws[branch.place + int(self._lattice.size[edge]) : self._end]
        )
        return branch, edge

    def arrive(self, branch: _SearchBranch, edge: int, suffix: np.ndarray) -> None:
        """Record a completed segmentation and push the branches that diverge from it onto the priority queue."""
        lattice = self._lattice
        path = np.concatenate([branch.prefix, [edge], suffix])
        steps = path[len(branch.prefix) :]
        log_probs = lattice.log_taken.take(steps).cumsum() + branch.log_prob
        self._found.append((path, min(log_probs[-1], 0.0), -branch.cost))

        unexplored = [option for option in branch.options if option != edge]
        scores = lattice.log_passed.take(steps)
        scores[0] = branch.log_prob + np.logaddexp.reduce(lattice.log_taken[unexplored])
        scores[1:] += log_probs[:-1]
        scores -= np.log(self._rng.standard_exponential(len(steps)))
        for _ in range(self._k + 1 - len(self._found)):
            step = int(scores.argmax())
            if scores[step] == -np.inf:
                break
            # The branch's maximum score is a Gumbel variable truncated at the score of the path just found.
            cost, scores[step] = np.logaddexp(branch.cost, -scores[step]), -np.inf
            position = branch.place + int(lattice.size.take(steps[:step]).sum())
            options = (
                [
                    option
                    for option in lattice.edges_at(position)
                    if option != steps[step]
                ]
                if step
                else unexplored
            )
            log_prob = log_probs[step - 1] if step else branch.log_prob
            heapq.heappush(
                self.agenda,
                _SearchBranch(
                    cost, path[: len(branch.prefix) + step], log_prob, position, options
                ),
            )

    def samples(self) -> Iterator[tuple]:
        """Yield each sample's number, edges, log-probability, perturbed score and log inclusion probability."""
        threshold = -self.agenda[0].cost if self.agenda else -math.inf
        for sample_no, (path, log_prob, score) in enumerate(self._found, start=1):
            margin = log_prob - threshold
            log_inclusion = (
                margin
                if margin < -40
                else math.log(-math.expm1(-math.exp(min(margin, 40))))
            )
            yield sample_no, path, log_prob, score, log_inclusion


def _sample_block(
    block: pa.RecordBatch, lattice: Lattice, vocab: PieceVocabulary, k: int
) -> pa.RecordBatch:
    seeds = block["seed"].to_numpy().view(np.uint64).tolist()
    searches = [
        _SegmentationSearch(lattice, text_idx, seed, k)
        for text_idx, seed in enumerate(seeds)
    ]
    for _ in range(k):
        starts, draws = lattice.bounds[1:].copy(), np.full(lattice.bounds[-1], np.nan)
        active = {
            text_idx: search.set_out(draws)
            for text_idx, search in enumerate(searches)
            if search.agenda
        }
        for text_idx, (branch, edge) in active.items():
            starts[text_idx] = branch.place + int(lattice.size[edge])
        edges, offsets = lattice.descend(starts, draws)
        for text_idx, (branch, edge) in active.items():
            searches[text_idx].arrive(
                branch, edge, edges[offsets[text_idx] : offsets[text_idx + 1]]
            )

    rows = [
        (text_idx, *sample)
        for text_idx, search in enumerate(searches)
        for sample in search.samples()
    ]
    text_indices, sample_numbers, paths, log_probs, scores, log_inclusions = map(
        list, zip(*rows, strict=True)
    )
    ids = lattice.piece_id.take(np.concatenate(paths))
    offsets = sizes_to_offsets([len(path) for path in paths])
    return pa.record_batch(
        {
            "doc_id": block["doc_id"].take(text_indices),
            "sample_no": sample_numbers,
            "piece_ids": list_array(ids, offsets),
            "n_pieces": np.diff(offsets),
            "log_prob": log_probs,
            "perturbed_score": scores,
            "log_inclusion": log_inclusions,
            "round_trip": pc.equal(
                vocab.decode(ids, offsets),
                block["text"].take(text_indices).cast(pa.large_binary()),
            ),
        }
    )


def sample_segmentations(
    docs: DataFrame,
    model_path: str | Path,
    k: int = 2,
    sharpness: float = 0.5,
    seed: int = 0,
) -> DataFrame:
    """Sample ``k`` distinct segmentations of each full text, or all of them if there are fewer than ``k``.

    Sampling depends only on the row's ``doc_id`` and text and on ``seed``, so it is deterministic across reruns
    and task retries, and duplicate rows get identical samples. A null id seeds the sampler like any other value.
    A null or empty text has a single segmentation with no pieces. Empty input returns no rows.

    Args:
        model_path: Path to a SentencePiece model, read only on the driver.
        sharpness: Exponent applied to the piece probabilities. At 0 all segmentations are equally likely.

    Returns:
        One row per sample: ``doc_id``; ``sample_no``, from 1 by descending ``perturbed_score``; ``piece_ids`` and
        ``n_pieces``; ``log_prob``, the segmentation's natural log-probability; ``log_inclusion``, its log inclusion
        probability, so that ``exp(log_prob - log_inclusion)`` is an unbiased importance weight; and
        ``round_trip``, whether decoding the ids reproduced the text.
    """
    if k < 1:
        raise ConfigError(f"At least one segmentation must be drawn, not {k}.")
    configure_arrow_batch_size(docs.sparkSession)
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(
        load_piece_vocabulary(model_path)
    )

    def sample_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab, trie = broadcast_vocab.value, None
        for block in split_batches(batches, _BLOCK_BYTES // max(k // 4, 1)):
            trie = trie or PieceTrie(vocab)
            yield _sample_block(
                block,
                Lattice(block["text"], trie, sharpness * vocab.log_weights),
                vocab,
                k,
            )

    seeded_docs = docs.select(
        doc_id(), sanitize_text(), F.xxhash64(doc_id(), F.lit(seed)).alias("seed")
    )
    return seeded_docs.mapInArrow(sample_partition, _SAMPLES_SCHEMA)


def decode_pieces(
    spark: SparkSession, piece_ids: Column | str, model_path: str | Path
) -> Column:
    """Decode a column of piece id arrays to text.

    Null arrays, null ids and control symbols decode to the empty string. Invalid UTF-8 is replaced
    with U+FFFD, and an out-of-vocabulary id fails the job.
    """
    broadcast_vocab = spark.sparkContext.broadcast(load_piece_vocabulary(model_path))

    def decode(id_lists: pa.Array) -> pa.Array:
        offsets = sizes_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        return broadcast_vocab.value.decode(
            id_lists.flatten().to_numpy(), offsets
        ).cast(pa.binary())

    return F.make_valid_utf8(
        F.arrow_udf(decode, "binary")(F.array_compact(piece_ids)).cast("string")
    )

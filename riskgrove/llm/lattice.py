"""Segmentation lattice for a batch of texts under a SentencePiece vocabulary.

A segmentation's probability is proportional to the product of its pieces' weights. Pieces never cross
word boundaries, so the lattice is built once for each distinct word in the batch.
"""

from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from riskgrove.llm.arrays import (
    SPACE,
    binary_array,
    sizes_to_offsets,
    flatten_bytes,
    wrap_strings,
    numbered,
    concat_ranges,
)

_SPACE_MARK = "▁"
_PROBE_TEXT = "  Ａﬁ①\t\n É "
# UTF-8 character length, indexed by the high four bits of the first byte; 0 for continuation bytes.
_CHARACTER_BYTES = np.array([1] * 8 + [0] * 4 + [2, 2, 3, 4], np.int8)


@dataclass(frozen=True)
class PieceVocabulary:
    """A SentencePiece vocabulary, indexed by piece id.

    Attributes:
        spellings: The bytes of each piece, with space markers replaced by spaces. Empty for control symbols.
        log_weights: The log-probability of each piece. BPE models store only piece ranks, so their
            probabilities are derived from the ranks using Zipf's law.
        byte_ids: The ids of the 256 byte-fallback pieces, which encode out-of-vocabulary characters.
    """

    spellings: pa.Array
    log_weights: np.ndarray
    byte_ids: np.ndarray

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode id sequences to bytes, stripping the leading space added during encoding."""
        data, piece_offsets = flatten_bytes(self.spellings.take(ids))
        decoded = binary_array(data, piece_offsets[offsets])
        return pc.if_else(
            pc.starts_with(decoded, " "),
            pc.binary_replace_slice(decoded, 0, 1, b""),
            decoded,
        )


def load_piece_vocabulary(path: str | Path) -> PieceVocabulary:
    """Load a model file. Raise ``ValueError`` unless it preserves text, splits at words and has byte fallback."""
    model = SentencePieceProcessor(model_file=str(path))
    ids = range(model.vocab_size())
    byte_ids = np.array([model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)])
    pieces = [
        model.id_to_piece(piece_id).replace(_SPACE_MARK, " ").encode()
        for piece_id in ids
    ]
    if (
        not all(map(model.is_byte, byte_ids.tolist()))
        or model.normalize(_PROBE_TEXT) != f" {_PROBE_TEXT}".replace(" ", _SPACE_MARK)
        or any(b" " in piece.lstrip(b" ") for piece in pieces)
    ):
        raise ValueError(
            f"{path} must keep text unchanged, split it at words and have byte fallback"
        )
    for piece_id in ids:
        if (
            model.is_control(piece_id)
            or model.is_unknown(piece_id)
            or model.is_unused(piece_id)
        ):
            pieces[piece_id] = b""
    for byte, piece_id in enumerate(byte_ids):
        pieces[piece_id] = bytes([byte])

    scores = np.array([model.get_score(piece_id) for piece_id in ids])
    if (scores == scores.round()).all():
        zipf = 1 / (np.arange(len(ids)) + 1)
        zipf[byte_ids] = zipf[-1]
        scores = np.log(zipf / zipf.sum())
    return PieceVocabulary(pa.array(pieces, pa.large_binary()), scores, byte_ids)


class PieceTrie:
    """A trie that finds all matching pieces at every position of a byte array."""

    def __init__(self, vocabulary: PieceVocabulary):
        self._byte_ids = vocabulary.byte_ids
        fallback_ids = set(vocabulary.byte_ids.tolist())
        ids = {
            piece: i
            for i, piece in enumerate(vocabulary.spellings.to_pylist())
            if piece and i not in fallback_ids
        }
        prefixes = sorted(
            {piece[:size] for piece in ids for size in range(len(piece))}, key=len
        )
        nodes = {
            text: node for node, text in enumerate(dict.fromkeys([*prefixes, *ids]))
        }
        self._n_inner = len(prefixes)
        self._piece = np.array([ids.get(text, -1) for text in nodes], np.int32)
        self._child = np.zeros(256 * len(prefixes), np.int32)
        self._child[[256 * nodes[text[:-1]] + text[-1] for text in nodes if text]] = (
            np.arange(1, len(nodes))
        )

    def find(
        self, data: np.ndarray, stops: np.ndarray
    ) -> list[tuple[int, np.ndarray, np.ndarray]]:
        """Return (length, start positions, piece ids), shortest first, for matches that end within their ``stops``."""
        char_lengths = _CHARACTER_BYTES.take(data >> 4)
        needs_fallback = char_lengths > 0
        matches = []
        positions = np.arange(len(data))
        nodes = np.zeros(len(data), np.int32)
        size = 0
        while len(positions):
            nodes = self._child.take(256 * nodes + data[size:].take(positions))
            size += 1
            ids = self._piece.take(nodes)
            hits = np.flatnonzero(ids >= 0)
            starts = positions.take(hits)
            matches.append((size, starts, ids.take(hits)))
            needs_fallback[starts[char_lengths.take(starts) == size]] = False
            active = np.flatnonzero(
                (nodes > 0)
                & (nodes < self._n_inner)
                & (positions + size < stops.take(positions))
            )
            positions = positions.take(active)
            nodes = nodes.take(active)
        fallback_positions = concat_ranges(
            np.flatnonzero(needs_fallback), char_lengths[needs_fallback]
        )
        return [
            (1, fallback_positions, self._byte_ids[data[fallback_positions]]),
            *matches,
        ]


class Lattice:
    """A graph of byte boundaries (nodes) and pieces (edges), with edge probabilities conditional on the source node.

    Attributes:
        bounds: The byte offsets of the texts, counting the space prepended to each text.
        piece_id: The piece id of each edge.
        size: The length of each edge in bytes.
        log_taken: The log-probability that an edge is taken.
        log_passed: The log-probability that another edge from the same node is taken instead.
    """

    def __init__(self, texts: pa.Array, trie: PieceTrie, log_weights: np.ndarray):
        edge_offsets = self._weigh(*self._distinct_words(texts), trie, log_weights)
        self._tabulate_odds(edge_offsets)

    def _distinct_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the bytes and offsets of the distinct words, including leading spaces. Each byte is a node."""
        data, self.bounds = flatten_bytes(wrap_strings(texts, b" ", b""))
        is_space = data == SPACE
        is_word_start = is_space & ~np.roll(is_space, 1)
        is_word_start[self.bounds[:-1]] = True
        word_offsets = np.append(np.flatnonzero(is_word_start), len(data))
        distinct_words, word_ids = numbered(binary_array(data, word_offsets))
        distinct_bytes, distinct_offsets = flatten_bytes(distinct_words)
        self._node_at = concat_ranges(distinct_offsets[word_ids], np.diff(word_offsets))
        return distinct_bytes, distinct_offsets

    def _weigh(
        self,
        data: np.ndarray,
        offsets: np.ndarray,
        trie: PieceTrie,
        log_weights: np.ndarray,
    ) -> np.ndarray:
        """Build the edges, compute their probabilities and return the per-node edge offsets."""
        matches = trie.find(data, np.repeat(offsets[1:], np.diff(offsets)))
        is_cut_node, distance = self._gates(matches, len(data))
        self._gate_at = is_cut_node.take(self._node_at)
        by_distance = np.argsort(
            distance.astype(np.min_scalar_type(distance.max())), kind="stable"
        )
        edge_offsets = self._lay_out(matches, by_distance)
        targets = np.repeat(by_distance, np.diff(edge_offsets))
        targets += self.size
        self._goes_on = ~is_cut_node.take(targets)

        # Backward pass: sum the weights of all paths from each node to the next cut node, nearest nodes first.
        self.log_taken, log_beta = log_weights.take(self.piece_id), np.zeros(
            len(is_cut_node)
        )
        for start, stop in pairwise(np.cumsum(np.bincount(distance)).tolist()):
            nodes = by_distance[start:stop]
            level_offsets = edge_offsets[start : stop + 1]
            weights = self.log_taken[level_offsets[0] : level_offsets[-1]]
            weights += log_beta.take(targets[level_offsets[0] : level_offsets[-1]])
            totals = np.logaddexp.reduceat(
                weights, level_offsets[:-1] - level_offsets[0]
            )
            weights -= totals.repeat(level_offsets[1:] - level_offsets[:-1])
            log_beta[nodes] = totals * ~is_cut_node.take(nodes)
        return edge_offsets

    @staticmethod
    def _gates(matches: list, n_nodes: int) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of the cut nodes (gates), which lie on every path, and each node's distance to the next one."""
        nodes = np.arange(n_nodes)
        max_target = nodes + 1
        for size, starts, _ in matches:
            max_target[starts] = starts + size
        is_cut_node = np.append(True, np.maximum.accumulate(max_target) == nodes + 1)
        cut_nodes = np.flatnonzero(is_cut_node)
        return is_cut_node, np.repeat(cut_nodes[1:], np.diff(cut_nodes)) - nodes

    def _lay_out(self, matches: list, node_order: np.ndarray) -> np.ndarray:
        """Store the edges grouped by node in ``node_order``, longest first, and return their offsets.

        A node inside a multi-byte character may have no piece. It is unreachable and gets one placeholder edge.
        """
        degrees = np.bincount(
            np.concatenate([starts for _, starts, _ in matches]),
            minlength=len(node_order),
        )
        self._degree = np.maximum(degrees, 1)
        offsets = sizes_to_offsets(self._degree.take(node_order))
        self._first_edge = np.empty(len(node_order), np.int64)
        self._first_edge[node_order] = offsets[:-1]
        self.piece_id, self.size = np.zeros(offsets[-1], np.int32), np.ones(
            offsets[-1], np.int16
        )
        next_slot = self._first_edge.copy()
        for size, starts, ids in reversed(matches):
            edges = next_slot.take(starts)
            self.piece_id[edges], self.size[edges], next_slot[starts] = (
                ids,
                size,
                edges + 1,
            )
        return offsets

    def _tabulate_odds(self, edge_offsets: np.ndarray) -> None:
        probs = np.exp(self.log_taken)
        # 1 - p would round to zero for p near one, so sum the node's other edge probabilities instead.
        is_small = probs < 0.6
        complements = np.add.reduceat(probs * is_small, edge_offsets[:-1]).repeat(
            np.diff(edge_offsets)
        )
        np.subtract(1, probs, out=complements, where=is_small)
        with np.errstate(divide="ignore"):
            self.log_passed = np.log(complements, out=complements)
        edges = edge_offsets[:-1] + 1
        stops = edge_offsets[1:]
        while len(active := np.flatnonzero(edges < stops)):
            edges = edges.take(active)
            stops = stops.take(active)
            probs[edges] += probs.take(edges - 1)
            edges += 1
        probs[edge_offsets[1:] - 1] = np.inf
        self._taken_up_to = probs

    def edges_at(self, position: int) -> range:
        """Return the indices of the edges that start at ``position``."""
        node = self._node_at[position]
        return range(
            self._first_edge[node], self._first_edge[node] + self._degree[node]
        )

    def descend(
        self, starts: np.ndarray, draws: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Sample a path from a start position to the end of each text, advancing from all cut nodes in parallel.

        Args:
            starts: The start position for each text, or its end offset to skip that text.
            draws: A uniform random number for each position in the sampled range, and NaN elsewhere.

        Returns:
            The sampled edges and their per-text offsets.
        """
        is_start = self._gate_at & ~np.isnan(draws)
        is_start[starts[starts < self.bounds[1:]]] = True
        positions = np.flatnonzero(is_start)
        edge_at = np.full(len(draws), -1, np.int32)
        while len(positions):
            edges = self._first_edge.take(self._node_at.take(positions))
            step_draws = draws.take(positions)
            pending = np.flatnonzero(step_draws >= self._taken_up_to.take(edges))
            while len(pending):
                edges[pending] += 1
                pending = pending[
                    step_draws[pending] >= self._taken_up_to.take(edges[pending])
                ]
            edge_at[positions] = edges
            active = np.flatnonzero(self._goes_on.take(edges))
            positions = (positions + self.size.take(edges)).take(active)
        visited = np.flatnonzero(edge_at >= 0)
        return edge_at.take(visited).astype(np.int64), np.searchsorted(
            visited, self.bounds
        )

"""Toxicity model: a recurrent network over overlapping windows of word and character n-gram embeddings.

Labels apply to whole texts, but few windows of a toxic text are toxic. The model therefore max-pools
over the windows of each text, both in training and in inference.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from riskgrove.llm.arrays import (
    CASE_SENSITIVE_TABLE,
    STRIP_PUNCTUATION_TABLE,
    Words,
    sizes_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    sums,
)
from riskgrove.llm.hashing import hash_words
from riskgrove.llm.recurrent import (
    PADDING,
    Adam,
    NetworkWeights,
    compute_gradients,
    init_network,
    sigmoid,
    window_logits,
)
from riskgrove.llm.subwords import NO_SUBWORD, code_points, subword_buckets

# Longer n-grams distinguish an abusive stem from harmless words that share a few of its letters.
_SUBWORD_LENGTHS = range(3, 8, 2)
_WINDOWS_PER_BATCH = 512
_WORDS_PER_BATCH = 2048
_TEXTS_PER_LABEL = 16
_Z_SCORE_THRESHOLD = 2


@dataclass(frozen=True)
class ToxicitySettings:
    """Model and training hyperparameters.

    Attributes:
        window: Number of words per window.
        stride: Number of words between window starts; less than ``window``, so that windows overlap.
        bucket_bits: Words and character n-grams are each hashed into ``2 ** bucket_bits`` embedding buckets.
        dimensions: Size of each word embedding and each character n-gram embedding.
        hidden: Hidden state size per direction.
        steps: Number of training batches.
        network_rate: Initial learning rate for the network; decays linearly to zero.
        embedding_rate: Initial learning rate for the embeddings, with the same decay.
        seed: Seed for all random number generation.
    """

    window: int = 48
    stride: int = 40
    bucket_bits: int = 18
    dimensions: int = 8
    hidden: int = 12
    steps: int = 250
    network_rate: float = 0.02
    embedding_rate: float = 0.3
    seed: int = 0


class _EncodedTexts:
    """Texts encoded as 1-based word IDs, with hash buckets for each word and its character n-grams."""

    def __init__(self, texts: pa.Array, settings: ToxicitySettings):
        self._settings = settings
        words = Words.of(pc.utf8_lower(texts), STRIP_PUNCTUATION_TABLE)
        vocab, self._numbers = words.numbered()
        self._bounds = words.bounds
        self.n_words = words.counts
        self.word_buckets = (
            hash_words(Words.of(vocab, CASE_SENSITIVE_TABLE))
            >> (64 - settings.bucket_bits)
        ).view(np.int64)
        codes, self._character_bounds = code_points(vocab)
        self._subwords = subword_buckets(codes, _SUBWORD_LENGTHS, settings.bucket_bits)

    def windows(self, text_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return windows covering the given texts and each text's window offsets. Every text must contain a word."""
        width = self._settings.window
        stride = self._settings.stride
        last_start = np.maximum(self.n_words[text_ids] - width, 0)
        offsets = sizes_to_offsets(-(-last_start // stride) + 1)
        parents = offsets_to_parent_indices(offsets)
        starts = np.minimum(
            (np.arange(offsets[-1]) - offsets[parents]) * stride, last_start[parents]
        )
        positions = self._bounds[text_ids][parents] + starts + np.arange(width)[:, None]
        is_word = positions < self._bounds[text_ids + 1][parents]
        return (
            np.where(is_word, self._numbers.take(positions, mode="clip") + 1, PADDING),
            offsets,
        )

    def subwords(self, word_ids: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
        """Return the words' character n-gram buckets, by n-gram length, and the number of positions in each word."""
        starts = self._character_bounds[word_ids - 1]
        sizes = self._character_bounds[word_ids] - starts
        positions = concat_ranges(starts, sizes)
        return [buckets[positions] for buckets in self._subwords], sizes

    def bucket_counts(self, text_ids: np.ndarray) -> np.ndarray:
        """Count occurrences of each word bucket and n-gram bucket in the given texts, counting a word once per text."""
        n_buckets = 1 << self._settings.bucket_bits
        vocab_size = len(self.word_buckets)
        sizes = self.n_words[text_ids]
        text_word_pairs = np.unique(
            np.repeat(text_ids, sizes) * vocab_size
            + self._numbers[concat_ranges(self._bounds[text_ids], sizes)]
        )
        word_counts = np.bincount(text_word_pairs % vocab_size, minlength=vocab_size)
        position_counts = np.repeat(word_counts, np.diff(self._character_bounds))
        subword_counts = sum(
            np.bincount(buckets, position_counts, n_buckets)
            for buckets in self._subwords
        )
        return np.stack(
            [np.bincount(self.word_buckets, word_counts, n_buckets), subword_counts]
        )


def _log_count_ratios(
    encoded: _EncodedTexts, clean_ids: np.ndarray, toxic_ids: np.ndarray
) -> np.ndarray:
    """Return each bucket's toxic-to-clean log-count ratio, or 0 unless it is significantly more common in toxic texts.

    Used to initialize the embeddings (following Wang and Manning, "Baselines and bigrams", 2012). Without it,
    training picks an arbitrary harmless window of a long toxic text and overfits to it.
    """
    clean_counts = encoded.bucket_counts(clean_ids)
    toxic_counts = encoded.bucket_counts(toxic_ids)
    toxic_lower_bound = np.maximum(
        toxic_counts - _Z_SCORE_THRESHOLD * np.sqrt(toxic_counts), 0
    )
    return np.log(
        np.maximum(
            (toxic_lower_bound + 1)
            / (clean_counts * toxic_counts[0].sum() / clean_counts[0].sum() + 1),
            1,
        )
    )


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted toxicity model. Its size depends on its settings, not on the corpus.

    Attributes:
        settings: Hyperparameters used to fit the model.
        word_vectors: One embedding per word bucket.
        character_vectors: One embedding per character n-gram bucket.
        network: Weights of the recurrent network.
        only_label: Constant score for every text that contains a word; set if training didn't see both labels.
    """

    settings: ToxicitySettings
    word_vectors: np.ndarray
    character_vectors: np.ndarray
    network: NetworkWeights
    only_label: float | None = None

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return each text's maximum toxicity probability over its windows, or 0 if it has no words."""
        encoded = _EncodedTexts(texts, self.settings)
        scores = np.zeros(len(texts))
        nonempty_ids = np.flatnonzero(encoded.n_words)
        if self.only_label is not None:
            scores[nonempty_ids] = self.only_label
        elif len(nonempty_ids):
            windows, offsets = encoded.windows(nonempty_ids)
            features = self._features(encoded, np.arange(len(encoded.word_buckets)) + 1)
            scores[nonempty_ids] = sigmoid(
                np.maximum.reduceat(
                    self._logits(features, windows), offsets[:-1]
                ).astype(float)
            )
        return scores

    def _features(self, encoded: _EncodedTexts, word_ids: np.ndarray) -> np.ndarray:
        """Build the feature matrix: a zero padding row, then each word's concatenated word and subword embeddings."""
        rows = [np.zeros((1, 2 * self.settings.dimensions), np.float32)]
        for start in range(0, len(word_ids), _WORDS_PER_BATCH):
            batch_ids = word_ids[start : start + _WORDS_PER_BATCH]
            subwords, sizes = encoded.subwords(batch_ids)
            subword_embeddings = sums(
                sum(
                    self.character_vectors.take(buckets, axis=0) for buckets in subwords
                ),
                sizes_to_offsets(sizes),
            )
            subword_embeddings /= np.sqrt(sizes, dtype=np.float32)[:, None]
            rows.append(
                np.hstack(
                    [
                        self.word_vectors.take(
                            encoded.word_buckets[batch_ids - 1], axis=0
                        ),
                        subword_embeddings,
                    ]
                )
            )
        return np.vstack(rows)

    def _logits(self, features: np.ndarray, windows: np.ndarray) -> np.ndarray:
        batches = np.array_split(
            windows, -(-windows.shape[1] // _WINDOWS_PER_BATCH), axis=1
        )
        return np.concatenate(
            [window_logits(self.network, features, batch) for batch in batches]
        )

    def _renumbered(
        self, encoded: _EncodedTexts, windows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the distinct word IDs in the windows, their features, and the windows as feature row indices."""
        word_ids, row_indices = np.unique(
            np.append(windows, PADDING), return_inverse=True
        )
        return (
            word_ids[1:],
            self._features(encoded, word_ids[1:]),
            row_indices[:-1].reshape(windows.shape),
        )

    def _learn(
        self,
        encoded: _EncodedTexts,
        text_ids: np.ndarray,
        labels: np.ndarray,
        optimizer: Adam,
        pace: float,
    ) -> None:
        windows, offsets = encoded.windows(text_ids)
        logits = self._logits(*self._renumbered(encoded, windows)[1:])
        top_window_indices = np.lexsort([logits, offsets_to_parent_indices(offsets)])[
            offsets[1:] - 1
        ]
        word_ids, features, row_indices = self._renumbered(
            encoded, windows[:, top_window_indices]
        )
        d_network, d_features = compute_gradients(
            self.network, features, row_indices, labels
        )
        optimizer.step(d_network, pace * self.settings.network_rate)

        # With plain SGD, words shared by many toxic texts are learned faster than words found in only one.
        word_updates, subword_updates = np.hsplit(
            pace * self.settings.embedding_rate * d_features[1:], 2
        )
        np.subtract.at(
            self.word_vectors, encoded.word_buckets[word_ids - 1], word_updates
        )
        subwords, sizes = encoded.subwords(word_ids)
        character_updates = np.repeat(
            subword_updates / np.sqrt(sizes, dtype=np.float32)[:, None], sizes, axis=0
        )
        for buckets in subwords:
            np.subtract.at(self.character_vectors, buckets, character_updates)
        self.character_vectors[NO_SUBWORD] = 0

    @classmethod
    def fit(
        cls, texts: pa.Array, labels: np.ndarray, settings: ToxicitySettings
    ) -> "ToxicityModel":
        """Train a model on batches balanced between labels 0 and 1."""
        encoded = _EncodedTexts(texts, settings)
        rng = np.random.default_rng(settings.seed)
        vectors = np.zeros(
            (2, 1 << settings.bucket_bits, settings.dimensions), np.float32
        )
        network = init_network(2 * settings.dimensions, settings.hidden, rng)
        clean_ids, toxic_ids = (
            np.flatnonzero((labels == label) & (encoded.n_words > 0))
            for label in (0, 1)
        )
        if not len(clean_ids) or not len(toxic_ids):
            return cls(
                settings, *vectors, network, only_label=float(len(toxic_ids) > 0)
            )
        vectors[..., 0] = _log_count_ratios(encoded, clean_ids, toxic_ids)
        vectors[1, NO_SUBWORD] = 0
        model = cls(settings, *vectors, network)
        optimizer = Adam(network)
        for step in range(settings.steps):
            batch_ids = np.concatenate(
                [
                    rng.choice(clean_ids, _TEXTS_PER_LABEL),
                    rng.choice(toxic_ids, _TEXTS_PER_LABEL),
                ]
            )
            model._learn(
                encoded,
                batch_ids,
                labels[batch_ids],
                optimizer,
                pace=1 - step / settings.steps,
            )
        return model

"""A linear language classifier over averaged subword embeddings, with calibrated probabilities.

See Joulin et al., "Bag of tricks for efficient text classification", EACL 2017. The model is trained on
random passages of 1 to 64 words to make it robust to short texts. Held-out texts are then used to fit a
softmax temperature per passage length and to estimate accuracy at each confidence level (temperature
scaling and histogram binning; Guo et al., ICML 2017).
"""

import unicodedata
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa

from riskgrove.llm.arrays import (
    SPACE,
    sizes_to_offsets,
    numbered,
    offsets_to_parent_indices,
    concat_ranges,
    sums,
)
from riskgrove.llm.subwords import NO_SUBWORD, code_points, subword_buckets

_SUBWORD_LENGTHS = range(1, 5)
_PASSAGE_WORDS = 2 ** np.arange(7)
_BATCH_PASSAGES = 32
_CALIBRATION_INTERVAL = 5
_CALIBRATION_PASSAGES = 1000
_CONFIDENCE_LEVELS = np.linspace(0, 1, 11)
_INVERSE_TEMPERATURE_GRID = 2 ** np.linspace(-4, 6, 41)


@dataclass(frozen=True)
class LanguageSettings:
    """Model and training hyperparameters.

    Attributes:
        bucket_bits: Subwords are hashed into ``2 ** bucket_bits`` embedding buckets.
        dimensions: The embedding dimension.
        passages_per_language: The number of training passages sampled per language.
        learning_rate: The initial learning rate, which decays linearly to zero.
        seed: The random seed for initialization and sampling.
    """

    bucket_bits: int = 17
    dimensions: int = 16
    passages_per_language: int = 12_000
    learning_rate: float = 2.0
    seed: int = 0


def _normalize_code_point(code: int) -> int:
    return (
        ord(chr(code).lower()[0])
        if unicodedata.category(chr(code))[0] in "LM"
        else SPACE
    )


class NormalizedTexts:
    """Texts normalized to lowercase letters and combining marks, with every other character replaced by a space."""

    def __init__(self, texts: pa.Array):
        codes, self.bounds = code_points(texts)
        distinct_codes = np.flatnonzero(np.bincount(codes))
        code_map = np.zeros(distinct_codes.max(initial=0) + 1, np.uint32)
        code_map[distinct_codes] = [
            _normalize_code_point(code) for code in distinct_codes.tolist()
        ]
        self.codes = code_map.take(codes)
        self.alphabet = np.array(
            [code for code in np.unique(code_map).tolist() if chr(code).isalpha()],
            np.uint32,
        )
        in_word = self.codes != SPACE
        self.word_starts = np.flatnonzero(in_word & ~np.roll(in_word, 1))
        self.word_bounds = np.searchsorted(self.word_starts, self.bounds)

    def count(self, alphabet: np.ndarray) -> np.ndarray:
        """Count the letters in each text that belong to ``alphabet``."""
        in_alphabet = np.zeros(
            max(self.codes.max(initial=0), alphabet.max(initial=0)) + 1, np.int32
        )
        in_alphabet[alphabet] = 1
        return sums(in_alphabet.take(self.codes), self.bounds)


class _PassageSampler:
    """Samples passages from the texts selected by ``mask``, with equal probability for each language."""

    def __init__(
        self,
        normalized: NormalizedTexts,
        labels: np.ndarray,
        mask: np.ndarray,
        rng: np.random.Generator,
    ):
        self._letters = normalized
        self._labels = labels
        self._rng = rng
        self._texts = np.flatnonzero(mask)
        self._odds = np.cumsum(1 / np.bincount(labels[mask])[labels[mask]])
        self._spaces = np.flatnonzero(normalized.codes == SPACE)

    def draw(self, n_words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Sample one passage per length in ``n_words`` and return their code points, offsets and labels.

        A text shorter than the requested length is used in full.
        """
        text_idx = self._texts[
            np.searchsorted(self._odds, self._rng.random(len(n_words)) * self._odds[-1])
        ]
        text_start = self._letters.word_bounds[text_idx]
        text_stop = self._letters.word_bounds[text_idx + 1]
        first_word_idx = self._rng.integers(
            text_start, np.maximum(text_stop - n_words, text_start), endpoint=True
        )
        starts = self._letters.word_starts[first_word_idx] - 1
        last_word_start = self._letters.word_starts[
            np.minimum(first_word_idx + n_words, text_stop) - 1
        ]
        sizes = (
            self._spaces[np.searchsorted(self._spaces, last_word_start)] + 1 - starts
        )
        return (
            self._letters.codes[concat_ranges(starts, sizes)],
            sizes_to_offsets(sizes),
            self._labels[text_idx],
        )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language classifier. Its size depends on its settings, not on the corpus size.

    Attributes:
        languages: The class labels; empty if no labelled text contained a letter.
        embeddings: The embedding matrix, with one row per subword bucket.
        weights: The linear layer that maps a mean embedding to language logits.
        alphabet: The letters seen in training.
        sharpness: The inverse temperatures for texts of 1, 2, 4, ... words.
        reliability: The top-1 accuracy at softmax confidences of 0, 0.1, ..., 1.
    """

    languages: list[str]
    embeddings: np.ndarray
    weights: np.ndarray
    alphabet: np.ndarray
    sharpness: np.ndarray
    reliability: np.ndarray

    def logits(self, codes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute each text's logits from the mean of all its subword embeddings."""
        buckets = subword_buckets(
            codes, _SUBWORD_LENGTHS, len(self.embeddings).bit_length() - 1
        )
        totals = sums(
            sum(self.embeddings.take(bucket_ids, axis=0) for bucket_ids in buckets),
            offsets,
        )
        counts = sums(
            sum((bucket_ids != NO_SUBWORD).view(np.int8) for bucket_ids in buckets),
            offsets,
            np.int64,
        )
        return totals / np.maximum(counts, 1)[:, None] @ self.weights

    def predict(self, normalized: NormalizedTexts) -> tuple[np.ndarray, np.ndarray]:
        """Return the index and calibrated probability of the most likely language for each text."""
        inv_temps = np.interp(
            np.diff(normalized.word_bounds), _PASSAGE_WORDS, self.sharpness
        )
        probs = _softmax(
            self.logits(normalized.codes, normalized.bounds) * inv_temps[:, None]
        )
        return probs.argmax(axis=1), np.interp(
            probs.max(axis=1), _CONFIDENCE_LEVELS, self.reliability
        )


def _train_sgd(
    sampler: _PassageSampler,
    n_languages: int,
    settings: LanguageSettings,
    rng: np.random.Generator,
) -> tuple:
    """Fit and return the embeddings and weights using stochastic gradient descent on the cross-entropy loss."""
    embeddings = np.zeros((1 << settings.bucket_bits, settings.dimensions), np.float32)
    weights = (
        rng.normal(size=(settings.dimensions, n_languages)).astype(np.float32)
        / settings.dimensions**0.5
    )
    n_steps = settings.passages_per_language * n_languages // _BATCH_PASSAGES
    for step in range(n_steps):
        codes, offsets, labels = sampler.draw(
            rng.choice(_PASSAGE_WORDS, _BATCH_PASSAGES)
        )
        buckets = np.concatenate(
            subword_buckets(codes, _SUBWORD_LENGTHS, settings.bucket_bits)
        )
        rows = np.tile(offsets_to_parent_indices(offsets), len(_SUBWORD_LENGTHS))[
            buckets != NO_SUBWORD
        ]
        features, cols = np.unique(buckets[buckets != NO_SUBWORD], return_inverse=True)
        counts = np.bincount(
            rows * len(features) + cols, minlength=len(labels) * len(features)
        ).reshape(len(labels), -1)
        frequencies = counts.astype(np.float32) / counts.sum(
            axis=1, keepdims=True, dtype=np.float32
        )

        mean_embeddings = frequencies @ embeddings[features]
        grad_logits = _softmax(mean_embeddings @ weights)
        grad_logits[np.arange(len(labels)), labels] -= 1
        learning_rate = settings.learning_rate * (1 - step / n_steps)
        embeddings[features] -= learning_rate * (
            frequencies.T @ (grad_logits @ weights.T)
        )
        weights -= learning_rate / len(labels) * (mean_embeddings.T @ grad_logits)
    return embeddings, weights


def _fit_inverse_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    # Label smoothing keeps the temperature above zero when every passage is classified correctly.
    targets = np.eye(logits.shape[1])[labels] + 1 / logits.size
    log_likelihoods = [
        (targets * np.log(_softmax(logits * beta) + 1e-300)).sum()
        for beta in _INVERSE_TEMPERATURE_GRID
    ]
    return _INVERSE_TEMPERATURE_GRID[np.argmax(log_likelihoods)]


def _isotonic_regression(successes: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Return a non-decreasing fit of ``successes / totals``, pooling adjacent bins that violate monotonicity."""
    bins = range(len(successes))
    pooled = {
        (a, b): successes[a : b + 1].sum() / totals[a : b + 1].sum()
        for a in bins
        for b in bins[a:]
    }
    return np.array(
        [max(min(pooled[a, b] for b in bins[i:]) for a in bins[: i + 1]) for i in bins]
    )


def _calibrate_model(
    model: LanguageModel, holdout_sampler: _PassageSampler
) -> LanguageModel:
    # Give each bin one perfectly calibrated pseudo-observation, so empty bins default to their nominal confidence.
    inv_temps = []
    n_passages = np.ones(len(_CONFIDENCE_LEVELS))
    n_correct = _CONFIDENCE_LEVELS.copy()
    for n_words in _PASSAGE_WORDS:
        codes, offsets, labels = holdout_sampler.draw(
            np.full(_CALIBRATION_PASSAGES, n_words)
        )
        logits = model.logits(codes, offsets)
        inv_temps.append(_fit_inverse_temperature(logits, labels))
        bins = np.abs(
            _softmax(logits * inv_temps[-1]).max(axis=1, keepdims=True)
            - _CONFIDENCE_LEVELS
        ).argmin(axis=1)
        np.add.at(n_passages, bins, 1)
        np.add.at(n_correct, bins, logits.argmax(axis=1) == labels)
    return replace(
        model,
        sharpness=np.array(inv_temps),
        reliability=_isotonic_regression(n_correct, n_passages),
    )


def fit_language_model(
    texts: pa.Array, languages: pa.Array, settings: LanguageSettings
) -> LanguageModel:
    """Fit a model using an 80/20 train/calibration split per language. Texts must be sorted by language."""
    normalized = NormalizedTexts(texts)
    rng = np.random.default_rng(settings.seed)
    if not (has_letter := normalized.count(normalized.alphabet) > 0).all():
        return fit_language_model(
            texts.filter(has_letter), languages.filter(has_letter), settings
        )
    classes, labels = numbered(languages)
    index_in_class = np.arange(len(labels)) - np.searchsorted(labels, labels)
    is_holdout = index_in_class % _CALIBRATION_INTERVAL == _CALIBRATION_INTERVAL - 1

    embeddings, weights = _train_sgd(
        _PassageSampler(normalized, labels, ~is_holdout, rng),
        len(classes),
        settings,
        rng,
    )
    if len(classes) < settings.dimensions:
        # The model is linear, so with few languages it is cheaper to precompute the logits for each bucket.
        embeddings = embeddings @ weights
        weights = np.eye(len(classes))
    identity_calibration = np.ones(len(_PASSAGE_WORDS)), _CONFIDENCE_LEVELS
    model = LanguageModel(
        classes.to_pylist(),
        embeddings,
        weights,
        normalized.alphabet,
        *identity_calibration,
    )
    return (
        _calibrate_model(model, _PassageSampler(normalized, labels, is_holdout, rng))
        if is_holdout.any()
        else model
    )

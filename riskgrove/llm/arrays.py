"""NumPy views of Arrow string arrays, for tasks that process their partition in blocks.

Nested lists are stored as flat values plus ``offsets``: list ``i`` is ``values[offsets[i]:offsets[i + 1]]``.
"""

import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = ord(" ")


def _build_translation_table(separators: str, lower_case: bool) -> bytes:
    upper, lower = (
        (string.ascii_uppercase, string.ascii_lowercase) if lower_case else ("", "")
    )
    return bytes.maketrans(
        (separators + upper).encode(), (" " * len(separators) + lower).encode()
    )


# Byte translation tables for word tokenization. Non-ASCII bytes are always part of a word and are never changed.
CASE_SENSITIVE_TABLE = _build_translation_table(string.whitespace, lower_case=False)
LOWERCASE_TABLE = _build_translation_table(string.whitespace, lower_case=True)
STRIP_PUNCTUATION_TABLE = _build_translation_table(
    "".join(chr(code) for code in range(128) if not chr(code).isalnum()),
    lower_case=True,
)


def split_batches(
    batches: Iterable[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into non-empty slices with about ``block_bytes`` of ``text`` each."""
    for batch in batches:
        for start, stop in split_balanced_ranges(
            pc.binary_length(batch["text"]).to_numpy() + 1, block_bytes
        ):
            yield batch.slice(start, stop - start)


def split_balanced_ranges(sizes: np.ndarray, limit: int) -> list[tuple[int, int]]:
    """Partition positive ``sizes`` into balanced index ranges. A range exceeds ``limit`` by at most its last item."""
    offsets = sizes_to_offsets(sizes)
    split_points = np.linspace(0, offsets[-1], -(-offsets[-1] // limit) + 1)
    return list(pairwise(np.unique(np.searchsorted(offsets, split_points)).tolist()))


def sizes_to_offsets(sizes) -> np.ndarray:
    """Convert list sizes to start offsets, followed by the end offset of the last list."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the parent list of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``sizes``."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def range_coverage_mask(starts: np.ndarray, stops: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length ``size`` marking the positions covered by any range."""
    return (
        np.cumsum(
            np.bincount(starts, minlength=size + 1)
            - np.bincount(stops, minlength=size + 1)
        )[:size]
        > 0
    )


def sums(values: np.ndarray, offsets: np.ndarray, dtype=None) -> np.ndarray:
    """Sum each list along the first axis. Empty lists sum to zero."""
    non_empty = np.flatnonzero(np.diff(offsets))
    totals = np.zeros((len(offsets) - 1, *values.shape[1:]), dtype or values.dtype)
    totals[non_empty] = np.add.reduceat(values, offsets[non_empty], dtype=totals.dtype)
    return totals


def changes(*columns: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first row and each row that differs from the previous one."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return changed


def flatten_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat bytes and offsets of a string array, which must not contain nulls."""
    strings = strings.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = strings.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(strings) + 1, strings.offset * 8
    )
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from flat bytes and offsets. Inverse of ``flatten_bytes``."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def list_array(values, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def wrap_strings(strings: pa.Array, prefix: bytes, suffix: bytes) -> pa.Array:
    """Add a prefix and suffix to each string, returning a binary array."""
    prefix, suffix, separator = (
        pa.scalar(part, pa.large_binary()) for part in (prefix, suffix, b"")
    )
    return pc.binary_join_element_wise(
        prefix, strings.cast(pa.large_binary()), suffix, separator
    )


def numbered(values: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Dictionary-encode an array, returning the distinct values and each element's index into them."""
    encoded = pc.dictionary_encode(values)
    return encoded.dictionary, encoded.indices.to_numpy()


@dataclass(frozen=True)
class Words:
    """A batch of texts tokenized into words.

    Attributes:
        data: The bytes of all words, each followed by one space.
        starts: Byte offsets of the words in ``data``, including their trailing spaces.
        bounds: Offsets of the texts, measured in words.
    """

    data: np.ndarray
    starts: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, translation_table: bytes) -> "Words":
        """Tokenize texts by applying ``translation_table`` and splitting on spaces."""
        raw, text_offsets = flatten_bytes(wrap_strings(texts, b"", b" "))
        data = np.frombuffer(raw.tobytes().translate(translation_table), np.uint8)
        in_word = data != SPACE
        prev_in_word = np.roll(in_word, 1)
        offsets = np.searchsorted(np.flatnonzero(in_word & ~prev_in_word), text_offsets)
        data = data[in_word | prev_in_word]
        return cls(
            data, np.concatenate([[0], np.flatnonzero(data == SPACE) + 1]), offsets
        )

    def __len__(self) -> int:
        return len(self.starts) - 1

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def numbered(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the words, returning the vocabulary and each word's index into it."""
        padded_words, indices = numbered(binary_array(self.data, self.starts))
        return pc.binary_slice(padded_words, 0, -1).view(pa.large_string()), indices

    def joined(self, mask: np.ndarray) -> pa.Array:
        """Rebuild each text from the words selected by ``mask``, separated by single spaces."""
        sizes = np.diff(self.starts)
        padded_texts = binary_array(
            self.data[np.repeat(mask, sizes)],
            sizes_to_offsets(sizes * mask)[self.bounds],
        )
        return pc.ascii_rtrim(padded_texts.view(pa.large_string()), " ").cast(
            pa.string()
        )

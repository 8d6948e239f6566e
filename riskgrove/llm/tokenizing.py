"""Token ids of blocks of text, from a vocabulary file of the ``tokenizers`` library."""

import os
from array import array

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from riskgrove.llm.arrays import CASE_SENSITIVE_TABLE, Words, flatten_bytes

_WORD_CACHE_SIZE = 600_000
# The library's result takes some hundred bytes per token, so it is asked for few strings at a time.
_STRINGS_PER_CALL = 256
_PROBE_TEXT = " It's  2 o'clock,\tnaïve\r\n(well-known)\x0b\x0cΟΔΟΣ 語 "


class TextEncoder:
    """Encodes whole texts without special tokens, truncation or padding.

    A tokenizer that splits at white space and discards it gives a word the same ids wherever it
    stands. Each distinct word is then encoded only once, which is several times faster.

    Attributes:
        dtype: The narrower of 16 and 32 bits that holds every id, ``largest_id`` included.
    """

    def __init__(self, definition: str, largest_id: int = 0):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        largest_id = max(largest_id, *self._tokenizer.get_vocab().values())
        self.dtype = np.dtype(np.uint16 if largest_id < 1 << 16 else np.uint32)
        self._by_word = self._packed_ids([_PROBE_TEXT, " \n"]) == [
            b"".join(self._packed_ids(_PROBE_TEXT.split())),
            b"",
        ]
        self._known: dict[str, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, and their bounds."""
        if self._by_word:
            words = Words.of(texts, CASE_SENSITIVE_TABLE)
            distinct, numbers = words.numbered()
            data, bounds = flatten_bytes(
                self._word_ids(distinct.to_numpy(zero_copy_only=False).tolist()).take(
                    numbers
                )
            )
            bounds = bounds[words.bounds]
        else:
            data, bounds = flatten_bytes(
                pa.array(self._packed_ids(texts.to_pylist()), pa.large_binary())
            )
        return data.view(self.dtype), bounds // self.dtype.itemsize

    def _word_ids(self, words: list[str]) -> pa.Array:
        new = [word for word in words if word not in self._known]
        self._known.update(zip(new, self._packed_ids(new), strict=True))
        packed = pa.array([self._known[word] for word in words], pa.large_binary())
        # Common words turn up early, so the latest arrivals are the ones to forget.
        while len(self._known) > _WORD_CACHE_SIZE:
            self._known.popitem()
        return packed

    def _packed_ids(self, strings: list[str]) -> list[bytes]:
        # A task has one core. The library would start a thread, with a cache of its own, for each of the machine's.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        packed, code = [], self.dtype.char
        for first in range(0, len(strings), _STRINGS_PER_CALL):
            some = strings[first : first + _STRINGS_PER_CALL]
            encodings = self._tokenizer.encode_batch_fast(
                some, add_special_tokens=False
            )
            packed += [array(code, encoding.ids).tobytes() for encoding in encodings]
        return packed

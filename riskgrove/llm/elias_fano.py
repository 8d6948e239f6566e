"""Elias-Fano encoding: sorted integers in about ``2 + log2(largest / count)`` bits each, with random access.

See Vigna, "Quasi-succinct indices", WSDM 2013. The low bits of all values are packed contiguously.
The high bits are unary-coded: value ``i`` sets bit ``high + i``. Decoding it requires finding the
``i``-th set bit, using a rank directory that stores one 32-bit count per 512 bits.
"""

import struct
from dataclasses import dataclass

import numpy as np

_HEADER = "<IBI"
_HEADER_BYTES = struct.calcsize(_HEADER)
_BLOCK_BYTES = 64
# Select lookup table: for each byte value, its set bit positions in ascending order, then its unset bit positions.
_SET_BITS = np.argsort(
    1 - (np.arange(256)[:, None] >> np.arange(8) & 1), axis=1, kind="stable"
).astype(np.uint8)


@dataclass(frozen=True)
class EliasFano:
    """An encoded non-decreasing sequence of fewer than 2^32 unsigned 64-bit integers.

    Attributes:
        size: The number of values.
        low_width: The number of bits per value stored in ``low``.
        low: The low bits, packed in little-endian bit order.
        high: The unary bit vector, with one row per block.
        ones_before: The rank directory: the number of set bits preceding each block.
    """

    size: int
    low_width: int
    low: np.ndarray
    high: np.ndarray
    ones_before: np.ndarray

    @classmethod
    def encode(cls, values: np.ndarray) -> "EliasFano":
        """Encode the values, raising ``ValueError`` if they are not in non-decreasing order."""
        values = np.asarray(values, np.uint64)
        if (values[1:] < values[:-1]).any():
            raise ValueError("Elias-Fano coding needs values in ascending order")
        mean_gap = int(values[-1]) // len(values) if len(values) else 0
        low_width = max(mean_gap.bit_length() - 1, 0)
        value_bits = np.unpackbits(
            values.astype("<u8").view(np.uint8).reshape(-1, 8),
            axis=1,
            bitorder="little",
        )
        low = np.packbits(value_bits[:, :low_width], bitorder="little")

        set_positions = (values >> low_width).astype(np.int64) + np.arange(len(values))
        unary = np.zeros(
            (set_positions.max(initial=0) // (8 * _BLOCK_BYTES) + 1, 8 * _BLOCK_BYTES),
            bool,
        )
        unary.flat[set_positions] = True
        block_popcounts = unary.sum(axis=1)
        ones_before = (np.cumsum(block_popcounts) - block_popcounts).astype("<u4")
        return cls(
            len(values),
            low_width,
            low,
            np.packbits(unary, axis=1, bitorder="little"),
            ones_before,
        )

    def select(self, indices: np.ndarray) -> np.ndarray:
        """Return the values at zero-based ``indices``. Each lookup searches the rank directory and scans one block."""
        indices = np.asarray(indices, np.int64)
        if ((indices < 0) | (indices >= self.size)).any():
            raise IndexError(f"There are only {self.size} values")
        block = np.searchsorted(self.ones_before, indices, side="right") - 1
        rank_in_block = indices - self.ones_before[block]
        byte_popcounts = np.bitwise_count(self.high[block])
        is_skipped = (
            np.cumsum(byte_popcounts, axis=1, dtype=np.int16) <= rank_in_block[:, None]
        )
        byte = is_skipped.sum(axis=1)
        bit = _SET_BITS[
            self.high[block, byte],
            rank_in_block - (byte_popcounts * is_skipped).sum(axis=1, dtype=np.int64),
        ]

        values = ((block * _BLOCK_BYTES + byte) * 8 + bit - indices).astype(
            np.uint64
        ) << self.low_width
        for shift in range(self.low_width):
            bit_offsets = indices * self.low_width + shift
            values |= (self.low[bit_offsets >> 3] >> (bit_offsets & 7) & 1).astype(
                np.uint64
            ) << shift
        return values

    def to_bytes(self) -> bytes:
        """Serialize a header (size, low width, block count) followed by the three arrays, all little-endian."""
        header = struct.pack(_HEADER, self.size, self.low_width, len(self.high))
        return (
            header
            + self.low.tobytes()
            + self.high.tobytes()
            + self.ones_before.tobytes()
        )

    @classmethod
    def read(cls, stream) -> "EliasFano":
        """Deserialize the output of ``to_bytes`` from a binary stream."""
        size, low_width, n_blocks = struct.unpack(_HEADER, stream.read(_HEADER_BYTES))
        low = np.frombuffer(stream.read(-(-size * low_width // 8)), np.uint8)
        high = np.frombuffer(stream.read(n_blocks * _BLOCK_BYTES), np.uint8).reshape(
            n_blocks, _BLOCK_BYTES
        )
        return cls(
            size, low_width, low, high, np.frombuffer(stream.read(4 * n_blocks), "<u4")
        )

"""Shuffle billions of small integer records as compressed binary payloads instead of individual rows.

One Spark row per word of a corpus would be several times the size of the text. Instead, each task
hash-partitions its records into buckets and packs them into one payload per bucket for Spark to shuffle.
Records are the columns of an int64 matrix whose first row is the partition key.
"""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame

from riskgrove.llm.arrays import changes
from riskgrove.llm.hashing import avalanche

PAYLOAD_SCHEMA = "address long, held boolean, parcel binary"
_ARROW_SCHEMA = pa.schema(
    {"address": pa.int64(), "held": pa.bool_(), "parcel": pa.binary()}
)


def pack(records: np.ndarray) -> bytes:
    """Delta- and zigzag-encode records, then compress them by byte plane. Sorted fields compress very well."""
    deltas = np.diff(records, prepend=0)
    zigzag = np.ascontiguousarray((deltas << 1) ^ (deltas >> 63))
    planes = np.ascontiguousarray(zigzag.view(np.uint8).reshape(*deltas.shape, 8).mT)
    return bytes([len(records)]) + zstandard.compress(planes.ravel(), 1)


def unpack(payload: bytes) -> np.ndarray:
    """Decode a payload produced by ``pack``."""
    planes = np.frombuffer(zstandard.decompress(payload[1:]), np.uint8).reshape(
        payload[0], 8, -1
    )
    zigzag = np.stack(planes.swapaxes(0, 1), axis=-1).view(np.uint64)[..., 0]
    return np.cumsum((zigzag >> 1) ^ -(zigzag & 1), axis=1).view(np.int64)


def _unpack_payloads(payloads: pa.Table) -> np.ndarray:
    return np.hstack([unpack(payload.as_py()) for payload in payloads["parcel"]])


@dataclass(frozen=True)
class ShuffleRouter:
    """Hash-partitions records by key into ``n_buckets`` buckets, each of which must fit in a task's memory.

    A task writes to at most ``fan_out`` buckets to keep payloads large. If there are more buckets,
    payloads are first routed to bucket ranges and then repartitioned, as in a radix sort.
    """

    n_buckets: int
    fan_out: int = 4096

    def _spans(self) -> list[int]:
        """Return the number of buckets that one address covers at each hop."""
        spans = [1]
        while spans[0] * self.fan_out < self.n_buckets:
            spans.insert(0, spans[0] * self.fan_out)
        return spans

    def send(self, records: np.ndarray, held: bool = False, hop: int = 0) -> pa.Table:
        """Partition records into payloads. ``answer`` forwards ``held`` payloads, still packed, with its results."""
        span = self._spans()[hop]
        range_ids = (avalanche(records[0]) % self.n_buckets // span).astype(
            np.min_scalar_type(self.n_buckets // span)
        )
        order = np.argsort(range_ids, kind="stable")
        records, rows = records.take(order, axis=1), []
        for start, stop in pairwise(
            [*np.flatnonzero(changes(range_ids.take(order))), len(order)]
        ):
            batch = records[:, start:stop]
            first_bucket = int(range_ids[order[start]]) * span
            # Derive the bucket within the range from the contents so that task retries are deterministic.
            bucket_offset = int(avalanche(batch.sum(keepdims=True))[0, 0]) % min(
                span, self.n_buckets - first_bucket
            )
            rows.append(
                {
                    "address": first_bucket + bucket_offset,
                    "held": held,
                    "parcel": pack(batch),
                }
            )
        return pa.Table.from_pylist(rows, _ARROW_SCHEMA)

    def _forwarded(
        self, payloads: DataFrame, hop: int, transform: Callable | None = None
    ) -> DataFrame:
        def forward(group: pa.Table) -> pa.Table:
            held = group.filter(pc.field("held"))
            pending = group.filter(~pc.field("held"))
            if transform:
                held = held.set_column(1, "held", pc.invert(held["held"]))
            if not len(pending):
                return held
            return pa.concat_tables(
                [
                    held,
                    self.send(
                        (
                            transform(_unpack_payloads(pending))
                            if transform
                            else _unpack_payloads(pending)
                        ),
                        hop=hop,
                    ),
                ]
            )

        return payloads.groupBy("address").applyInArrow(forward, PAYLOAD_SCHEMA)

    def _in_buckets(self, payloads: DataFrame) -> DataFrame:
        for hop in range(1, len(self._spans())):
            payloads = self._forwarded(payloads, hop)
        return payloads

    def answer(
        self, payloads: DataFrame, transform: Callable[[np.ndarray], np.ndarray]
    ) -> DataFrame:
        """Apply ``transform`` to each bucket's records and return the results as new payloads."""
        return self._forwarded(self._in_buckets(payloads), 0, transform)

    def deliver(
        self,
        payloads: DataFrame,
        handler: Callable[[np.ndarray], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Apply ``handler`` to each bucket's records and return the resulting rows."""
        return (
            self._in_buckets(payloads)
            .groupBy("address")
            .applyInArrow(lambda group: handler(_unpack_payloads(group)), schema)
        )

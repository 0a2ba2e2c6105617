"""Shuffle billions of small entries, such as (hash, document) pairs, without creating a Spark row for each.

Entries are the columns of a matrix of 64-bit integers. Each task hash-partitions its entries into buckets by their
first field and emits one compressed *packet* per bucket.

The bucket count grows with the data while the entries per task do not, so packets would shrink to single entries.
Above ``MAX_FAN_OUT`` buckets, entries are therefore shuffled in multiple *hops*, each of which determines one digit
of the bucket id, as in a radix sort.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, GroupedData

from tripmill.llm.arrays import mix64, run_offsets

PACKET_SCHEMA = "bucket bigint, count bigint, entries binary"
ENTRIES_PER_BUNDLE = 1_500_000
MAX_FAN_OUT = 8192


def pack_entries(
    entries: np.ndarray, num_buckets: int, first_bucket: int = 0, **labels: object
) -> Iterator[pa.RecordBatch]:
    """Pack entries into one row per non-empty bucket, with the ``PACKET_SCHEMA`` columns followed by the labels.

    Bytes of equal significance are stored together (byte shuffling), so ids and small numbers compress very well.
    """
    entries = np.ascontiguousarray(entries)
    bucket_ids = (mix64(entries[0].view(np.uint64)) % np.uint64(num_buckets)).astype(
        np.min_scalar_type(num_buckets)
    )
    order = np.argsort(bucket_ids, kind="stable")
    rows = []
    for start, end in pairwise(run_offsets(bucket_ids[order]).tolist()):
        entry_bytes = (
            entries.take(order[start:end], axis=1)
            .view(np.uint8)
            .reshape(len(entries), end - start, 8)
        )
        payload = pa.compress(
            np.ascontiguousarray(entry_bytes.transpose(0, 2, 1)), "zstd", asbytes=True
        )
        bucket = first_bucket + int(bucket_ids[order[start]])
        rows.append(
            {"bucket": bucket, "count": end - start, "entries": payload, **labels}
        )
    if rows:
        yield pa.RecordBatch.from_pylist(rows)


def _concat_and_clear(chunks: list[np.ndarray]) -> np.ndarray:
    """Concatenate the chunks and clear the list, so entries are not in memory twice while the caller processes them."""
    combined = np.hstack(chunks)
    chunks.clear()
    return combined


def unpack_entries(
    batches: Iterable[pa.RecordBatch], fields: int
) -> Iterator[np.ndarray]:
    """Yield the packets' entries in bounded chunks, so that a hot bucket can be reduced as it streams in."""
    buffer, buffered_count = [], 0
    for batch in batches:
        for count, payload in zip(
            batch["count"].to_pylist(), batch["entries"], strict=True
        ):
            byte_planes = np.frombuffer(
                pa.decompress(payload.as_buffer(), fields * 8 * count, "zstd"), np.uint8
            )
            entry_bytes = np.ascontiguousarray(
                byte_planes.reshape(fields, 8, count).transpose(0, 2, 1)
            )
            buffer.append(entry_bytes.view(np.int64).reshape(fields, count))
            buffered_count += count
            if buffered_count > ENTRIES_PER_BUNDLE:
                yield _concat_and_clear(buffer)
                buffered_count = 0
    if buffer:
        yield _concat_and_clear(buffer)


@dataclass(frozen=True)
class ShuffleRoute:
    """A multi-hop shuffle that routes entries, each with ``fields`` values, to ``fan_out ** hops`` buckets.

    Bucket id digits that are not yet determined come from the sender's partition id. This keeps intermediate buckets
    about as small as the final ones and makes routing deterministic across task retries.
    """

    fields: int
    fan_out: int
    hops: int

    @classmethod
    def to(cls, num_buckets: int, fields: int) -> ShuffleRoute:
        """Create the route with the fewest hops that provides at least ``num_buckets`` buckets."""
        hops = max(1, math.ceil(math.log2(num_buckets) / math.log2(MAX_FAN_OUT)))
        return cls(fields, min(math.ceil(num_buckets ** (1 / hops)), MAX_FAN_OUT), hops)

    def send(self, entries: np.ndarray, **labels: object) -> Iterator[pa.RecordBatch]:
        """Pack entries for the first hop. Must be called inside a Spark task."""
        first_bucket = (
            TaskContext.get().partitionId() * self.fan_out % self.fan_out**self.hops
        )
        return pack_entries(entries, self.fan_out, first_bucket, **labels)

    def gather(self, packets: DataFrame, *labels: str) -> GroupedData:
        """Group packets so that all entries with the same labels and first field are in one group."""
        for hop in range(2, self.hops + 1):
            packets = self._relay(packets, self.fan_out**hop, labels)
        return packets.groupBy("bucket", *labels)

    def _relay(
        self, packets: DataFrame, num_buckets: int, labels: tuple[str, ...]
    ) -> DataFrame:
        def repack(
            key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            bucket, *values = (part.as_py() for part in key)
            for chunk in unpack_entries(batches, self.fields):
                yield from pack_entries(
                    chunk,
                    num_buckets,
                    bucket - bucket % num_buckets,
                    **dict(zip(labels, values, strict=True)),
                )

        return packets.groupBy("bucket", *labels).applyInArrow(repack, packets.schema)

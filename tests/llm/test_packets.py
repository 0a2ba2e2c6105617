from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pytest

from tripmill.llm.packets import (
    MAX_FAN_OUT,
    PACKET_SCHEMA,
    ShuffleRoute,
    unpack_entries,
)


@pytest.mark.parametrize(
    ("buckets", "hops"),
    [
        (1, 1),
        (MAX_FAN_OUT, 1),
        (MAX_FAN_OUT + 1, 2),
        (MAX_FAN_OUT**2, 2),
        (MAX_FAN_OUT**2 + 1, 3),
    ],
)
def test_route_reaches_all_buckets_with_bounded_fan_out(buckets, hops):
    route = ShuffleRoute.to(buckets, fields=2)
    assert (
        route.hops == hops
        and route.fan_out <= MAX_FAN_OUT
        and route.fan_out**hops >= buckets
    )


@pytest.mark.parametrize("route", [ShuffleRoute(2, 27, 1), ShuffleRoute(2, 3, 3)])
def test_shuffle_groups_entries_by_key_across_input_partitions(spark, route):
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["id"].to_numpy()
            yield from route.send(np.stack([ids % 1000, ids]))

    def receive(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for keys, ids in unpack_entries(batches, route.fields):
            yield pa.record_batch(
                {
                    "bucket": np.full(len(keys), key[0].as_py()),
                    "key": keys,
                    "number": ids,
                }
            )

    packets_df = spark.range(5000, numPartitions=11).mapInArrow(send, PACKET_SCHEMA)
    rows = (
        route.gather(packets_df)
        .applyInArrow(receive, "bucket bigint, key bigint, number bigint")
        .collect()
    )
    assert sorted(row.number for row in rows) == list(range(5000))
    assert len({(row.key, row.bucket) for row in rows}) == 1000
    bucket_sizes = Counter(row.bucket for row in rows)
    assert (
        sorted(bucket_sizes) == list(range(27))
        and max(bucket_sizes.values()) < 2 * 5000 / 27
    )

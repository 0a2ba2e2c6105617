"""Size-balanced sharding by range partitioning on sampled splitters.

Records are ordered by their *position*, a sort key of ``(key, id)``. A size-weighted sample gives quantile splitters,
which partition the records into ranges. Range sizes are computed exactly, and oversized ranges are sampled and split
again. Each shard consists of consecutive ranges, so no task has to sort a whole shard. Only splitters and range
totals are collected to the driver: about a hundred per shard, and a few per ``max_range_bytes`` of data.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Sequence
from itertools import count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmill.frames import collect_metadata_rows
from tripmill.functions import ColumnOrName, as_column
from tripmill.llm.corpus import array_literal, null_to_empty, workspace
from tripmill.storage import unique_name

RECORD_OVERHEAD_BYTES = 16
SPLITS_PER_SHARD = 32
MAX_SPLITS_PER_RANGE = 4096
SAMPLES_PER_SPLIT = 8

SortKey = tuple[int | str | None, int | str | None]


class KeyRange(NamedTuple):
    """Statistics for the records between two splitters. ``offset`` is the total size of all preceding records."""

    number: int
    offset: int
    size: int
    rows: int
    first: SortKey
    last: SortKey


def document_size() -> Column:
    """Return the text's length in UTF-8 bytes plus a fixed per-record overhead."""
    return F.octet_length(null_to_empty("text")).cast("long") + RECORD_OVERHEAD_BYTES


def find_range_index(value: Column, splitters: Sequence, splitter_type: str) -> Column:
    """Count the sorted splitters less than or equal to ``value``, using binary search."""
    splitter_array = array_literal(splitters, splitter_type)
    steps = array_literal(
        [1 << bit for bit in reversed(range(len(splitters).bit_length()))], "int"
    )

    def advance(index: Column, step: Column) -> Column:
        return F.when(
            F.get(splitter_array, index + step - 1) <= value, index + step
        ).otherwise(index)

    return F.aggregate(steps, F.lit(0), advance)


def _nulls_first_key(position: SortKey) -> list[tuple]:
    return [(value is not None, value) for value in position]


def _compute_range_sizes(
    ranged_records: DataFrame, splitter_count: int
) -> list[KeyRange]:
    totals = ranged_records.groupBy("range").agg(
        F.sum("size"), F.count("*"), F.min("position"), F.max("position")
    )
    ranges, offset = [], 0
    for range_id, size, row_count, first, last in sorted(
        collect_metadata_rows(totals, splitter_count + 1)
    ):
        ranges.append(
            KeyRange(range_id, offset, size, row_count, tuple(first), tuple(last))
        )
        offset += size
    return ranges


def _sample_quantiles(
    ranged_records: DataFrame, split_sizes: dict[int, float], seed: int
) -> list[tuple[int, SortKey]]:
    """Return sorted sample positions that divide each range in ``split_sizes`` into splits of about its target size."""
    split_size_array = array_literal(
        [split_sizes.get(range_id) for range_id in range(max(split_sizes) + 1)],
        "double",
    )
    stride = F.col("piece_size") / SAMPLES_PER_SPLIT
    uniform = F.pmod(F.xxhash64("position", F.lit(seed)), F.lit(2**40)) / 2**40
    sample = (
        ranged_records.withColumn("piece_size", F.get(split_size_array, "range"))
        .filter(uniform * stride < F.col("size"))
        .groupBy("range", "piece_size", "position")
        .agg(F.sum(F.greatest("size", stride)).alias("weight"))
    )
    range_window = Window.partitionBy("range").orderBy("position")
    split_starts = (
        sample.withColumn(
            "piece",
            F.floor(
                (F.sum("weight").over(range_window) - F.col("weight"))
                / F.col("piece_size")
            ),
        )
        .withColumn("opens", F.col("piece") > F.lag("piece").over(range_window))
        .filter("opens")
    )
    quantiles = [
        (range_id, tuple(position))
        for range_id, position in split_starts.select("range", "position").collect()
    ]
    return sorted(quantiles, key=lambda quantile: _nulls_first_key(quantile[1]))


def _split_oversized_ranges(
    ranged_records: DataFrame,
    oversized: Sequence[KeyRange],
    unit_size: float,
    seed: int,
) -> set[SortKey]:
    """Return splitters for every oversized range. They fall between keys, unless one key spans several quantiles."""
    split_sizes = {
        key_range.number: key_range.size
        / min(
            SPLITS_PER_SHARD * math.ceil(key_range.size / unit_size),
            MAX_SPLITS_PER_RANGE,
        )
        for key_range in oversized
    }
    quantiles = _sample_quantiles(ranged_records, split_sizes, seed)
    sampled_range_ids = {range_id for range_id, _ in quantiles}
    quantiles += [
        (key_range.number, key_range.last)
        for key_range in oversized
        if key_range.number not in sampled_range_ids
    ]
    previous_key = {key_range.number: key_range.first[0] for key_range in oversized}
    splitters = set()
    for range_id, (key, record_id) in quantiles:
        splitters.add((key, record_id if key == previous_key[range_id] else None))
        previous_key[range_id] = key
    return splitters


def assign_shards(
    records: DataFrame,
    num_shards: int,
    key: ColumnOrName,
    size: ColumnOrName,
    record_id: ColumnOrName = "doc_id",
    tolerance: float = 0.001,
    max_range_bytes: int = 1 << 30,
) -> DataFrame:
    """Add each record's ``shard`` and its ``slot`` within that shard, both zero-based and ordered by key and id.

    Keys and ids are integers or strings, and nulls sort first. Each shard boundary deviates from its ideal offset by
    at most ``tolerance`` of a shard, or half a record; records with equal keys are split only to meet that bound.
    A null size, or one below 1, counts as 1. Rows with the same key and id get consecutive slots in one shard.
    A shard can be empty only if some records are larger than a shard.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    position = F.struct(as_column(key).alias("key"), as_column(record_id).alias("id"))
    record_sizes = records.select(
        position.alias("position"),
        F.greatest(size, F.lit(1)).cast("long").alias("size"),
    )
    position_type = record_sizes.schema["position"].dataType.simpleString()
    splitters: set[SortKey] = set()

    def get_range_id(value: Column) -> Column:
        sorted_splitters = [
            {"key": key, "id": tiebreaker}
            for key, tiebreaker in sorted(splitters, key=_nulls_first_key)
        ]
        return find_range_index(value, sorted_splitters, position_type)

    def get_shard_id(key_range: KeyRange) -> int:
        return (2 * key_range.offset + key_range.size) * num_shards // (2 * total_size)

    def is_oversized(key_range: KeyRange) -> bool:
        start = key_range.offset * num_shards / total_size
        end = (key_range.offset + key_range.size) * num_shards / total_size
        boundary_error = max(
            get_shard_id(key_range) - start, end - get_shard_id(key_range) - 1
        )
        return key_range.first != key_range.last and (
            boundary_error > tolerance or key_range.size > max_range_bytes
        )

    with workspace(records.sparkSession, "sharding") as store:
        record_sizes = store(record_sizes)
        for iteration in count():
            ranged_records = record_sizes.withColumn(
                "range", get_range_id(F.col("position"))
            )
            ranges = _compute_range_sizes(ranged_records, len(splitters))
            total_size = sum(key_range.size for key_range in ranges)
            oversized = list(filter(is_oversized, ranges))
            if not oversized:
                break
            unit_size = min(
                total_size / num_shards, max_range_bytes * SPLITS_PER_SHARD / 4
            )
            splitters |= _split_oversized_ranges(
                ranged_records, oversized, unit_size, iteration
            )

    range_starts = [None] * (len(splitters) + 1)
    shard_row_counts = Counter()
    for key_range in ranges:
        range_starts[key_range.number] = {
            "shard": get_shard_id(key_range),
            "slot": shard_row_counts[get_shard_id(key_range)],
        }
        shard_row_counts[get_shard_id(key_range)] += key_range.rows
    position_col = unique_name("position")
    range_col = unique_name("range")
    range_start = F.get(
        array_literal(range_starts, "struct<shard:int,slot:bigint>"), range_col
    )
    slot = (
        range_start["slot"]
        + F.row_number().over(Window.partitionBy(range_col).orderBy(position_col))
        - 1
    )
    # Without the explode, Spark would evaluate a local relation eagerly and parse the splitters for every row.
    with_ranges = records.withColumn(
        position_col, F.explode(F.array(position))
    ).withColumn(range_col, get_range_id(F.col(position_col)))
    return with_ranges.withColumns({"shard": range_start["shard"], "slot": slot}).drop(
        position_col, range_col
    )


def write_shards(sharded_records: DataFrame, path: str) -> None:
    """Write Parquet partitioned by shard, with files in slot order. ``path`` must not exist yet."""
    sharded_records.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)

"""Pack pieces into as few sequences as possible using minimum bin slack (Gupta and Ho, 1999).

Pieces of equal length are interchangeable, so the plan is built from a length histogram, whose size is bounded by
the sequence capacity regardless of corpus size. Each bin starts with the longest remaining piece, and a subset-sum
search fills it with the least slack. That pattern is repeated as often as the remaining counts allow, and its pieces
are then removed. Spark ranks the pieces within each length and looks up their positions in the plan.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmill.frames import collect_metadata_rows, create_local_df, materialise
from tripmill.llm.corpus import with_struct_fields
from tripmill.llm.tokens import SEQUENCE_TOKENS
from tripmill.operators.joins import join_lookup
from tripmill.operators.running import with_running_totals
from tripmill.storage import unique_name

MIN_SLICES = 32
PIECES_PER_SLICE = 20_000
PLAN_SCHEMA = "length bigint, runs array<struct<first_rank:bigint,uses:bigint,first_sequence:bigint,offset:bigint>>"


def _find_best_bin_fill(histogram: Mapping[int, int], capacity: int) -> Counter[int]:
    """Return the lengths that best fill a bin containing the longest piece. ``histogram`` must be ordered longest first.

    Bit ``s`` of ``reachable`` is set if a subset of the pieces seen so far sums to ``s``. Stopping at the first exact
    fit saves the short pieces, which later bins need to fill their gaps.
    """
    longest = next(iter(histogram))
    free_space = capacity - longest
    capacity_mask = (2 << free_space) - 1
    reachable = 1
    history = []
    for length, count in histogram.items():
        for _ in range(min(count - (length == longest), free_space // length)):
            next_reachable = (reachable | reachable << length) & capacity_mask
            if next_reachable == reachable:
                break
            history.append((length, reachable))
            reachable = next_reachable
        if reachable >> free_space:
            break
    pattern = Counter([longest])
    total = reachable.bit_length() - 1
    for length, prev_reachable in reversed(history):
        if not prev_reachable >> total & 1:
            pattern[length] += 1
            total -= length
    return pattern


def generate_bin_patterns(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter[int], int]]:
    """Yield (length pattern, bin count) pairs that together cover the histogram exactly."""
    remaining = dict(sorted(histogram.items(), reverse=True))
    while remaining:
        pattern = _find_best_bin_fill(remaining, capacity)
        num_bins = min(remaining[length] // count for length, count in pattern.items())
        yield pattern, num_bins
        for length, count in pattern.items():
            remaining[length] -= num_bins * count
            if not remaining[length]:
                del remaining[length]


def _build_packing_plan(
    histogram: Mapping[int, int], capacity: int
) -> dict[int, list[tuple[int, int, int, int]]]:
    """Map each length to the placement of each run of its pieces, following ``PLAN_SCHEMA``."""
    runs = defaultdict(list)
    placed_counts = Counter()
    sequence_id = 0
    for pattern, num_bins in generate_bin_patterns(histogram, capacity):
        offset = 0
        for length, count in pattern.items():
            runs[length].append((placed_counts[length], count, sequence_id, offset))
            placed_counts[length] += num_bins * count
            offset += length * count
        sequence_id += num_bins
    return runs


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add contiguous, zero-based ``sequence_id`` and ``offset`` to rows with ``doc_id``, ``piece`` and ``length``.

    Every row gets its own position, including duplicates and null ids. Ties among equal lengths are broken by id and
    piece, not by row order. Raises ``ValueError`` if a length is not between 1 and ``capacity``.
    """
    materialised = materialise(
        pieces.select(
            "doc_id", "piece", F.col("length").cast("long"), F.struct("*").alias("row")
        )
    )
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(
        collect_metadata_rows(materialised.groupBy(valid_length).count(), capacity + 1)
    )
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces do not have from 1 to {capacity} tokens"
        )
    plan = create_local_df(
        pieces.sparkSession,
        _build_packing_plan(histogram, capacity).items(),
        PLAN_SCHEMA,
    )

    slice_count = MIN_SLICES + max(histogram.values(), default=0) // PIECES_PER_SLICE
    slice_id = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(slice_count))
    ranked = with_running_totals(
        materialised, ["length"], ["doc_id", "piece"], slice_id, {"number": F.lit(1)}
    )
    run = F.element_at(
        F.filter("runs", lambda run: run["first_rank"] < F.col("number")), -1
    )
    position = F.expr("""struct(
            run.first_sequence + (number - 1 - run.first_rank) DIV run.uses AS sequence_id,
            run.offset + (number - 1 - run.first_rank) % run.uses * length AS offset
        )""")
    temp_col = unique_name("place")
    packed = (
        join_lookup(ranked, plan, ["length"])
        .withColumn("run", run)
        .select("row.*", position.alias(temp_col))
    )
    return with_struct_fields(packed, F.col(temp_col)).drop(temp_col)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its concatenated ``ids`` and its pieces' ``doc_ids`` and ``lengths``."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.length").alias("lengths"),
        )
    )

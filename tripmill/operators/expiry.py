"""Simulate a cache with an expire-after-write TTL, where hits do not extend an entry's lifetime.

Whether an event renews the entry depends on the previous renewal, which a window function cannot express. Time is
therefore split into blocks of several TTLs, with at most one event per second. Each block independently computes its
last renewal for every possible first renewal. Only these short lists are scanned sequentially, which gives each
block its initial cache entry. The blocks are then replayed in parallel.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import timedelta

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmill.functions.wallclock import epoch_seconds

TTLS_PER_BLOCK = 16


def block_outcomes(blocks: DataFrame, lifetime_seconds: int) -> DataFrame:
    """Return each block's possible last renewals (``seconds``, ``ids``) and the latest first renewal for each."""

    def compute_outcomes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for key, block, seconds, ids in batch.itertuples(index=False):
                next_idx = np.searchsorted(seconds, seconds + lifetime_seconds)
                next_idx = np.where(
                    next_idx < len(seconds), next_idx, np.arange(len(seconds))
                )
                # An entry from an earlier block expires at most one TTL after this block starts.
                max_first_idx = np.searchsorted(
                    seconds, (block * TTLS_PER_BLOCK + 1) * lifetime_seconds
                )
                last_idx = np.arange(min(max_first_idx + 1, len(seconds)))
                for _ in range(TTLS_PER_BLOCK):
                    last_idx = next_idx[last_idx]
                first_idx = np.flatnonzero(np.diff(last_idx, append=len(seconds)))
                rows.append(
                    (
                        key,
                        block,
                        seconds[first_idx],
                        seconds[last_idx[first_idx]],
                        ids[last_idx[first_idx]],
                    )
                )
            yield pd.DataFrame(
                rows, columns=["_key", "_block", "firsts", "seconds", "ids"]
            )

    array_fields_ddl = "firsts array<bigint>, seconds array<bigint>, ids array<bigint>"
    schema = f"{blocks.select('_key', '_block').schema.toDDL()}, {array_fields_ddl}"
    return blocks.select("_key", "_block", "_events.second", "_events.id").mapInPandas(
        compute_outcomes, schema
    )


def _get_prior_renewals(outcomes: DataFrame, lifetime_seconds: int) -> DataFrame:
    """Return the epoch second and event id of the last renewal before each block, or nulls if there is none."""

    def scan_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current_key = renewed_at = renewal_id = None
        for batch in batches:
            rows = []
            for key, block, first_renewals, seconds, ids in batch.itertuples(
                index=False
            ):
                if key != current_key:
                    current_key = key
                    renewed_at = None
                    renewal_id = None
                rows.append((key, block, renewed_at, renewal_id))
                outcome_idx = (
                    0
                    if renewal_id is None
                    else np.searchsorted(first_renewals, renewed_at + lifetime_seconds)
                )
                if outcome_idx < len(first_renewals):
                    renewed_at = seconds[outcome_idx]
                    renewal_id = ids[outcome_idx]
            yield pd.DataFrame(
                rows, columns=["_key", "_block", "_stored_at", "_holder"], dtype=object
            )

    schema = f"{outcomes.select('_key', '_block').schema.toDDL()}, _stored_at bigint, _holder bigint"
    return (
        outcomes.repartition("_key")
        .sortWithinPartitions("_key", "_block")
        .mapInPandas(scan_blocks, schema)
    )


def with_serving_event(
    events: DataFrame, key: str, time_col: str, id_col: str, ttl: timedelta
) -> DataFrame:
    """Add ``served_by``: the id of the event that wrote the entry on a cache hit, or the event's own id on a miss.

    Keys, timestamps and ids must be non-null, and timestamps must be whole seconds. Ties are ordered by id.
    Duplicate events are deduplicated.
    """
    lifetime_seconds = int(ttl.total_seconds())
    if lifetime_seconds < 1:
        raise ValueError("the lifetime must be at least one second")
    keyed_events = events.withColumns(
        {"_key": F.col(key), "_second": epoch_seconds(time_col)}
    ).withColumn(
        "_block", F.floor(F.col("_second") / (lifetime_seconds * TTLS_PER_BLOCK))
    )
    blocks = (
        keyed_events.groupBy("_key", "_block", F.col("_second").alias("second"))
        .agg(F.min(id_col).cast("bigint").alias("id"))
        .groupBy("_key", "_block")
        .agg(F.sort_array(F.collect_list(F.struct("second", "id"))).alias("_events"))
    )
    replay_sql = f"""
        aggregate(
            _events,
            array(named_struct('second', _stored_at, 'id', _holder)),
            (held, event) -> IF(event.second - held[0].second < {lifetime_seconds}, held, array_prepend(held, event))
        ) AS _renewals
    """
    prior_renewals = _get_prior_renewals(
        block_outcomes(blocks, lifetime_seconds), lifetime_seconds
    )
    renewals = blocks.join(prior_renewals, ["_key", "_block"]).selectExpr(
        "_key", "_block", replay_sql
    )
    served_by = F.expr(
        "filter(_renewals, renewal -> renewal.second <= _second)[0].id AS served_by"
    )
    return (
        keyed_events.distinct()
        .join(renewals, ["_key", "_block"])
        .select(*events.columns, served_by)
    )

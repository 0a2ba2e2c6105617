"""Use the load ledger to determine which published files are due for a reload."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmill.functions.values import is_true
from tripmill.functions.wallclock import wall_time
from tripmill.operators.joins import join_lookup


def with_freshness(
    files: DataFrame, ledger: DataFrame, now: datetime, ttl: timedelta
) -> DataFrame:
    """Add ``last_ok_at``, the URL's last successful load time, and ``due``, true if that is missing or expired."""
    last_successes = (
        ledger.filter(
            (F.col("outcome") == "ok") & (F.col("finished_at") <= wall_time(now))
        )
        .groupBy("source_url")
        .agg(F.max("finished_at").alias("last_ok_at"))
    )
    is_fresh = F.col("last_ok_at") > wall_time(now - ttl)
    joined = join_lookup(files, last_successes, ["source_url"])
    return joined.select(
        *files.columns, "last_ok_at", (~is_true(is_fresh)).alias("due")
    )

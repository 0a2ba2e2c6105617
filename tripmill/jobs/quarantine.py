"""Split valid from invalid rows and quarantine the invalid ones with a reason. A rerun overwrites both outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tripmill.frames import run_concurrently
from tripmill.operators.records import CsvText
from tripmill.quality.rules import count_rule_failures, split_by_rules
from tripmill.sinks.parquet import replace_table
from tripmill.storage import WorkFolder, join


def quarantine_invalid_records(csv_text: CsvText, output: str) -> DataFrame:
    """Write valid, typed records to ``output/accepted/<service>`` and invalid ones to ``output/quarantine``.

    The lines are read and validated once, before any output is overwritten. Returns the quarantined records.
    """
    spark = csv_text.lines.sparkSession
    with WorkFolder(spark, "quarantine") as work_dir:
        rejected_df, accepted_dfs = csv_text.sort_out(join(work_dir, "records"))
        outputs = [(rejected_df, join(output, "quarantine"))]
        outputs += [
            (trips_df, join(output, "accepted", service))
            for service, trips_df in accepted_dfs.items()
        ]
        quarantine_df, *_ = run_concurrently(
            spark, lambda pair: replace_table(*pair), outputs
        )
    return quarantine_df


def quarantine_invalid_trips(
    trips: DataFrame, zones: DataFrame, output: str
) -> DataFrame:
    """Write valid trips to ``output/accepted`` and invalid ones to ``output/quarantine``, and return their counts."""
    outputs = zip(
        split_by_rules(trips, zones),
        (join(output, "accepted"), join(output, "quarantine")),
        strict=True,
    )
    return count_rule_failures(
        *run_concurrently(
            trips.sparkSession, lambda pair: replace_table(*pair), outputs
        )
    )

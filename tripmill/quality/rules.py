"""Row-level validation rules for trips."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmill.feeds import DELIVERY_COLUMNS
from tripmill.operators.zones import with_zone_names

# The violation condition for each rule. A condition that evaluates to null is not a violation.
RULES = {
    "missing_time": "pickup_datetime IS NULL OR dropoff_datetime IS NULL",
    "reversed_time": "dropoff_datetime < pickup_datetime",
    "zero_passengers": "passenger_count = 0",
    "no_distance": "trip_distance <= 0",
    "negative_total": "total_amount < 0",
    "unknown_zone": "NOT both_known",
}


def split_by_rules(trips: DataFrame, zones: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split trips into accepted and rejected rows, listing each rejected row's violations in ``broken_rules``."""
    enriched = with_zone_names(trips, zones)
    has_violation = " OR ".join(
        f"({condition}) IS TRUE" for condition in RULES.values()
    )
    failed_rules_sql = ", ".join(
        f"IF({condition}, '{name}', NULL)" for name, condition in RULES.items()
    )
    return (
        enriched.filter(f"NOT ({has_violation})").select(*trips.columns),
        enriched.filter(has_violation).select(
            *trips.columns,
            F.expr(f"array_compact(array({failed_rules_sql})) AS broken_rules"),
        ),
    )


def count_rule_failures(accepted: DataFrame, rejected: DataFrame) -> DataFrame:
    """Count violations of each rule, and rejected and accepted trips, per delivery."""
    return (
        accepted.unionByName(rejected, allowMissingColumns=True)
        .groupBy(*DELIVERY_COLUMNS)
        .agg(
            F.count("*").alias("row_count"),
            *(
                F.count_if(F.array_contains("broken_rules", name)).alias(name)
                for name in RULES
            ),
            F.count("broken_rules").alias("rejected"),
            F.count_if(F.isnull("broken_rules")).alias("accepted"),
        )
    )

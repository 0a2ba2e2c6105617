"""Route and graph analysis of trips between zones. Zone ids missing from the lookup table are included."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmill.feeds import ROUTE_COLUMNS
from tripmill.frames import checkpoint, materialise
from tripmill.functions.wallclock import trip_duration_seconds
from tripmill.operators.graphs import page_rank, pointer_components, shortest_paths
from tripmill.operators.quantiles import LOWER_MEDIAN, MEDIAN, exact_quantiles
from tripmill.reports.demand import HAS_POSITIVE_DURATION

HAS_BOTH_ZONES = "pulocationid IS NOT NULL AND dolocationid IS NOT NULL"
IS_INTER_ZONE = "pulocationid <> dolocationid"
SKETCH_SHARDS = 16


def route_matrix(rides: DataFrame) -> DataFrame:
    """Compute the trip count, reverse-direction count and exact median duration per origin-destination pair."""
    duration = F.when(F.expr(HAS_POSITIVE_DURATION), trip_duration_seconds())
    routes = exact_quantiles(
        rides.filter(HAS_BOTH_ZONES),
        ROUTE_COLUMNS,
        duration,
        {"median_seconds": MEDIAN},
    )
    two_way_count = F.sum("row_count").over(
        Window.partitionBy(F.least(*ROUTE_COLUMNS), F.greatest(*ROUTE_COLUMNS))
    )
    outbound_count = F.when(F.expr(IS_INTER_ZONE), F.col("row_count")).otherwise(0)
    return routes.select(
        *ROUTE_COLUMNS,
        F.col("row_count").alias("trip_count"),
        (two_way_count - outbound_count).alias("return_count"),
        F.col("value_count").alias("timed_count"),
        "median_seconds",
    )


def approx_frequent_routes(rides: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return every route with at least ``min_share`` of its service's trips, and none below ``min_share / 2``.

    Frequent-item sketches use bounded memory regardless of route cardinality. A sketch that tracks k items
    has a count error of at most 3.5 / k of its rows, here under a quarter of ``min_share``. Routes are
    sharded by hash so that no single task merges all of a service's sketches.
    """
    num_candidates = math.ceil(2 / min_share)
    max_tracked = math.ceil(16 / min_share)
    shards = (
        rides.filter(HAS_BOTH_ZONES)
        .groupBy(
            "service_type", F.pmod(F.xxhash64(*ROUTE_COLUMNS), F.lit(SKETCH_SHARDS))
        )
        .agg(
            F.count("*").alias("shard_trips"),
            F.expr(
                f"approx_top_k(concat(pulocationid, '>', dolocationid), {num_candidates}, {max_tracked}) AS frequent"
            ),
        )
    )
    return (
        shards.withColumn(
            "service_trips",
            F.sum("shard_trips").over(Window.partitionBy("service_type")),
        )
        .select("service_type", "service_trips", F.inline("frequent"))
        .filter(F.col("count") >= 0.75 * min_share * F.col("service_trips"))
        .selectExpr(
            "service_type",
            "CAST(split_part(item, '>', 1) AS bigint) AS pulocationid",
            "CAST(split_part(item, '>', 2) AS bigint) AS dolocationid",
            "count AS estimated_trips",
            "service_trips",
        )
    )


def _build_route_edges(rides: DataFrame) -> DataFrame:
    return rides.groupBy(*ROUTE_COLUMNS).count().toDF("source", "target", "weight")


def zone_flow_rank(
    rides: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Rank zones using PageRank weighted by trip count."""
    edges = checkpoint(_build_route_edges(rides.filter(HAS_BOTH_ZONES)))
    zone_counts = (
        edges.selectExpr(
            "stack(2, source, weight, 0L, target, 0L, weight) AS (node, pickups, dropoffs)"
        )
        .groupBy("node")
        .agg(F.sum("pickups").alias("pickups"), F.sum("dropoffs").alias("dropoffs"))
    )
    return (
        page_rank(edges, iterations, damping)
        .join(zone_counts, "node")
        .withColumnRenamed("node", "locationid")
    )


def zone_catchments(rides: DataFrame) -> DataFrame:
    """Link each zone to its most frequent other destination and label each connected component by its lowest id."""
    successors = checkpoint(
        _build_route_edges(rides.filter(IS_INTER_ZONE))
        .selectExpr(
            "stack(2, source, struct(-weight AS rarity, target), target, NULL) AS (node, choice)"
        )
        .groupBy("node")
        .agg(F.min("choice")["target"].alias("main_destination"))
        .withColumn("successor", F.coalesce("main_destination", "node"))
    )
    components = pointer_components(successors)
    catchments = components.groupBy("component").agg(
        F.min("node").alias("catchment_id"), F.count("*").alias("catchment_size")
    )
    return components.join(catchments, "component").selectExpr(
        "node AS locationid", "main_destination", "catchment_id", "catchment_size"
    )


def fastest_zone_paths(rides: DataFrame) -> DataFrame:
    """Compute shortest paths from the busiest zone to all reachable zones, weighting edges by lower median duration."""
    inter_zone_rides = rides.filter(IS_INTER_ZONE).filter(HAS_POSITIVE_DURATION)
    edges = materialise(
        exact_quantiles(
            inter_zone_rides,
            ROUTE_COLUMNS,
            trip_duration_seconds(),
            {"cost": LOWER_MEDIAN},
        ).selectExpr(
            "pulocationid AS source", "dolocationid AS target", "cost", "row_count"
        )
    )
    busiest_zone = (
        edges.groupBy(F.col("source").alias("origin"))
        .agg(F.sum("row_count").alias("pickups"))
        .orderBy(F.desc("pickups"), "origin")
        .limit(1)
    )
    return shortest_paths(edges, busiest_zone).selectExpr(
        "node AS locationid", "origin AS origin_id", "cost AS total_seconds", "legs"
    )

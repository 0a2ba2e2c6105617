"""Join-based connected components for graphs of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmill.llm.corpus import PersistFn
from tripmill.operators.joins import join_lookup


def connected_components(input_edges: DataFrame, persist: PersistFn) -> DataFrame:
    """Given (``node``, ``root``) edges, return each ``node`` with the minimum node of its component as ``root``.

    The minimum node itself is omitted. In each iteration, every node takes its smallest neighbour as its parent. The
    parent edge is redirected to the grandparent (pointer jumping), which halves every path, and other edges are
    redirected to the parents of both endpoints, which merges trees. High-degree nodes are only aggregated or joined,
    so their neighbours are never collected in a single task.
    """
    edges = input_edges.filter("node <> root").select(
        F.greatest("node", "root").alias("high"), F.least("node", "root").alias("low")
    )
    while True:
        parents = persist(edges.groupBy("high").agg(F.min("low").alias("parent")))
        with_parent = join_lookup(edges, parents, ["high"], "inner")
        with_both_parents = join_lookup(
            with_parent, parents.toDF("low", "low_parent"), ["low"]
        )
        src = F.when(F.col("low") == F.col("parent"), F.col("high")).otherwise(
            F.col("parent")
        )
        dst = F.coalesce("low_parent", "low")
        changed = (src != F.col("high")) | (dst != F.col("low"))
        next_edges = persist(
            with_both_parents.filter(src != dst)
            .groupBy(F.greatest(src, dst).alias("high"), F.least(src, dst).alias("low"))
            .agg(F.bool_or(changed).alias("moved"))
        )
        edges = next_edges.drop("moved")
        if next_edges.filter("moved").isEmpty():
            return edges.toDF("node", "root")

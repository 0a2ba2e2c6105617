"""Iterative graph algorithms as joins and aggregates. Edges run from ``source`` to ``target``; ids must be non-null.

Checkpoints on shared storage truncate the lineage, so losing an executor recomputes one step, not all of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tripmill.frames import checkpoint, materialise, union_all
from tripmill.operators.joins import join_lookup

ITERATIONS_PER_CHECKPOINT = 5


def _checkpoint_and_test(df: DataFrame, condition: Column) -> tuple[DataFrame, bool]:
    """Checkpoint a DataFrame and check, in the same pass, whether any row matches the condition."""
    observation = Observation()
    checkpointed_df = checkpoint(
        df.observe(observation, F.count_if(condition).alias("rows"))
    )
    return checkpointed_df, bool(observation.get["rows"])


def _propagate_scores(scores: DataFrame, transitions: DataFrame) -> DataFrame:
    contributions = join_lookup(
        scores.withColumnRenamed("node", "source"), transitions, ["source"], "inner"
    )
    return contributions.groupBy(F.col("target").alias("node")).agg(
        F.expr("sum(score * share) AS score")
    )


def page_rank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return the ``score`` of each ``node`` after a fixed number of PageRank iterations over edges with a ``weight``.

    Uniformly distributed rank (teleportation and all rank from dangling nodes) goes to a virtual node with a
    null id. That node propagates exactly what the rank would have contributed if spread evenly over all nodes.
    Each iteration is then one join and one sum, with no total to collect to the driver in between.
    """
    endpoints = union_all(
        [
            edges.selectExpr("source", "weight"),
            edges.selectExpr("target AS source", "0 AS weight"),
        ]
    )
    nodes = materialise(
        endpoints.groupBy("source").agg(F.sum("weight").alias("outflow"))
    )
    uniform_share = 1 / max(nodes.count(), 1)
    virtual_id = F.lit(None).cast(edges.schema["source"].dataType)

    edge_transitions = join_lookup(edges, nodes, ["source"], "inner").select(
        "source",
        "target",
        (damping * F.col("weight") / F.col("outflow")).alias("share"),
    )
    teleport_transitions = nodes.select(
        "source",
        virtual_id.alias("target"),
        F.when(F.col("outflow") > 0, 1 - damping).otherwise(1.0).alias("share"),
    )
    node_transitions = edge_transitions.unionByName(teleport_transitions)
    virtual_transitions = node_transitions.groupBy("target").agg(
        (F.sum("share") * uniform_share).alias("share")
    )
    # Wrap ids in structs for null-safe join keys: structs containing null match each other, but bare nulls do not.
    transitions = materialise(
        node_transitions.unionByName(
            virtual_transitions.withColumn("source", virtual_id)
        ).selectExpr(
            "struct(source AS id) AS source", "struct(target AS id) AS target", "share"
        )
    )

    scores = transitions.filter("source.id IS NULL AND target.id IS NULL").selectExpr(
        "source AS node", "1D AS score"
    )
    for iteration in range(1, iterations + 1):
        scores = _propagate_scores(scores, transitions)
        if iteration % ITERATIONS_PER_CHECKPOINT == 0:
            scores = checkpoint(scores)

    self_loops = nodes.selectExpr(
        "struct(source AS id) AS source", "source AS target", "1D AS share"
    )
    redistribution = self_loops.withColumns(
        {"source": F.struct(virtual_id.alias("id")), "share": F.lit(uniform_share)}
    )
    return _propagate_scores(scores, self_loops.unionByName(redistribution))


def pointer_components(pointers: DataFrame) -> DataFrame:
    """Add a connected ``component`` label to a graph in which each ``node`` has one ``successor``, possibly itself.

    Every walk ends in its component's only cycle, whose minimum id is the label. Pointer jumping doubles the
    distance in each iteration, so chains of any length take a logarithmic number of joins. A node has converged
    once two consecutive segments of its walk have the same minimum id: the repeat means it has covered the cycle.
    """
    walks = pointers.selectExpr(
        "*", "successor AS ahead", "node AS lowest", "node AS component"
    )
    has_changes = not pointers.isEmpty()
    while has_changes:
        next_segments = walks.selectExpr(
            "node AS ahead", "ahead AS further", "lowest AS lowest_ahead"
        )
        extended_walks = walks.join(next_segments, "ahead").selectExpr(
            *pointers.columns,
            "further AS ahead",
            "least(lowest, lowest_ahead) AS lowest",
            "lowest_ahead AS component",
            "lowest_ahead <> component AS moved",
        )
        walks, has_changes = _checkpoint_and_test(extended_walks, F.col("moved"))
    return walks.select(*pointers.columns, "component")


def shortest_paths(edges: DataFrame, origins: DataFrame) -> DataFrame:
    """Return the minimum ``cost`` from each ``origin`` to each reachable ``node``, breaking ties by fewest ``legs``.

    Edges must have a non-negative ``cost`` and should be materialised, because every iteration reads them.
    Only nodes that improved in one iteration are expanded in the next.
    """
    edges = edges.selectExpr("source AS node", "target", "cost AS leg_cost")
    cost_type = edges.schema["leg_cost"].dataType.simpleString()
    best_paths = checkpoint(
        origins.selectExpr(
            "origin",
            "origin AS node",
            f"CAST(0 AS {cost_type}) AS cost",
            "0 AS legs",
            "true AS fresh",
        )
    )
    has_changes = not best_paths.isEmpty()
    while has_changes:
        candidate_paths = join_lookup(
            best_paths.filter("fresh"), edges, ["node"], "inner"
        ).selectExpr(
            "origin",
            "target AS node",
            "cost + leg_cost AS cost",
            "legs + 1 AS legs",
            "true AS fresh",
        )
        updated_paths = (
            candidate_paths.unionByName(best_paths.withColumn("fresh", F.lit(False)))
            .groupBy("origin", "node")
            .agg(F.expr("min(struct(cost, legs, fresh)) AS path"))
            .select("origin", "node", "path.*")
        )
        best_paths, has_changes = _checkpoint_and_test(updated_paths, F.col("fresh"))
    return best_paths.drop("fresh")

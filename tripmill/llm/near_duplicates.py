"""Cluster near-duplicate documents with locality-sensitive hashing (LSH) over SetSketch registers.

1. Documents with identical shingle sets are collapsed into one *node*, so exact duplicates add no further work.
2. Nodes that match on a band of registers share an LSH *bucket*. Only nodes in shared buckets are read again.
3. Those nodes are blocked by ``home``, the minimum node within two bucket hops, which co-locates likely matches.
   A large block is hash-partitioned into *cells* of bounded weight, and each cell is linked in one task.
4. A few *anchors* from each large block are replicated to all its cells. Nodes connected to the same anchor form a
   ``core`` and are never compared with each other again, so a huge cluster of near-duplicates takes linear work.
5. Nodes that still share a bucket across cells are pruned if they have too many unique shingles to meet the
   similarity threshold. This eliminates, in linear work, the buckets caused only by shared boilerplate.
6. The remaining nodes are repartitioned into cells and compared one cell pair at a time. Bucket size is never capped.

Tasks return spanning edges, never all pairs, and every match is verified against the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmill.frames import materialise
from tripmill.llm.arrays import byte_sizes, slice_by_size, make_text_udf
from tripmill.llm.components import connected_components
from tripmill.llm.corpus import PersistFn, document_key, join_documents, workspace
from tripmill.llm.packets import PACKET_SCHEMA, ShuffleRoute, unpack_entries
from tripmill.llm.setsketch import NUM_REGISTERS
from tripmill.llm.shingles import (
    SKETCH_TYPE,
    SimilarityConfig,
    merge_linked_labels,
    build_shingle_sets,
    sketch_texts,
    reduce_shingle_postings,
)
from tripmill.operators.joins import join_lookup

DEFAULT_SIMILARITY_CONFIG = SimilarityConfig()
# A node's weight is its shingle count plus its register count.
CELL_WEIGHT = 200_000
ANCHORS_PER_GROUP = 16
SHINGLES_PER_BUCKET = 1_000_000


def _find_candidate_buckets(
    nodes: DataFrame, width: int, persist: PersistFn
) -> DataFrame:
    """Return ``bucket``, ``node`` and the bucket's ``smallest`` node for LSH buckets with more than one node."""
    band_hashes = [
        F.xxhash64(F.lit(band), F.substring("registers", band * width + 1, width))
        for band in range(NUM_REGISTERS // width)
    ]
    banded = nodes.select("node", F.explode(F.array(*band_hashes)).alias("bucket"))
    bucket_stats = banded.groupBy("bucket").agg(
        F.min("node").alias("smallest"), F.count("*").alias("nodes")
    )
    return join_lookup(
        banded,
        persist(bucket_stats.filter("nodes > 1").drop("nodes")),
        ["bucket"],
        "inner",
    )


def _count_cells(rows: DataFrame, group_col: str, cell_weight: int) -> DataFrame:
    """Count the ``members`` of each group of nodes and the ``cells`` needed to hold them."""
    required_cells = F.ceil(F.sum(F.col("n_shingles") + NUM_REGISTERS) / cell_weight)
    return rows.groupBy(group_col).agg(
        F.count("*").alias("members"),
        F.least(required_cells, F.count("*")).alias("cells"),
    )


def _node_cell_id() -> Column:
    return F.pmod(F.xxhash64("node"), F.col("cells")).alias("cell")


def _assign_cells(
    nodes: DataFrame, buckets: DataFrame, cell_weight: int, persist: PersistFn
) -> DataFrame:
    """Assign each node in a shared bucket a block (``home``), a ``cell`` among its ``cells``, and ``is_anchor``."""
    min_by_node = persist(buckets.groupBy("node").agg(F.min("smallest").alias("home")))
    min_by_bucket = persist(
        join_lookup(buckets, min_by_node, ["node"])
        .groupBy("bucket")
        .agg(F.min("home").alias("home"))
    )
    block_keys = (
        join_lookup(buckets, min_by_bucket, ["bucket"])
        .groupBy("node")
        .agg(F.min("home").alias("home"))
    )
    blocked_nodes = persist(nodes.drop("digest").join(block_keys, "node"))
    nodes_per_anchor = F.greatest(
        "cells", F.floor(F.col("members") / ANCHORS_PER_GROUP)
    )
    return join_lookup(
        blocked_nodes,
        persist(_count_cells(blocked_nodes, "home", cell_weight)),
        ["home"],
    ).select(
        "document",
        "node",
        "n_shingles",
        "registers",
        "home",
        "cells",
        _node_cell_id(),
        (
            (F.col("cells") > 1)
            & (F.pmod(F.xxhash64("home", "node"), nodes_per_anchor) == 0)
        ).alias("is_anchor"),
    )


def _link_within_cells(members: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return each node's smallest connected node (``root``) and anchor (``core``) per target cell (``visits``)."""
    key_cols = ["node", "home", "cells", "cell", "visits"]

    def link_cell(cell: pa.Table) -> pa.Table:
        nodes = cell["node"].to_numpy()
        is_anchor = cell["is_anchor"].to_numpy()
        roots = merge_linked_labels(cell, nodes, config)
        anchor_by_root = dict(
            sorted(zip(roots[is_anchor], nodes[is_anchor], strict=True), reverse=True)
        )
        cores = pa.array([anchor_by_root.get(root) for root in roots], pa.int64())
        return (
            cell.select(key_cols)
            .append_column("root", pa.array(roots))
            .append_column("core", cores)
        )

    target_cells = F.when(
        F.col("is_anchor"), F.sequence(F.lit(0), F.col("cells") - 1)
    ).otherwise(F.array("cell"))
    schema = ", ".join(f"{name} bigint" for name in [*key_cols, "root", "core"])
    return (
        members.withColumn("visits", F.explode(target_cells))
        .groupBy("home", "visits")
        .applyInArrow(link_cell, schema)
    )


def _find_unresolved_candidates(
    assignments: DataFrame, buckets: DataFrame, persist: PersistFn
) -> DataFrame:
    """Pair each node with every group (``other``) that it shares a bucket with but is not known to be connected to.

    A group (``party``) is either a core or the nodes of a block that belong to no core.
    """
    node_groups = assignments.select(
        "node", "root", F.struct("home", "core", "cells").alias("party")
    )
    bucket_nodes = persist(
        join_lookup(buckets.select("bucket", "node"), node_groups, ["node"], "inner")
    )
    bucket_groups = persist(
        bucket_nodes.select("bucket", F.col("party").alias("other")).distinct()
    )
    is_unresolved = "party <> other OR (party.core IS NULL AND party.cells > 1)"
    return (
        join_lookup(bucket_nodes, bucket_groups, ["bucket"], "inner")
        .filter(is_unresolved)
        .drop("bucket")
        .distinct()
    )


def _find_isolated_nodes(candidates: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return nodes that share too few shingles with all other candidates combined to match any one of them."""
    num_buckets = (
        1 + (candidates.agg(F.sum("n_shingles")).first()[0] or 0) // SHINGLES_PER_BUCKET
    )
    route = ShuffleRoute.to(num_buckets, fields=2)

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes = batch["node"].to_numpy()
            texts = batch["text"]
            for chunk in slice_by_size(byte_sizes(texts)):
                sets = build_shingle_sets(texts[chunk], config.shingle_words)
                postings = [
                    np.concatenate(sets).view(np.int64),
                    np.repeat(nodes[chunk], list(map(len, sets))),
                ]
                yield from route.send(reduce_shingle_postings(np.stack(postings)))

    def count_unique_shingles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        postings = np.empty((2, 0), np.int64)
        for chunk in unpack_entries(batches, len(postings)):
            postings = reduce_shingle_postings(np.hstack([postings, chunk]))
        yield pa.record_batch(
            list(np.unique(postings[1], return_counts=True)), ["node", "unshared"]
        )

    packets = candidates.select("node", "text").mapInArrow(emit_postings, PACKET_SCHEMA)
    counts = route.gather(packets).applyInArrow(
        count_unique_shingles, "node bigint, unshared bigint"
    )
    return (
        counts.unionByName(
            candidates.select("node", "n_shingles"), allowMissingColumns=True
        )
        .groupBy("node")
        .agg(
            (
                100 * F.sum("unshared") > (100 - config.percent) * F.max("n_shingles")
            ).alias("is_loner")
        )
        .filter("is_loner")
        .select("node")
    )


def _link_across_cells(
    members: DataFrame,
    unresolved: DataFrame,
    config: SimilarityConfig,
    cell_weight: int,
    persist: PersistFn,
) -> DataFrame:
    """Compare unresolved candidates and return the remaining edges between their current roots.

    A tile is either a (left, right) pair of cells, or a single cell compared with itself, where ``is_left`` is null.
    """

    def link_tile(tile: pa.Table) -> pa.Table:
        left_count = pc.sum(tile["is_left"]).as_py()
        tile = tile.sort_by([("is_left", "descending")])
        old_roots = tile["root"].to_numpy()
        new_roots = (
            old_roots
            if left_count in (0, len(tile))
            else merge_linked_labels(tile, old_roots, config, left_count)
        )
        nodes, roots = np.unique(
            np.stack([old_roots, new_roots])[:, old_roots != new_roots], axis=1
        )
        return pa.table({"node": nodes, "root": roots})

    texts = members.select("node", "n_shingles", "registers", "text")
    isolated = persist(
        _find_isolated_nodes(
            join_lookup(texts, unresolved.select("node"), ["node"], "semi"), config
        )
    )
    candidates = join_lookup(
        join_lookup(texts, isolated, ["node"], "anti"), unresolved, ["node"], "inner"
    )
    node_groups = candidates.select("party", "node", "n_shingles").distinct()
    cells = persist(_count_cells(node_groups, "party", cell_weight).drop("members"))

    own_cell = F.struct("party", _node_cell_id())
    other_cell = F.struct(
        F.col("other").alias("party"), F.col("other_cell").alias("cell")
    )
    return (
        join_lookup(
            join_lookup(candidates, cells, ["party"]),
            cells.toDF("other", "other_cells"),
            ["other"],
            "inner",
        )
        .withColumn(
            "other_cell", F.explode(F.sequence(F.lit(0), F.col("other_cells") - 1))
        )
        .select(
            F.to_json(F.sort_array(F.array(own_cell, other_cell))).alias("tile"),
            F.when(own_cell != other_cell, own_cell < other_cell).alias("is_left"),
            "root",
            "registers",
            "text",
        )
        .groupBy("tile")
        .applyInArrow(link_tile, "node bigint, root bigint")
    )


def _cluster_documents(
    documents: DataFrame, config: SimilarityConfig, cell_weight: int
) -> DataFrame:
    """Return each row's ``document`` key, ``n_shingles`` and the canonical document of its cluster (``first``)."""
    sketch_udf = make_text_udf(
        partial(sketch_texts, shingle_words=config.shingle_words), SKETCH_TYPE
    )
    min_document = F.min(
        F.struct(F.isnull("document.doc_id").alias("unnamed"), "document")
    )["document"]
    with workspace(documents.sparkSession, "near_duplicates") as persist:
        sketches = persist(
            documents.select(document_key(), sketch_udf("text").alias("sketch")).select(
                "document", "sketch.*"
            )
        )
        nodes = persist(
            sketches.filter("n_shingles > 0")
            .groupBy("digest", "n_shingles", "registers")
            .agg(min_document.alias("document"))
            .withColumn("node", F.monotonically_increasing_id())
        )
        buckets = persist(_find_candidate_buckets(nodes, config.band_width, persist))
        cells = persist(_assign_cells(nodes, buckets, cell_weight, persist))
        with_text = join_documents(documents.select("doc_id", "text"), cells, "inner")
        members = persist(with_text.drop("doc_id").distinct())

        cell_edges = persist(_link_within_cells(members, config))
        unresolved = persist(
            _find_unresolved_candidates(
                cell_edges.filter("visits = cell"), buckets, persist
            )
        )
        cross_cell_edges = persist(
            _link_across_cells(members, unresolved, config, cell_weight, persist)
        )
        roots = connected_components(
            cell_edges.select("node", "root").unionByName(cross_cell_edges), persist
        )

        with_root = join_lookup(
            nodes.select("node", "digest", "document"), roots, ["node"]
        )
        with_root = with_root.withColumn("root", F.coalesce("root", "node"))
        canonical_by_root = persist(
            with_root.groupBy("root").agg(min_document.alias("first"))
        )
        canonical_by_digest = persist(
            join_lookup(with_root, canonical_by_root, ["root"]).select(
                "digest", "first"
            )
        )
        clustered = join_lookup(
            sketches.drop("registers"), canonical_by_digest, ["digest"]
        )
        return materialise(
            clustered.select(
                "document", "n_shingles", F.coalesce("first", "document").alias("first")
            )
        )


def near_duplicate_groups(
    documents: DataFrame,
    config: SimilarityConfig = DEFAULT_SIMILARITY_CONFIG,
    cell_weight: int = CELL_WEIGHT,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in its cluster.

    Words are split on ASCII whitespace, with A to Z lower-cased. A text without words matches nothing.
    Duplicate rows get identical results. Rows with a null id are clustered like any other, and ``component_id`` is
    null only if all ids in the cluster are null.
    """
    clusters = _cluster_documents(documents, config, cell_weight)
    return clusters.select(
        "document.doc_id", "n_shingles", F.col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame,
    config: SimilarityConfig = DEFAULT_SIMILARITY_CONFIG,
    cell_weight: int = CELL_WEIGHT,
) -> DataFrame:
    """Keep the row with the smallest id in each cluster, unchanged and exactly once even if it is duplicated."""
    counts = (
        _cluster_documents(documents, config, cell_weight)
        .groupBy("document", "first")
        .count()
    )
    duplicates = materialise(counts.filter("document <> first OR count > 1"))
    unique_docs = join_documents(documents, duplicates.select("document"), "anti")
    repeated_canonical = duplicates.filter("document = first").select("document")
    if repeated_canonical.isEmpty():
        return unique_docs
    return unique_docs.union(
        join_documents(documents, repeated_canonical, "semi").dropDuplicates(
            ["doc_id", "text"]
        )
    )

"""Compute connected components and resolve pointer chains in a number of passes logarithmic in their size."""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, collect_set, sort_array

from namesake.operators.relational import join_skewed, with_group_aggregates
from namesake.workspace import materialize, materialize_pass

# Number of edges a task buffers in memory at a time.
EDGES_PER_CHUNK = 2_000_000


def connected_components(
    edges: DataFrame, edges_per_chunk: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Label each ``node`` of a two-column edge list with a ``component``: an arbitrary representative node.

    In each pass, every task contracts its partition of the edges into stars. A node that belongs to several stars
    links their centres, and these links are the next pass's edges. Centres are chosen by a hash reseeded on each
    pass, so the graph shrinks by a constant factor regardless of topology. No component has to fit in one task.
    """
    edges = edges.toDF("node", "other")
    node_type = edges.schema["node"].dataType.simpleString()
    star_schema = f"node {node_type}, centre {node_type}"
    to_stars = partial(_reduce_to_stars, edges_per_chunk=edges_per_chunk)
    labels_by_pass: list[DataFrame] = []
    while not labels_by_pass or not edges.isEmpty():
        pass_number = len(labels_by_pass) + 1
        symmetric_edges = edges.selectExpr(
            "stack(2, node, other, other, node) AS (node, other)"
        )
        # Rebalancing co-locates a node's edges, but still splits skewed partitions.
        partitioned_edges = symmetric_edges.hint(
            "rebalance", "node"
        ).sortWithinPartitions("node", "other")
        hash_exprs = (
            f"xxhash64({pass_number}, {endpoint}) AS {endpoint}_draw"
            for endpoint in edges.columns
        )
        stars = partitioned_edges.selectExpr("*", *hash_exprs).mapInArrow(
            to_stars, star_schema
        )
        # A node gets at most one centre per chunk, regardless of its degree.
        centres = sort_array(collect_set("centre")).alias("centres")
        node_centres = materialize_pass(stars.groupBy("node").agg(centres), pass_number)
        edges = node_centres.selectExpr(
            "centres[0] AS node", "explode(slice(centres, 2, size(centres))) AS other"
        )
        labels_by_pass.append(
            node_centres.selectExpr("node", "centres[0] AS component")
        )

    labels = labels_by_pass.pop()
    for earlier_labels in reversed(labels_by_pass):
        joined = earlier_labels.join(
            labels.toDF("component", "later"), "component", "left"
        )
        labels = joined.selectExpr("node", "coalesce(later, component) AS component")
    return materialize(labels) if labels_by_pass else labels


def build_shared_key_edges(
    rows: DataFrame, node: str, keys: Sequence[str]
) -> DataFrame:
    """Connect nodes that share a key with an edge from each to the key's minimum node, rather than all pairs."""
    with_min_node = with_group_aggregates(
        rows.select(node, *keys), keys, F.min(node).alias("lowest")
    )
    return with_min_node.filter(f"{node} <> lowest").select(node, "lowest")


def with_clusters(rows: DataFrame, node: str, edges: DataFrame) -> DataFrame:
    """Add ``cluster_id`` (the minimum node in the row's connected component) and ``cluster_size`` (its node count)."""
    aggregates = [F.min("node").alias("cluster_id"), F.count("*").alias("cluster_size")]
    clusters = with_group_aggregates(
        connected_components(edges), ["component"], *aggregates
    )
    joined = rows.join(
        clusters.drop("component").withColumnRenamed("node", node), node, "left"
    )
    return joined.withColumn("cluster_id", coalesce("cluster_id", node)).fillna(
        {"cluster_size": 1}
    )


def resolve_pointer_chains(pointers: DataFrame) -> DataFrame:
    """Resolve a two-column pointer table (at most one per ``node``) to each node's final ``target`` and ``hops``.

    Both are null for a node whose chain never terminates. Pointer jumping doubles the distance covered in each
    pass. If no chain terminates in a pass, no longer chain can exist, so all unresolved paths lead into a cycle.
    """
    paths = materialize(
        pointers.toDF("node", "target").selectExpr("*", "1L AS hops", "false AS ended")
    )
    unresolved_counts = [paths.count()]
    while True:
        next_paths = paths.toDF("target", "next_target", "next_hops", "next_ended")
        extended = join_skewed(
            paths.filter("NOT ended"), next_paths, ["target"], "left"
        ).selectExpr(
            "node",
            "IF(next_hops IS NULL, target, next_target) AS target",
            "hops + coalesce(next_hops, 0) AS hops",
            "coalesce(next_ended, true) AS ended",
        )
        paths = materialize_pass(
            paths.filter("ended").unionByName(extended).hint("rebalance"),
            len(unresolved_counts),
        )
        unresolved_counts.append(paths.filter("NOT ended").count())
        if unresolved_counts[-1] in (0, unresolved_counts[-2]):
            return paths.selectExpr(
                "node",
                "IF(ended, target, NULL) AS target",
                "IF(ended, hops, NULL) AS hops",
            )


def find_reachable_nodes(start_nodes: DataFrame, pointers: DataFrame) -> DataFrame:
    """Return each ``node`` in ``start_nodes`` or reachable from them through a two-column pointer table.

    Each node may have at most one pointer. Pointer jumping doubles the distance covered in each pass.
    """
    visited = materialize(start_nodes.toDF("node").distinct())
    jumps = pointers.toDF("node", "target")
    for pass_number in count(1):
        targets = (
            jumps.join(visited, "node", "left_semi")
            .selectExpr("target AS node")
            .distinct()
        )
        new_nodes = materialize(targets.join(visited, "node", "left_anti"))
        if new_nodes.isEmpty():
            return visited
        visited = materialize_pass(
            visited.union(new_nodes).hint("rebalance"), pass_number
        )
        doubled_jumps = jumps.join(jumps.toDF("target", "beyond"), "target").selectExpr(
            "node", "beyond AS target"
        )
        jumps = materialize_pass(doubled_jumps, pass_number)


def _reduce_to_stars(
    batches: Iterator[pa.RecordBatch], edges_per_chunk: int
) -> Iterator[pa.RecordBatch]:
    chunk, edge_count = [], 0
    for batch in batches:
        chunk.append(batch)
        edge_count += batch.num_rows
        if edge_count >= edges_per_chunk:
            yield from _compute_star_edges(pa.Table.from_batches(chunk))
            chunk, edge_count = [], 0
    if edge_count:
        yield from _compute_star_edges(pa.Table.from_batches(chunk))


def _compute_star_edges(edges: pa.Table) -> list[pa.RecordBatch]:
    """Map each node to the node with the lowest hash in its connected component within ``edges``."""
    endpoints = (
        pa.chunked_array(edges["node"].chunks + edges["other"].chunks)
        .combine_chunks()
        .dictionary_encode()
    )
    hashes = np.empty(len(endpoints.dictionary), np.int64)
    hashes[endpoints.indices] = np.concatenate(
        [edges["node_draw"], edges["other_draw"]]
    )
    # Union-find on nodes numbered in hash order: hook each edge's higher root under its lower one until all agree.
    hash_order = np.argsort(hashes)
    src, dst = np.argsort(hash_order)[endpoints.indices].reshape(2, -1)
    parent = np.arange(len(hashes))
    while (is_unmerged := src != dst).any():
        src, dst = src[is_unmerged], dst[is_unmerged]
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while ((grandparent := parent[parent]) != parent).any():
            parent = grandparent
        src, dst = parent[src], parent[dst]
    nodes = endpoints.dictionary.take(hash_order)
    return pa.table({"node": nodes, "centre": nodes.take(parent)}).to_batches(
        max_chunksize=100_000
    )

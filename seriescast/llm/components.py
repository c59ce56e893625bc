"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Before each iteration, every task contracts its local edges into stars, so most graphs converge in one or two
iterations. Each iteration is materialized, so losing an executor only recomputes part of one iteration. Components do
not need to fit in a single task.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriescast.operators.grouped import register_pickle_by_value
from seriescast.operators.skew import salted_join
from seriescast.sources.scratch import materialize

# Number of Arrow batches of edges that a task contracts at a time.
_BATCHES_PER_CHUNK = 100


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Label each node ``id`` of an edge list (``id``, ``other``) with the minimum reachable id as ``component``.

    Edges are undirected and may be duplicated. Self-loops are ignored.
    """
    edges = _contract_edges(
        input_edges.select("id", "other").where(F.col("id") != F.col("other"))
    )
    while not _is_star_forest(edges):
        edges = _contract_edges(_small_star(materialize(_large_star(edges), "links")))
    roots = edges.select("other", "other").distinct()
    return edges.union(roots).toDF("id", "component")


def find_component_roots(
    n_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the minimum node in each node's component, given zero-based edge endpoints ``left`` and ``right``."""
    parent = np.arange(n_nodes)
    while len(left):
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        left, right = parent[left], parent[right]
        roots_differ = left != right
        left = left[roots_differ]
        right = right[roots_differ]
    return parent


def _contract_edges(edges: DataFrame) -> DataFrame:
    """Contract edges into local stars, preserving connectivity. Each edge goes from ``id`` to a smaller ``other``."""
    return materialize(
        edges.distinct().mapInArrow(_build_local_stars, "id bigint, other bigint"),
        "links",
    )


def _build_local_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    while chunk := list(itertools.islice(batches, _BATCHES_PER_CHUNK)):
        endpoints = np.concatenate(
            [column.to_numpy() for column in pa.Table.from_batches(chunk).columns]
        )
        nodes, node_indices = np.unique(endpoints, return_inverse=True)
        roots = nodes[find_component_roots(len(nodes), *np.split(node_indices, 2))]
        yield pa.record_batch({"id": nodes, "other": roots}).filter(nodes != roots)


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that every node points to exactly one root, treating each edge target as pointing to itself."""
    targets_by_node = edges.union(edges.select("other", "other")).groupBy("id")
    return (
        targets_by_node.agg((F.min("other") != F.max("other")).alias("torn"))
        .where("torn")
        .isEmpty()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace the smaller endpoint of each edge with that node's minimum neighbour, if it has a smaller one."""
    min_neighbours = edges.groupBy("id").agg(F.min("other")).toDF("other", "least")
    joined = salted_join(edges, min_neighbours, ["other"], ["id"], "left")
    return joined.select("id", F.coalesce("least", "other").alias("other")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all of its smaller neighbours to the minimum among them."""
    joined = salted_join(
        edges, edges.groupBy("id").agg(F.min("other").alias("least")), ["id"], ["other"]
    )
    source_id = F.when(F.col("other") == F.col("least"), F.col("id")).otherwise(
        F.col("other")
    )
    return joined.select(source_id.alias("id"), F.col("least").alias("other"))


register_pickle_by_value(__name__)

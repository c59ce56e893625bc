"""Near-duplicate detection for embeddings using random-hyperplane locality-sensitive hashing (Charikar, 2002).

Each hash table maps a vector to the signs of its dot products with a few random hyperplanes, so vectors at a small
angle are likely to collide. Vectors that share a bucket in any table are compared exactly. Bucket sizes are computed
from ids alone, so a vector is only shuffled to buckets that have other members. Oversized buckets are merged into
dense clusters (see ``heaps``).
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriescast.llm import arrays
from seriescast.llm.heaps import NO_HASH_TABLE, find_dense_clusters, build_masked_groups
from seriescast.llm.linking import (
    link_cliques,
    link_within_groups,
    with_components,
    with_representatives,
)
from seriescast.llm.vectors import as_matrix, read_vectors
from seriescast.operators.grouped import register_pickle_by_value
from seriescast.operators.skew import salted_join
from seriescast.sources.scratch import materialize

_BUCKETS_PER_VECTOR = 8
_ROWS_AT_ONCE = 1_024
_HASHED = "id bigint, copies bigint, buckets array<bigint>"


@dataclass(frozen=True)
class HyperplaneLSH:
    """Random-hyperplane LSH with ``n_tables`` hash tables of ``n_bits`` hyperplanes each."""

    n_bits: int
    n_tables: int
    seed: int = 0

    @classmethod
    def sized_for(
        cls, n_vectors: int, threshold: float, miss_rate: float, seed: int = 0
    ) -> HyperplaneLSH:
        """Choose enough bits to separate unrelated vectors and enough tables to meet ``miss_rate`` at ``threshold``."""
        n_bits = math.ceil(math.log2(_BUCKETS_PER_VECTOR * max(n_vectors, 1)))
        table_miss_rate = 1 - (1 - math.acos(threshold) / math.pi) ** n_bits
        return cls(
            n_bits,
            math.ceil(math.log(miss_rate, table_miss_rate)) if table_miss_rate else 1,
            seed,
        )

    def buckets(self, vectors: np.ndarray, scopes: np.ndarray) -> np.ndarray:
        """Return each vector's bucket id in each table. Bucket ids are namespaced by table and scope."""
        planes = np.random.default_rng(self.seed).standard_normal(
            (vectors.shape[1], self.n_tables * self.n_bits)
        )
        bit_weights = np.uint64(1) << np.arange(self.n_bits, dtype=np.uint64)
        signs = (
            block @ planes > 0
            for block in np.array_split(vectors, 1 + len(vectors) // _ROWS_AT_ONCE)
        )
        codes = np.concatenate(
            [
                block.reshape(-1, self.n_tables, self.n_bits) @ bit_weights
                for block in signs
            ]
        )
        table_offsets = arrays.mix64(
            scopes.view(np.uint64)[:, None] + np.arange(self.n_tables, dtype=np.uint64)
        )
        return (table_offsets + codes).view(np.int64)


def find_embedding_components(
    embeddings: DataFrame,
    threshold: float = 0.98,
    within: str | None = None,
    miss_rate: float = 1e-5,
    seed: int = 0,
    block_rows: int = 1_024,
) -> DataFrame:
    """Link vectors (``vec_id``, ``embedding``) whose double-precision cosine similarity is at least ``threshold``.

    There are no false positives. A pair exactly at the threshold is missed with probability ``miss_rate`` regardless
    of input size, and more similar pairs far less often. If ``within`` is set, only rows with the same non-null value
    in that column are compared. Tasks compare blocks of about ``block_rows`` vectors; larger buckets are oversized.

    Returns one row per ``vec_id`` with ``n_links`` (the number of other vectors linked to it, including exact
    duplicates), ``component_id`` (the minimum id in its connected component) and ``kept`` (whether that is its own
    id). Vectors that are null, empty or zero, or contain a null or non-finite element, are never linked. Shorter
    vectors are zero-padded. Other columns are ignored, rows with a null id are dropped, and rows that share an id are
    deduplicated by hash.
    """
    if not (0 < threshold <= 1 and 0 < miss_rate < 1):
        raise ValueError("The threshold and the miss rate lie between 0 and 1.")
    scope = (
        F.when(F.col(within).isNotNull(), F.xxhash64(within))
        if within
        else F.lit(0).cast("bigint")
    )
    vectors = materialize(read_vectors(embeddings, scope.alias("scope")), "vectors")

    is_comparable = F.col("vector").isNotNull() & F.col("scope").isNotNull()
    content_hash = F.array(
        *(F.xxhash64(F.lit(salt), "scope", "vector") for salt in range(2))
    )
    fingerprint = F.when(is_comparable, content_hash).otherwise(F.array("id"))
    fingerprinted = with_representatives(
        vectors.select("id", fingerprint.alias("fingerprint"))
    )
    representatives = fingerprinted.where(
        F.col("id") == F.col("representative")
    ).select("id", "copies")

    lsh = HyperplaneLSH.sized_for(representatives.count(), threshold, miss_rate, seed)
    valid_vectors = vectors.where(is_comparable)
    # The bucket ids are larger than the vector itself, so recompute them as needed rather than store or shuffle them.
    hashed = valid_vectors.join(representatives, "id").mapInArrow(
        partial(_hash_batches, lsh), _HASHED
    )
    members = _get_colliding_members(hashed)
    clusters = find_dense_clusters(
        members.where(F.col("count") > block_rows), valid_vectors, threshold
    )
    groups = build_masked_groups(members, clusters).withColumn(
        "load", F.lit(1 / block_rows)
    )
    group_links = link_within_groups(
        groups, valid_vectors, partial(_make_cosine_comparator, lsh, threshold)
    )
    components = with_components(
        fingerprinted,
        group_links.union(link_cliques(clusters.where("in_core"), "heap", "scope")),
    )
    is_kept = F.col("id") == F.col("component_id")
    return components.select(
        F.col("id").alias("vec_id"), "n_links", "component_id", is_kept.alias("kept")
    )


def _get_colliding_members(hashed: DataFrame) -> DataFrame:
    """Return a row per member of each non-singleton bucket (``group``), with its ``count`` and min id (``leader``)."""
    entries = hashed.select(
        "id", "copies", F.posexplode("buckets").alias("table", "group")
    )
    bucket_stats = entries.groupBy("group").agg(
        F.count("*").alias("count"), F.min("id").alias("leader")
    )
    shared_buckets = materialize(
        bucket_stats.where(F.col("count") > 1), "shared-buckets"
    )
    return materialize(
        salted_join(entries, shared_buckets, ["group"], ["id"], demand=shared_buckets),
        "bucket-members",
    )


def _rescale_vectors(batch: pa.RecordBatch) -> np.ndarray:
    """Scale each vector by a power of two, which is exact and prevents overflow or underflow when squaring."""
    vectors = as_matrix(batch["vector"])
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _hash_batches(
    tables: HyperplaneLSH, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        buckets = tables.buckets(_rescale_vectors(batch), batch["scope"].to_numpy())
        bucket_lists = arrays.to_list_array(
            buckets.ravel(), tables.n_tables * np.arange(batch.num_rows + 1)
        )
        yield batch.select(["id", "copies"]).append_column("buckets", bucket_lists)


def _make_cosine_comparator(
    tables: HyperplaneLSH, threshold: float, batch: pa.RecordBatch
) -> Callable[[slice, slice], np.ndarray]:
    scopes, table_indices, cluster_ids = (
        batch[name].to_numpy() for name in ("scope", "table", "heap")
    )
    vectors = _rescale_vectors(batch)
    norms = np.linalg.norm(vectors, axis=1)
    buckets = tables.buckets(vectors, scopes)

    def compare_blocks(left: slice, right: slice) -> np.ndarray:
        is_match = (
            vectors[left] @ vectors[right].T / (norms[left, None] * norms[right])
            >= threshold
        )
        is_match &= scopes[left, None] == scopes[right]
        # Count each pair once: in its dense cluster if it shares one, otherwise in the first table where it collides.
        if table_indices[left.start] != NO_HASH_TABLE:
            is_match &= cluster_ids[left, None] != cluster_ids[right]
        for table in range(table_indices[left.start]):
            if not is_match.any():
                break
            is_match &= buckets[left, table, None] != buckets[right, table]
        return is_match

    return compare_blocks


register_pickle_by_value(__name__)

"""Dense clusters of near-duplicate vectors, which would otherwise be compared in an oversized bucket of every table.

Each vector in an oversized LSH bucket is assigned to the minimum id across its oversized buckets. The resulting
*cluster* (the ``heap`` column) is compared once, and its pairs are skipped in the hash tables. Its *core* consists of
the vectors within half the threshold angle of its centroid. By the triangle inequality, these are all linked to each
other and need no pairwise comparison.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seriescast.llm.frames import let
from seriescast.operators.skew import salted_join
from seriescast.sources.scratch import materialize

#: The ``table`` value for groups that are dense clusters rather than LSH buckets.
NO_HASH_TABLE = -1

# Fixed-point scale for summing unit vectors as integers, so the result does not depend on summation order.
_PARTS = 1 << 20
# Safety margin that shrinks the core to allow for floating-point error.
_ROUNDING_TOLERANCE = 1e-9


def find_dense_clusters(
    bucket_members: DataFrame, vectors: DataFrame, threshold: float
) -> DataFrame:
    """Return ``copies``, ``scope``, the cluster id (``heap``) and ``in_core`` for each ``id`` in an oversized bucket.

    ``bucket_members`` has a row per oversized bucket and member, with ``copies`` and the bucket's min id as ``leader``.
    """
    assignments = bucket_members.groupBy("id", "copies").agg(
        F.min("leader").alias("heap")
    )
    assigned_vectors = assignments.join(vectors.select("id", "scope", "vector"), "id")
    unit_vectors = materialize(
        assigned_vectors.withColumn("vector", _normalize(F.col("vector"))),
        "heaped-vectors",
    )

    by_dimension = unit_vectors.select("heap", F.posexplode("vector")).groupBy(
        "heap", "pos"
    )
    sums = by_dimension.agg(
        F.sum((F.col("col") * _PARTS).cast("bigint")).cast("double").alias("sum")
    )
    centroids = sums.groupBy("heap").agg(
        F.sort_array(F.collect_list(F.struct("pos", "sum")))["sum"].alias("centre")
    )
    centroid = F.col("centre")
    min_cosine = math.cos(math.acos(threshold) / 2) + _ROUNDING_TOLERANCE
    joined = salted_join(
        unit_vectors,
        centroids.withColumn("bound", min_cosine * _l2_norm(centroid)),
        ["heap"],
        ["id"],
    )
    in_core = _dot(F.col("vector"), centroid) > F.col("bound")
    return materialize(
        joined.select("id", "copies", "scope", "heap", in_core.alias("in_core")),
        "heaps",
    )


def build_masked_groups(members: DataFrame, clusters: DataFrame) -> DataFrame:
    """Union bucket ``members`` and ``clusters``, setting ``mask`` on rows that need no comparison with each other.

    The mask covers a bucket's largest cluster and a cluster's core. An unclustered vector is a singleton cluster.
    """
    assigned = members.join(clusters.select("id", "heap"), "id", "left")
    cluster_counts = (
        assigned.where(F.col("heap").isNotNull()).groupBy("group", "heap").count()
    )
    largest_cluster = F.max(F.struct("count", "heap"))["heap"].alias("largest")
    buckets = materialize(
        cluster_counts.groupBy("group").agg(
            largest_cluster, F.sum("count").alias("count")
        ),
        "heaped-buckets",
    )
    bucket_rows = salted_join(
        assigned, buckets.drop("count"), ["group"], ["id"], "left", demand=buckets
    )
    cluster_rows = clusters.withColumns(
        {"group": F.xxhash64("heap"), "table": F.lit(NO_HASH_TABLE)}
    )

    def with_mask(df: DataFrame, is_masked: Column) -> DataFrame:
        cluster_id = F.coalesce("heap", "id").alias("heap")
        return df.select(
            "group",
            "table",
            "id",
            "copies",
            cluster_id,
            is_masked.cast("bigint").alias("mask"),
        )

    in_largest_cluster = F.coalesce(F.col("heap") == F.col("largest"), F.lit(False))
    return with_mask(bucket_rows, in_largest_cluster).union(
        with_mask(cluster_rows, F.col("in_core"))
    )


def _dot(left: Column, right: Column) -> Column:
    """Return the dot product, zero-padding the shorter vector."""
    return F.aggregate(
        F.array_compact(F.zip_with(left, right, lambda a, b: a * b)),
        F.lit(0.0),
        lambda acc, x: acc + x,
    )


def _l2_norm(vector: Column) -> Column:
    return F.sqrt(_dot(vector, vector))


def _normalize(vector: Column) -> Column:
    """L2-normalize a valid vector. Dividing by its max absolute value first prevents overflow and underflow."""

    def divide(values: Column, divisor: Column) -> Column:
        return let(
            divisor,
            lambda denominator: F.transform(values, lambda value: value / denominator),
        )

    scaled = divide(
        vector.cast("array<double>"),
        F.greatest(F.array_max(vector), -F.array_min(vector)),
    )
    return let(scaled, lambda values: divide(values, _l2_norm(values)))

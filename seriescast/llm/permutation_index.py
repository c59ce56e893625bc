"""Approximate nearest neighbour search with a permutation index (Chavez et al., 2008; Amato and Savino, 2008).

Nearby vectors rank the pivots in nearly the same order by distance. The index stores each vector's nearest pivots in
that order. A search builds an inverted index over each shard with one posting list per pivot, ranks the vectors by the
Spearman footrule distance between their pivot order and the query's, and reranks only the top candidates by exact
distance.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from seriescast.llm import arrays
from seriescast.llm.frames import deterministic_sample
from seriescast.llm.vectors import as_matrix, read_vectors
from seriescast.operators.grouped import register_pickle_by_value
from seriescast.session import get_task_count
from seriescast.sources.scratch import materialize

_ROWS_PER_BLOCK = 2_048
_QUERIES_PER_BLOCK = 1_024
_SHARDS_PER_GROUP = 8
# The footrule cannot rank near-duplicates of a query, so all vectors within this fraction of its range are reranked.
_CLOSE_FOOTRULE_THRESHOLD = 0.25
# Minimum number of candidates to rerank per requested neighbour, even in a small shard.
_MIN_CANDIDATES = 20
_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


@dataclass(frozen=True)
class Pivots:
    """Fixed reference points. Each vector is represented by its ``depth`` nearest pivots."""

    points: np.ndarray
    depth: int

    @classmethod
    def spread_over(
        cls, sample: np.ndarray, n_pivots: int, depth: int, seed: int
    ) -> Pivots:
        """Select pivots by k-means++ seeding (weighted by squared distance), so duplicates yield at most one pivot."""
        rng = np.random.default_rng(seed)
        pivot_indices = []
        min_distances = np.ones(len(sample))
        while len(pivot_indices) < n_pivots and min_distances.any():
            pivot_indices.append(
                rng.choice(len(sample), p=min_distances / min_distances.sum())
            )
            deltas = sample - sample[pivot_indices[-1]]
            distances = np.einsum("ij,ij->i", deltas, deltas)
            min_distances = (
                np.minimum(min_distances, distances)
                if len(pivot_indices) > 1
                else distances
            )
        return cls(sample[pivot_indices], min(depth, len(pivot_indices)))

    def with_orders(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        n_dims = self.points.shape[1]
        squared_norms = np.square(self.points).sum(axis=1)
        for batch in batches:
            for start in range(0, batch.num_rows, _ROWS_PER_BLOCK):
                chunk = batch.slice(start, _ROWS_PER_BLOCK)
                distances = (
                    squared_norms
                    - 2 * as_matrix(chunk["vector"], n_dims)[:, :n_dims] @ self.points.T
                )
                orders = np.argsort(distances, axis=1)[:, : self.depth].astype(np.int16)
                offsets = self.depth * np.arange(chunk.num_rows + 1)
                yield chunk.append_column(
                    "order", arrays.to_list_array(orders.ravel(), offsets)
                )

    def footrules(
        self, query_orders: np.ndarray, entry_orders: np.ndarray
    ) -> np.ndarray:
        """Return the footrule distance between each query and each entry. Missing pivots rank just past the end.

        With each pivot weighted by its distance from that rank, the footrule is the maximum possible distance minus
        twice the smaller weight of each shared pivot. Only the posting lists of a query's own pivots contribute.
        """
        max_distance = self.depth * (self.depth + 1)
        weights = np.arange(self.depth, 0, -1, dtype=np.min_scalar_type(max_distance))
        query_weights = np.zeros((len(self.points), len(query_orders)), weights.dtype)
        query_weights[query_orders, np.arange(len(query_orders))[:, None]] = weights

        postings = np.argsort(entry_orders, axis=None, kind="stable")
        pivot_ids, (rows, ranks) = entry_orders.ravel()[postings], np.divmod(
            postings, self.depth
        )
        overlap = np.zeros((len(entry_orders), len(query_orders)), weights.dtype)
        for posting_list in arrays.iter_group_slices(pivot_ids):
            if (pivot_weights := query_weights[pivot_ids[posting_list.start]]).any():
                overlap[rows[posting_list]] += np.minimum(
                    weights[ranks[posting_list], None], pivot_weights
                )
        return np.ascontiguousarray(max_distance - 2 * overlap.T)


@dataclass(frozen=True)
class PermutationIndex:
    """An index consisting of the pivots and a DataFrame of ``id``, ``vector`` and ``order`` for every valid vector."""

    pivots: Pivots
    entries: DataFrame

    @classmethod
    def build(
        cls,
        embeddings: DataFrame,
        n_pivots: int = 1_024,
        depth: int = 128,
        sample_rows: int = 4_096,
        seed: int = 0,
    ) -> PermutationIndex:
        """Index ``embeddings`` (``vec_id``, ``embedding``), selecting pivots from a sample of up to ``sample_rows``.

        Vectors that are null, empty or all zeros, or that have a null or non-finite component, are skipped. Shorter
        vectors are zero-padded. Other columns are ignored, rows with a null id are dropped, and duplicate ids are
        resolved by hash.
        """
        if not (0 < n_pivots <= np.iinfo(np.int16).max and depth > 0):
            raise ValueError("There are 1 to 32,767 pivots, and the depth is positive.")
        valid_vectors = read_vectors(embeddings).where(F.col("vector").isNotNull())
        sample = (
            deterministic_sample(valid_vectors, sample_rows, "id")
            .toArrow()["vector"]
            .combine_chunks()
        )
        pivots = Pivots.spread_over(as_matrix(sample), n_pivots, depth, seed)
        return cls(pivots, _with_pivot_order(embeddings, pivots))

    def search(
        self,
        queries: DataFrame,
        k: int = 10,
        rerank_fraction: float = 0.1,
        shard_rows: int = 8_192,
        block_rows: int = 32_768,
    ) -> DataFrame:
        """Return the ``k`` approximate nearest neighbours of each query, excluding the vector with the query's own id.

        ``queries`` are read as in ``build``. The result has ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``,
        the Euclidean distance in double precision; ties go to the smaller id. It is empty if there are no vectors.

        In each shard of about ``shard_rows`` entries, the top ``rerank_fraction`` by footrule are reranked by exact
        distance, so 1 makes the search exact. Each task holds a block of about ``block_rows`` queries and a group of up
        to eight shards. The index is shuffled once per query block and the queries once per shard group; neither of
        these two sizes affects the result.
        """
        pivots = self.pivots
        encoded_queries = _with_pivot_order(queries, self.pivots)
        n_tasks = get_task_count(queries.sparkSession)
        n_shards = max(math.ceil(self.entries.count() / shard_rows), 1)
        n_blocks = max(math.ceil(encoded_queries.count() / block_rows), 1)
        n_shard_groups = max(
            math.ceil(n_shards / _SHARDS_PER_GROUP),
            min(n_shards, math.ceil(n_tasks / n_blocks)),
        )

        def replicate_and_group(
            df: DataFrame,
            bucket_col: str,
            n_buckets: int,
            replica_col: str,
            n_replicas: int,
        ) -> GroupedData:
            bucketed = df.withColumn(
                bucket_col, (F.col("part") % n_buckets).cast("int")
            )
            replicated = bucketed.withColumn(
                replica_col, F.explode(F.sequence(F.lit(0), F.lit(n_replicas - 1)))
            )
            return replicated.repartition(n_tasks, "stack", "block").groupBy(
                "stack", "block"
            )

        def with_partition_id(df: DataFrame, n_partitions: int) -> DataFrame:
            return df.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(n_partitions)))

        def search_cogroup(query_block: pa.Table, shard_group: pa.Table) -> pa.Table:
            return _search_shard_group(
                pivots, query_block, shard_group, k, rerank_fraction
            )

        cogrouped = replicate_and_group(
            with_partition_id(encoded_queries, n_blocks),
            "block",
            n_blocks,
            "stack",
            n_shard_groups,
        ).cogroup(
            replicate_and_group(
                with_partition_id(self.entries, n_shards),
                "stack",
                n_shard_groups,
                "block",
                n_blocks,
            )
        )
        candidates = cogrouped.applyInArrow(
            search_cogroup, from_arrow_schema(_RESULT_SCHEMA)
        )
        rank = F.row_number().over(
            Window.partitionBy("query_id").orderBy("score", "vec_id")
        )
        return candidates.select(
            "query_id", rank.alias("rank"), "vec_id", "score"
        ).where(F.col("rank") <= k)


def _with_pivot_order(embeddings: DataFrame, pivots: Pivots) -> DataFrame:
    """Materialize the valid vectors with their ``order``: the indices of their nearest pivots, nearest first."""
    vectors = read_vectors(embeddings).where(F.col("vector").isNotNull())
    schema = vectors.withColumn("order", F.lit(None).cast("array<smallint>")).schema
    return materialize(vectors.mapInArrow(pivots.with_orders, schema), "permutations")


def _search_shard_group(
    pivots: Pivots,
    query_block: pa.Table,
    shard_group: pa.Table,
    k: int,
    rerank_fraction: float,
) -> pa.Table:
    """Search each shard in the group (identified by ``part``) and merge the results into the top ``k`` per query."""
    shard_group, results = shard_group.sort_by("part"), [_RESULT_SCHEMA.empty_table()]
    shards = [
        shard_group[rows]
        for rows in arrays.iter_group_slices(shard_group["part"].to_numpy())
    ]
    for start in range(0, query_block.num_rows if shards else 0, _QUERIES_PER_BLOCK):
        query_chunk = query_block.slice(start, _QUERIES_PER_BLOCK)
        candidates = pa.concat_tables(
            _search_shard(pivots, query_chunk, shard, k, rerank_fraction)
            for shard in shards
        )
        candidates = candidates.sort_by(
            [(name, "ascending") for name in ("query_id", "score", "vec_id")]
        )
        query_ids = candidates["query_id"].to_numpy()
        results.append(
            candidates.filter(
                np.arange(len(query_ids)) - np.searchsorted(query_ids, query_ids) < k
            )
        )
    return pa.concat_tables(results)


def _search_shard(
    pivots: Pivots,
    query_block: pa.Table,
    shard: pa.Table,
    k: int,
    rerank_fraction: float,
) -> pa.Table:
    combined = pa.concat_tables(
        [table.select(["id", "vector", "order"]) for table in (query_block, shard)]
    )
    query_ids, ids = np.split(combined["id"].to_numpy(), [query_block.num_rows])
    queries, vectors = np.split(
        as_matrix(combined["vector"].combine_chunks()), [query_block.num_rows]
    )
    orders = arrays.from_list_array(combined["order"].combine_chunks())[0].reshape(
        combined.num_rows, pivots.depth
    )
    cutoff_index = (
        min(max(math.ceil(rerank_fraction * len(ids)), _MIN_CANDIDATES * k), len(ids))
        - 1
    )
    min_cutoff = _CLOSE_FOOTRULE_THRESHOLD * pivots.depth * (pivots.depth + 1)
    results = []
    for query_id, query, footrules in zip(
        query_ids, queries, pivots.footrules(*np.split(orders, [len(queries)]))
    ):
        cutoff = max(np.partition(footrules, cutoff_index)[cutoff_index], min_cutoff)
        candidates = np.flatnonzero((footrules <= cutoff) & (ids != query_id))
        scores = np.sqrt(np.square(vectors[candidates] - query).sum(axis=1))
        top_k = np.lexsort([ids[candidates], scores])[:k]
        results.append(
            (np.full(len(top_k), query_id), ids[candidates[top_k]], scores[top_k])
        )
    return pa.table(list(map(np.concatenate, zip(*results))), schema=_RESULT_SCHEMA)


register_pickle_by_value(__name__)

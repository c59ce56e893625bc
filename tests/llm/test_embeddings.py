"""Tests for the permutation index and hyperplane LSH join against brute-force pairwise comparison."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from seriescast.llm import embedding_dedup, queries
from seriescast.llm.embedding_dedup import HyperplaneLSH, find_embedding_components
from seriescast.llm.linking import link_within_groups
from seriescast.llm.permutation_index import PermutationIndex, Pivots
from seriescast.sources.readers import load
from tests.llm.corpora import (
    collect_by_id,
    find_connected_components,
    make_embeddings_df,
    with_conflicting_columns,
)

EMBEDDING_DIM = 32
INVALID_VECTORS = [
    None,
    [],
    [0.0] * EMBEDDING_DIM,
    *(
        [invalid] + [1.0] * (EMBEDDING_DIM - 1)
        for invalid in (None, float("nan"), float("-inf"))
    ),
]


def exact_nearest_neighbours(ids, vectors, query_ids, k=10):
    ids, vectors = np.array(ids), np.array(vectors, np.float32).astype(float)
    rows = []
    for query_idx in np.flatnonzero(np.isin(ids, query_ids)):
        distances = np.linalg.norm(vectors - vectors[query_idx], axis=1)
        top_k = [idx for idx in np.lexsort([ids, distances]) if idx != query_idx][:k]
        rows += [
            (ids[query_idx], rank, ids[idx], pytest.approx(distances[idx], rel=1e-12))
            for rank, idx in enumerate(top_k, 1)
        ]
    return sorted(rows, key=lambda row: row[:2])


def recall(actual, expected):
    return len(
        {(row[0], row[2]) for row in actual} & {(row[0], row[2]) for row in expected}
    ) / len(expected)


def test_inverted_index_computes_footrule_distance():
    rng, depth = np.random.default_rng(0), 5
    permutations = np.array([rng.permutation(12)[:depth] for _ in range(30)])
    ranks = np.full((30, 12), depth)
    np.put_along_axis(ranks, permutations, np.arange(depth)[None], axis=1)
    expected = np.abs(ranks[:4, None] - ranks).sum(axis=2)
    assert np.array_equal(
        Pivots(np.zeros((12, 2)), depth).footrules(permutations[:4], permutations),
        expected,
    )


@pytest.mark.parametrize("shape", ["uniform", "a third in one heap", "varied lengths"])
def test_search_meets_recall_target(spark, shape):
    rng = np.random.default_rng(1)
    vectors = rng.standard_normal((9_000, 64))
    if shape == "a third in one heap":
        vectors[::3] = vectors[0] + 0.05 * rng.standard_normal((3_000, 64))
    elif shape == "varied lengths":
        vectors *= rng.lognormal(0, 0.3, (9_000, 1))
    df = make_embeddings_df(
        spark, [(vec_id, vector, 0) for vec_id, vector in enumerate(vectors.tolist())]
    )
    actual = (
        PermutationIndex.build(df)
        .search(df.where(F.col("vec_id") % 100 == 0))
        .collect()
    )
    assert (
        recall(
            actual,
            exact_nearest_neighbours(range(9_000), vectors, range(0, 9_000, 100)),
        )
        >= 0.9
    )


def test_search_handles_ties_invalid_vectors_duplicates_and_multiple_blocks(spark):
    vectors = np.random.default_rng(2).integers(1, 4, (150, 3)).astype(float).tolist()
    rows = [
        (vec_id, vector, None)
        for vec_id, vector in enumerate([*vectors, [1.0], *INVALID_VECTORS])
    ]
    df = with_conflicting_columns(
        make_embeddings_df(spark, [*rows, *rows[:9], (None, vectors[0], 0)])
    )
    actual = (
        PermutationIndex.build(df).search(df, shard_rows=40, block_rows=60).collect()
    )
    assert sorted(map(tuple, actual)) == exact_nearest_neighbours(
        range(151), [*vectors, [1, 0, 0]], range(151)
    )


def test_approximate_search_is_independent_of_block_size(spark):
    vectors = np.random.default_rng(6).standard_normal((1_500, 8)).tolist()
    df = make_embeddings_df(
        spark, [(vec_id, vector, 0) for vec_id, vector in enumerate(vectors)]
    )
    index = PermutationIndex.build(df, n_pivots=32, depth=8)
    single_block, multi_block = (
        index.search(df, k=2, shard_rows=150, block_rows=size).collect()
        for size in (2_000, 300)
    )
    assert len(single_block) == 2 * len(vectors) and sorted(single_block) == sorted(
        multi_block
    )


@pytest.mark.parametrize(
    "vectors", [[], INVALID_VECTORS, [[1.0]], [[1.0], [1.0], [4.0]]]
)
def test_search_with_fewer_than_k_vectors(spark, vectors):
    df = make_embeddings_df(
        spark, [(vec_id, vector, 0) for vec_id, vector in enumerate(vectors)]
    )
    actual = PermutationIndex.build(df).search(df.where("vec_id = 0")).collect()
    assert sorted(actual) == (
        [(0, 1, 1, 0.0), (0, 2, 2, 3.0)] if len(vectors) == 3 else []
    )


def test_nearest_neighbours_query_on_sample_data(spark, given_dir):
    ids, vectors = zip(
        *load(spark, given_dir, "embeddings").select("vec_id", "embedding").collect()
    )
    result_df = queries.nearest_neighbours(spark, given_dir)
    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    assert (
        recall(
            result_df.collect(),
            exact_nearest_neighbours(
                ids, vectors, [vec_id for vec_id in ids if vec_id % 100 == 0]
            ),
        )
        >= 0.9
    )


def expected_cosine_components(rows, threshold=0.98):
    neighbours = {vec_id: set() for vec_id, _, _ in rows}
    valid_rows = [
        row for row in rows if row[1] not in INVALID_VECTORS and row[2] is not None
    ]
    ids, vectors, labels = zip(*valid_rows)
    unit_vectors = np.array(vectors, np.float32).astype(float)
    unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
    for i, j in zip(
        *np.nonzero(
            (unit_vectors @ unit_vectors.T >= threshold)
            & np.equal.outer(labels, labels)
        )
    ):
        neighbours[ids[i]] |= {ids[j]} - {ids[i]}
    return {
        vec_id: {
            "vec_id": vec_id,
            "n_links": len(neighbours[vec_id]),
            "component_id": root,
            "kept": vec_id == root,
        }
        for vec_id, root in find_connected_components(neighbours).items()
    }


def test_dedup_handles_chains_clusters_duplicates_and_invalid_vectors(spark, configure):
    configure("spark.seriescast.saltRows", 50)
    rng = np.random.default_rng(3)
    scattered = rng.standard_normal((300, EMBEDDING_DIM))
    cluster = scattered[0] + 0.14 * rng.standard_normal((250, EMBEDDING_DIM))
    angles = np.arange(0, 2.5, 0.19)[:, None]
    chain = (
        np.cos(angles) * np.eye(EMBEDDING_DIM)[0]
        + np.sin(angles) * np.eye(EMBEDDING_DIM)[1]
    )
    vectors = np.vstack(
        [
            scattered,
            1e30 * scattered[:20],
            scattered[:80] + 0.2 * scattered[80:160],
            cluster,
            chain,
            scattered[[7] * 200],
        ]
    )
    labelled = [(vector, 0) for vector in vectors.tolist() + INVALID_VECTORS * 2]
    labelled += [
        (vector, label) for vector in cluster[:20].tolist() for label in (1, None, None)
    ]
    rows = [
        (int(vec_id) - 99, *row)
        for vec_id, row in zip(rng.permutation(len(labelled)), labelled)
    ]
    df = with_conflicting_columns(
        make_embeddings_df(spark, [*rows, *rows[:30], (None, *labelled[0])])
    )
    assert collect_by_id(
        find_embedding_components(df, within="label", block_rows=40), "vec_id"
    ) == expected_cosine_components(rows)


def test_dedup_links_adjacent_clusters_exactly_with_few_comparisons(spark, monkeypatch):
    comparison_counts = []

    def spy_link_within_groups(members, *args):
        group_sizes_df = members.groupBy("group").agg(
            F.count("*").alias("all"), F.sum("mask").alias("masked")
        )
        comparison_counts.append(
            sum(row.all**2 - row.masked**2 for row in group_sizes_df.collect())
        )
        return link_within_groups(members, *args)

    monkeypatch.setattr(embedding_dedup, "link_within_groups", spy_link_within_groups)
    rng = np.random.default_rng(5)
    axes = np.eye(EMBEDDING_DIM)
    dense_cluster = (
        axes[0] + 0.008 * rng.standard_normal((1_200, EMBEDDING_DIM))
    ) * rng.choice([1e-30, 1, 1e30], (1_200, 1))
    border_points = axes[0] + 0.033 * rng.standard_normal((30, EMBEDDING_DIM))
    adjacent_cluster = (
        axes[0] + 0.2 * axes[1] + 0.008 * rng.standard_normal((60, EMBEDDING_DIM))
    )
    vectors = rng.permutation(
        np.vstack(
            [
                dense_cluster,
                border_points,
                adjacent_cluster,
                dense_cluster[:40],
                rng.standard_normal((100, EMBEDDING_DIM)),
            ]
        )
    )
    rows = [
        (vec_id, vector, int(vec_id % 10 == 0))
        for vec_id, vector in enumerate(vectors.tolist())
    ]
    result_df = find_embedding_components(
        make_embeddings_df(spark, rows), within="label", block_rows=50
    )
    assert collect_by_id(result_df, "vec_id") == expected_cosine_components(rows)
    assert comparison_counts[0] < len(dense_cluster) ** 2 / 4


def test_dedup_without_scope_compares_all_rows_and_pads_short_vectors(spark):
    df = make_embeddings_df(
        spark, [(1, [1.0, 0.01], 0), (2, [3.0], None), (3, [-1.0, 0.0], 0)]
    )
    assert sorted(find_embedding_components(df).collect()) == [
        (1, 1, 1, True),
        (2, 1, 1, False),
        (3, 0, 3, True),
    ]


@pytest.mark.parametrize("n_vectors", [1_000, 10**10])
def test_lsh_meets_target_miss_rate_at_threshold(n_vectors):
    orthonormal_bases = np.linalg.qr(
        np.random.default_rng(4).standard_normal((2_000, EMBEDDING_DIM, 2))
    )[0]
    left = orthonormal_bases[..., 0]
    right = orthonormal_bases @ [0.98, np.sqrt(1 - 0.98**2)]
    lsh = HyperplaneLSH.sized_for(n_vectors, 0.98, miss_rate=0.01)
    scopes = np.zeros(2_000, np.int64)
    assert (lsh.buckets(left, scopes) == lsh.buckets(right, scopes)).any(
        axis=1
    ).mean() >= 0.98


def test_dedup_of_empty_input_returns_no_rows(spark):
    assert (
        find_embedding_components(make_embeddings_df(spark, []), within="label").count()
        == 0
    )


def test_duplicate_embeddings_query_on_sample_data(spark, given_dir):
    rows = load(spark, given_dir, "embeddings").collect()
    assert collect_by_id(
        queries.duplicate_embeddings(spark, given_dir), "vec_id"
    ) == expected_cosine_components(rows)

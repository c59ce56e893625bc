"""Tests for source mixing against hand-computed targets and the guarantees of dependent rounding."""

import math
import random
import re
from collections import Counter, defaultdict

import pytest

from seriescast.llm import queries
from seriescast.llm.mixing import apply_mix, compute_document_sizes, plan_mix
from seriescast.sources.readers import load
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    with_conflicting_columns,
    split_words,
)

SIZES = "doc_id bigint, source string, size bigint"
WEIGHTS = "source string, weight double"


def assert_copies_match_targets(plan):
    """Assert that copy counts are their expected values rounded up or down, and each source is within half a document of its target."""
    rows_by_source = defaultdict(list)
    for row in plan.values():
        rows_by_source[row["source"]].append(row)
        expected_copies = row["target"] / row["source_size"] if row["size"] else 0
        assert (
            row["copies"] in (math.floor(expected_copies), math.ceil(expected_copies))
            and row["copies"] <= 3
        )
        assert row["taken"] == row["copies"] * row["size"]
    for rows in rows_by_source.values():
        assert sum(row["size"] for row in rows) == rows[0]["source_size"]
        assert (
            abs(sum(row["taken"] for row in rows) - rows[0]["target"])
            <= max(row["size"] for row in rows) / 2 + 1e-6
        )


def test_iteratively_redistributes_excess_from_capped_sources(spark):
    rows = [
        (1, "a", 10),
        (2, "b", 100),
        (3, None, 890),
        (4, "empty", 0),
        (5, "unweighted", 0),
    ]
    weights_df = spark.createDataFrame(
        [("a", 5.0), ("b", 1.5), ("b", 0.5), (None, 1.0), ("empty", 9.0)], WEIGHTS
    )
    plan = collect_by_id(plan_mix(spark.createDataFrame(rows, SIZES), weights_df))
    assert [plan[doc_id]["target"] for doc_id in range(1, 6)] == pytest.approx(
        [30, 300, 670, 0, 0]
    )
    assert [plan[doc_id]["copies"] for doc_id in range(1, 6)] == [3, 3, 1, 0, 0]


def test_deep_rounding_tree_preserves_totals_and_probabilities_across_partitionings(
    spark,
):
    rng = random.Random(0)
    rows = [
        (doc_id, rng.choice("aaaabbc"), rng.choice([1, 30, 900]))
        for doc_id in range(12_000)
    ]
    sizes_df = spark.createDataFrame(rows, SIZES)
    weights_df = spark.createDataFrame([("a", 1.0), ("b", 3.0), ("c", 2.0)], WEIGHTS)
    plan = collect_by_id(plan_mix(sizes_df, weights_df, fan_in=8))
    assert_copies_match_targets(plan)
    for size in (1, 30, 900):
        same_size_rows = [
            row for row in plan.values() if (row["source"], row["size"]) == ("a", size)
        ]
        expected_copies = same_size_rows[0]["target"] / same_size_rows[0]["source_size"]
        assert sum(row["copies"] for row in same_size_rows) / len(
            same_size_rows
        ) == pytest.approx(expected_copies, abs=0.04)
    assert (
        collect_by_id(plan_mix(sizes_df.repartition(7), weights_df, fan_in=8)) == plan
    )
    assert collect_by_id(plan_mix(sizes_df, weights_df, fan_in=8, seed=1)) != plan


def test_apply_mix_follows_plan_for_edge_case_and_duplicate_rows(spark):
    texts = [*EDGE_CASE_TEXTS, "long " * 200_000, *["a few more words"] * 30]
    rows = [
        (doc_id, text, [None, "b", "é", "B"][doc_id % 4])
        for doc_id, text in enumerate(texts)
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(
            spark, [*rows, *rows, (None, "stray", "b"), (9, "another text", "c")]
        )
    )
    sizes_df = compute_document_sizes(docs_df)
    plan_df = plan_mix(sizes_df, queries.assign_weights_round_robin(sizes_df))
    plan = collect_by_id(plan_df)
    mixed_df = apply_mix(docs_df, plan_df)
    assert_copies_match_targets(plan)
    assert (
        sorted(plan) == list(range(len(texts))) and mixed_df.columns == docs_df.columns
    )
    actual = Counter(
        (row.doc_id, row.source, len(split_words(row.text)))
        for row in mixed_df.collect()
    )
    assert actual == {
        (doc_id, row["source"], row["size"]): row["copies"]
        for doc_id, row in plan.items()
        if row["copies"]
    }


def test_assigns_weights_in_code_point_order_with_nulls_last(spark):
    sources_df = spark.createDataFrame(
        [(name,) for name in (None, "é", "b", "B", "b", "🙂", "Ａ")], "source string"
    )
    assert dict(queries.assign_weights_round_robin(sources_df).collect()) == {
        "B": 5,
        "b": 2,
        "é": 1,
        "Ａ": 5,
        "🙂": 2,
        None: 1,
    }


def test_empty_input_returns_empty_plan(spark):
    sizes_df = compute_document_sizes(make_documents_df(spark, []))
    assert plan_mix(sizes_df, queries.assign_weights_round_robin(sizes_df)).count() == 0


def test_source_mix_query_on_sample_data_uses_no_python_udfs(spark, given_dir):
    result_df = queries.source_mix(spark, given_dir)
    assert not re.search(
        "Python|Pandas|Arrow|RDD",
        result_df._jdf.queryExecution().executedPlan().toString(),
    )
    plan = collect_by_id(result_df)
    docs = load(spark, given_dir, "documents").collect()
    assert {doc_id: row["size"] for doc_id, row in plan.items()} == {
        row.doc_id: len(split_words(row.text)) for row in docs
    }
    assert_copies_match_targets(plan)
    targets = {row["source"]: row["target"] for row in plan.values()}
    assert sum(targets.values()) == pytest.approx(
        sum(row["size"] for row in plan.values())
    )

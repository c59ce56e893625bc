"""Tests for line deduplication against a sequential, single-pass reference implementation."""

import random
from collections import Counter

import pytest

from seriescast.llm import queries
from seriescast.llm.line_dedup import remove_repeated_lines
from seriescast.sources.readers import load
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    with_conflicting_columns,
)


def brute_force_line_dedup(rows, window=3):
    seen, results = set(), {}
    for doc_id, text in sorted(rows):
        lines, removed = text.split("\n") if text else [], set()
        non_blank_lines = [
            (line_no, content)
            for line_no, line in enumerate(lines)
            if (content := line.strip(" \t\r\x0b\x0c"))
        ]
        for start in range(len(non_blank_lines) - window + 1):
            line_numbers, contents = zip(*non_blank_lines[start : start + window])
            if contents in seen:
                removed.update(range(line_numbers[0], line_numbers[-1] + 1))
            seen.add(contents)
        deduped_text = text and "\n".join(
            line for line_no, line in enumerate(lines) if line_no not in removed
        )
        results[doc_id] = {
            "doc_id": doc_id,
            "text": deduped_text,
            "n_lines": len(lines),
            "n_removed": len(removed),
        }
    return results


def test_merges_overlapping_windows_and_keeps_first_occurrence(spark):
    rows = [
        (1, "a\nb\nc\nd"),
        (2, "x\n a\r\n\nb\nc\nd\ny"),
        (3, "a\nb\nz"),
        (4, "p\nq\nr\np\nq\nr"),
    ]
    actual = collect_by_id(remove_repeated_lines(make_documents_df(spark, rows)))
    assert [actual[doc_id]["text"] for doc_id in (1, 2, 3, 4)] == [
        "a\nb\nc\nd",
        "x\ny",
        "a\nb\nz",
        "p\nq\nr",
    ]


@pytest.mark.parametrize("window", [1, 3])
def test_handles_edge_cases_long_documents_and_skewed_keys(spark, configure, window):
    configure("spark.seriescast.saltRows", 10)
    rng = random.Random(0)
    lines = ["", " ", "a", "a ", "b", "c\r", "d", "é", *map(str, range(8))]
    texts = [
        *EDGE_CASE_TEXTS,
        *("\n".join(rng.choices(lines, k=rng.randint(1, 25))) for _ in range(150)),
    ]
    texts += ["menu\nhome\nabout"] * 80 + [
        "\n".join(str(i % 20_000) for i in range(50_000))
    ]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    deduped_df = remove_repeated_lines(
        make_documents_df(spark, rows).select("doc_id", "text"), window
    )
    assert collect_by_id(deduped_df) == brute_force_line_dedup(rows, window)


def test_handles_null_ids_duplicate_ids_and_conflicting_columns(spark):
    text = "a\nb\nc"
    rows = [
        (None, text),
        (None, text),
        (1, text),
        (1, text),
        (2, text),
        (2, text),
        (2, "other"),
    ]
    deduped_df = remove_repeated_lines(
        with_conflicting_columns(make_documents_df(spark, rows))
    )
    assert deduped_df.columns == [
        "doc_id",
        "text",
        "lang",
        "source",
        "n_chars",
        *CONFLICTING_COLUMNS,
    ]
    actual = Counter(
        (row.doc_id, row.text, row.n_removed, row.version, row["a.b"])
        for row in deduped_df.collect()
    )
    passthrough_values = "extra", "extra"
    expected = {(None, text, 0): 2, (1, text, 0): 2, (2, "", 3): 2, (2, "other", 0): 1}
    assert actual == {
        (*row, *passthrough_values): count for row, count in expected.items()
    }


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_lines(make_documents_df(spark, [])).count() == 0


def test_deduplicated_lines_query_on_sample_data(spark, given_dir):
    rows = load(spark, given_dir, "documents").select("doc_id", "text").collect()
    assert collect_by_id(
        queries.deduplicated_lines(spark, given_dir)
    ) == brute_force_line_dedup(rows)

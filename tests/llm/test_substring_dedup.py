"""Tests for passage deduplication against a brute-force reference that indexes every window."""

import hashlib
import random
from collections import Counter

import pytest

from seriescast.llm import queries
from seriescast.llm.substring_dedup import DIFFERENCE_COVERS, remove_repeated_passages
from seriescast.sources.readers import load
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    apply_random_edits,
    random_words,
    with_conflicting_columns,
    split_words,
)


def removed_positions(rows, window):
    first_doc_by_window, removed = {}, {}
    for doc_id, text in sorted(rows):
        words, removed[doc_id] = split_words(text), set()
        for start in range(len(words) - window + 1):
            if (
                first_doc_by_window.setdefault(
                    " ".join(words[start : start + window]), doc_id
                )
                < doc_id
            ):
                removed[doc_id].update(range(start, start + window))
    return removed


def kept_words(text, removed):
    return [
        word
        for position, word in enumerate(split_words(text))
        if position not in removed
    ]


@pytest.mark.parametrize("period", DIFFERENCE_COVERS)
def test_difference_covers_generate_all_residues(period):
    cover = DIFFERENCE_COVERS[period]
    assert {(a - b) % period for a in cover for b in cover} == set(range(period))


@pytest.mark.parametrize("window", [1, 12, 50])
def test_matches_reference_across_offsets_and_boundary_lengths(spark, window):
    rng = random.Random(window)
    base_words = random_words(rng, 400)
    texts = [
        base_words,
        random_words(rng, 60_000) + base_words[:120],
        ["la"] * 300,
        ["la"] * 70,
        *[base_words[200:]] * 40,
    ]
    for offset in range(70):
        for length in (window - 1, window, window + 7):
            passage = random_words(rng, length)
            texts += [
                random_words(rng, rng.randrange(40)) + passage,
                random_words(rng, offset) + passage + random_words(rng, 2),
            ]
    texts += [apply_random_edits(rng, base_words, 6) for _ in range(20)]
    texts = [
        *EDGE_CASE_TEXTS,
        *(rng.choice([" ", "\n", " \t"]).join(words) for words in texts),
    ]
    rows = list(zip(rng.sample(range(-(2**40), 2**40), len(texts)), texts))

    actual = collect_by_id(
        remove_repeated_passages(make_documents_df(spark, rows), window)
    )
    expected = removed_positions(rows, window)
    for doc_id, text in rows:
        row, removed = actual[doc_id], expected[doc_id]
        assert {
            position
            for span in row["spans"]
            for position in range(span["start"], span["stop"])
        } == removed
        assert (row["n_words"], row["n_removed"]) == (
            len(split_words(text)),
            len(removed),
        )
        assert split_words(row["text"]) == kept_words(text, removed)
        assert removed or row["text"] == text


def test_handles_null_ids_duplicate_ids_and_conflicting_columns(spark):
    rows = [
        (None, "a b c"),
        (1, "a b c"),
        (1, "a b c"),
        (2, "x\na b  c\ty\n"),
        (2, "p q r s"),
        (2, "a b c"),
    ]
    deduped_df = remove_repeated_passages(
        with_conflicting_columns(make_documents_df(spark, rows)), window=3
    )
    expected = [
        (None, "a b c"),
        (1, "a b c"),
        (1, "a b c"),
        (2, "x\ny\n"),
        (2, "p q r s"),
        (2, ""),
    ]
    assert Counter(
        map(tuple, deduped_df.select("doc_id", "text").collect())
    ) == Counter(expected)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_handles_empty_input_and_null_or_empty_texts(spark, rows):
    actual = remove_repeated_passages(make_documents_df(spark, rows)).collect()
    assert sorted(actual) == [(doc_id, text, 0, 0, []) for doc_id, text in rows]


def test_deduplicated_passages_query_on_sample_data(spark, given_dir):
    rows = load(spark, given_dir, "documents").select("doc_id", "text").collect()
    actual = collect_by_id(queries.deduplicated_passages(spark, given_dir))
    removed = removed_positions(rows, 50)
    assert len(actual) == len(rows) and any(removed.values())
    for doc_id, text in rows:
        digest = hashlib.sha256(
            " ".join(kept_words(text, removed[doc_id])).encode()
        ).hexdigest()
        assert list(actual[doc_id].values()) == [
            doc_id,
            len(split_words(text)),
            len(removed[doc_id]),
            digest,
        ]


def test_deduplicated_passages_query_hashes_null_text_as_empty_string(spark, tmp_path):
    make_documents_df(spark, enumerate(EDGE_CASE_TEXTS)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    actual = collect_by_id(queries.deduplicated_passages(spark, str(tmp_path)))
    for doc_id, text in enumerate(EDGE_CASE_TEXTS):
        assert (
            actual[doc_id]["kept_sha256"]
            == hashlib.sha256(" ".join(split_words(text)).encode()).hexdigest()
        )

"""Tests that byte-level BPE encoding matches tiktoken and round-trips losslessly."""

import hashlib
import random
import struct

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import example, given, settings
from hypothesis import strategies as st

from seriescast.llm import queries
from seriescast.llm.byte_bpe import SPLIT_PATTERN, Vocabulary
from seriescast.sources.readers import load
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    random_words,
    with_conflicting_columns,
)

WHITESPACE_CHARS = " \t\n\r\x0b\x0c\x1c\x1f\x85\xa0    　​﻿"
# The two regex engines may support different Unicode versions, so they can disagree on recently added characters.
ASSIGNED_CHARS = st.characters(exclude_categories=["Cn", "Cs"])


def make_tiktoken_encoder(vocabulary):
    ranks = {
        token: rank
        for rank, token in enumerate(vocabulary.tokens.to_pylist())
        if token is not None
    }
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load()


@pytest.fixture(scope="module")
def expected_ids(vocabulary):
    return make_tiktoken_encoder(vocabulary)


@given(
    st.lists(
        st.text(WHITESPACE_CHARS + "   'aastlld19.-é日🙂") | st.text(ASSIGNED_CHARS),
        min_size=1,
    )
)
@settings(deadline=None, max_examples=300)
def test_encode_batch_matches_tiktoken(vocabulary, expected_ids, texts):
    assert vocabulary.encode_batch(pa.array(texts, pa.string())).to_pylist() == list(
        map(expected_ids, texts)
    )


@given(
    st.lists(st.text("ab", min_size=2, max_size=4), unique=True, max_size=14),
    st.lists(st.text("ab", max_size=14), min_size=1),
)
@example(["bab", "ba"], ["baba"])
@settings(deadline=None, max_examples=300)
def test_arbitrary_merge_ranks_match_tiktoken(tokens, texts):
    ranks = {bytes([byte]): byte for byte in range(256)} | {
        t.encode(): 300 + 2 * n for n, t in enumerate(tokens)
    }
    custom_vocab = Vocabulary.from_ranks(ranks)
    assert custom_vocab.encode_batch(pa.array(texts, pa.string())).to_pylist() == list(
        map(make_tiktoken_encoder(custom_vocab), texts)
    )


def test_round_trips_edge_case_long_and_duplicate_rows(spark, vocabulary, expected_ids):
    words = random_words(random.Random(0), 300_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "<|endoftext|>",
        " ".join(words),
        "".join(words[:3_000]),
        "a" * 20_001,
        " " * 999,
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, [(None, text) for text in texts])
    )
    encoded_df = docs_df.withColumn("token_ids", vocabulary.encode("text"))
    rows = encoded_df.select(
        "text", "token_ids", vocabulary.decode("token_ids").cast("string")
    ).collect()
    assert len(rows) == len(texts)
    for text, ids, decoded in rows:
        assert ids == expected_ids(text or "") and decoded == (text or "")
    assert (
        docs_df.limit(0).select(vocabulary.decode(vocabulary.encode("text"))).count()
        == 0
    )


def test_invalid_token_ids_decode_to_null(spark, vocabulary):
    ids_df = spark.createDataFrame(
        [([64, 65],), ([],), (None,), ([64, None],), ([-1],), ([50_256],)],
        "ids array<int>",
    )
    decoded = ids_df.coalesce(1).select(vocabulary.decode("ids")).collect()
    assert [row[0] for row in decoded] == [b"ab", b"", None, None, None, None]


def test_token_digests_query_on_sample_data(spark, given_dir, expected_ids):
    actual = collect_by_id(queries.token_digests(spark, given_dir))
    docs = load(spark, given_dir, "documents").collect()
    assert len(actual) == len(docs)
    for row in docs:
        ids = expected_ids(row.text)
        digests = [
            hashlib.sha256(data).hexdigest()
            for data in (struct.pack(f"<{len(ids)}I", *ids), row.text.encode())
        ]
        assert list(actual[row.doc_id].values()) == [row.doc_id, len(ids), *digests]

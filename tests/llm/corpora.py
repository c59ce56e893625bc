"""Helpers for building small test corpora. All texts and vectors are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
EMBEDDINGS_SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32()), "label": pa.int32()}
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two Words",
    "été ÉTÉ   日本語 🙂 \x00 \x1f x",
    "\n\na\n\n",
]
#: Column names that the operators also use, for testing name collisions.
CONFLICTING_COLUMNS = (
    "id row version count key keys size copies score predicted n_lines n_removed vector order group mask turns chat"
    " token_ids n_tokens toxic fold weight target paragraph word component_id covered a.b"
).split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_words(rng: random.Random, n_words: int, n_syllables: int = 12) -> list[str]:
    syllables = "ka lo mi ne su ra té vo ßi du pe shu".split()[:n_syllables]
    return [
        "".join(rng.choices(syllables, k=rng.randint(1, 5))) for _ in range(n_words)
    ]


def apply_random_edits(
    rng: random.Random, words: Sequence[str], n_edits: int
) -> list[str]:
    """Return a copy of ``words`` with random substitutions, deletions and insertions."""
    words = list(words)
    for _ in range(n_edits):
        idx = rng.randrange(len(words))
        words[idx : idx + rng.randint(0, 1)] = random_words(rng, rng.randint(0, 1))
    return words


def make_documents_df(
    spark: SparkSession, rows: Iterable[Sequence], partitions: int = 3
) -> DataFrame:
    """Build a ``documents`` DataFrame from ``(doc_id, text)`` or ``(doc_id, text, source)`` rows."""
    records = [
        (row[0], row[1], "en", row[2] if len(row) > 2 else "web", len(row[1] or ""))
        for row in rows
    ]
    return _make_df(spark, records, DOCUMENTS_SCHEMA).repartition(partitions)


def make_embeddings_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return _make_df(spark, list(rows), EMBEDDINGS_SCHEMA).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS))


def collect_by_id(df: DataFrame, key: str = "doc_id") -> dict:
    """Collect the rows as dictionaries indexed by the ``key`` column, which must be unique."""
    rows = df.toArrow().to_pylist()
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}


def find_connected_components(neighbours: dict[int, set[int]]) -> dict[int, int]:
    """Map each node to the smallest node ID in its connected component."""
    component_ids = {}
    for start in sorted(neighbours):
        frontier = [start]
        while frontier:
            node = frontier.pop()
            if node not in component_ids:
                component_ids[node] = start
                frontier += neighbours[node]
    return component_ids


def _make_df(spark: SparkSession, rows: list[Sequence], schema: pa.Schema) -> DataFrame:
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )

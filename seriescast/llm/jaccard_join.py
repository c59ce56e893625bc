"""Exact Jaccard similarity self-join on the word shingle sets of documents.

Identical sets are deduplicated, documents that provably have no match are pruned (``neighbourhoods``), and the rest
go through a metric-space similarity join (``voronoi``).
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriescast.llm import arrays
from seriescast.llm.frames import deduplicate_by_key
from seriescast.llm.linking import with_components, with_representatives
from seriescast.llm.neighbourhoods import (
    find_candidate_components,
    count_unique_shingle_pairs,
)
from seriescast.llm.shingles import ShingleSets
from seriescast.llm.voronoi import VoronoiJoin
from seriescast.operators.grouped import register_pickle_by_value
from seriescast.sources.scratch import materialize


def find_jaccard_components(
    docs: DataFrame, n_words: int = 5, threshold: float = 0.8, **join_options: int
) -> DataFrame:
    """Link documents whose Jaccard similarity is at least ``threshold`` and find their connected components.

    Each document is the set of ``n_words``-word shingles of its ``text``, ASCII-lowercased and hashed to 64 bits. A
    shorter text is a single shingle. A text that is null or has no words has an empty set and is never linked.

    Returns one row per ``doc_id`` with ``n_shingles``, ``n_links`` (the number of other documents linked to it,
    including exact duplicates) and ``component_id`` (the minimum id in its component). Other columns are ignored. Rows
    with a null id are dropped, and rows that share an id are deduplicated by keeping the text with the smallest hash.
    ``join_options`` are passed to ``VoronoiJoin``.
    """
    if n_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "A shingle has at least one word, and a threshold is above 0 and at most 1."
        )
    exact_threshold = Fraction(threshold).limit_denominator(1_000_000)
    texts = docs.select(
        F.col("doc_id").cast("bigint").alias("id"),
        F.xxhash64("text").alias("version"),
        "text",
    )
    texts = texts.where(F.col("id").isNotNull())
    documents = with_representatives(
        materialize(_compute_fingerprints(texts, n_words), "fingerprints")
    )

    # At threshold t, a matching set differs from a set of size n by at most n * (1 - t) / t shingles. An id with
    # several rows may have unique shingle pairs counted from all of them, so it is never pruned.
    n_unique_pairs = F.when(
        F.col("n_rows") == 1, F.coalesce("n_own", F.lit(0))
    ).otherwise(0)
    is_candidate = n_unique_pairs * exact_threshold.numerator <= F.col("size") * (
        exact_threshold.denominator - exact_threshold.numerator
    )
    representatives = documents.where(
        (F.col("id") == F.col("representative")) & (F.col("size") > 0)
    )
    candidates = representatives.join(
        count_unique_shingle_pairs(texts, n_words, exact_threshold), "id", "left"
    ).where(is_candidate)
    candidates = materialize(
        candidates.select("id", "version", "copies", "size"), "candidates"
    )

    # Use a shuffle hash join with the narrow table as the build side to avoid sorting the texts.
    candidate_texts = texts.join(
        candidates.hint("shuffle_hash"), ["id", "version"]
    ).dropDuplicates(["id", "version"])
    sets = materialize(
        _build_shingle_sets(
            candidate_texts.select("id", "copies", "size", "text"), n_words
        ),
        "shingles",
        wide=True,
    )
    regions = find_candidate_components(sets, exact_threshold).withColumnRenamed(
        "component", "region"
    )
    components = with_components(
        documents, VoronoiJoin(exact_threshold, **join_options).links(sets, regions)
    )
    return components.select(
        F.col("id").alias("doc_id"),
        F.col("size").alias("n_shingles"),
        "component_id",
        "n_links",
    )


def drop_near_duplicates(
    docs: DataFrame, n_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep one full row per component from ``find_jaccard_components``: the one with the minimum ``doc_id``."""
    components = find_jaccard_components(docs, n_words, threshold)
    root_ids = materialize(
        components.where(F.col("doc_id") == F.col("component_id")).select("doc_id"),
        "kept",
    )
    return deduplicate_by_key(
        docs.join(root_ids, docs["doc_id"] == root_ids["doc_id"], "left_semi"),
        "doc_id",
        F.xxhash64("text"),
    )


def _compute_fingerprints(texts: DataFrame, n_words: int) -> DataFrame:
    """Return one row per ``id`` with the ``size`` and 128-bit ``fingerprint`` of its shingle set."""

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches_by_text_size(batches):
            sets = ShingleSets.of_texts(batch["text"], n_words)
            hashes = sets.values.view(np.uint64)
            high, low = (
                arrays.sums(terms, sets.offsets).view(np.int64)
                for terms in (hashes, arrays.mix64(hashes))
            )
            fingerprint_columns = {"size": sets.sizes, "high": high, "low": low}
            yield pa.record_batch(
                {"id": batch["id"], "version": batch["version"], **fingerprint_columns}
            )

    fingerprints = texts.mapInArrow(
        fingerprint_batches,
        "id bigint, version bigint, size bigint, high bigint, low bigint",
    )
    min_version = F.min(F.struct("version", "size", "high", "low")).alias("first")
    documents = (
        fingerprints.groupBy("id")
        .agg(min_version, F.count("*").alias("n_rows"))
        .select("id", "n_rows", "first.*")
    )
    # Fingerprint empty sets by id so they are not treated as duplicates of each other.
    low = F.when(F.col("size") > 0, F.col("low")).otherwise(F.col("id")).alias("low")
    return documents.select(
        "id",
        "version",
        "n_rows",
        "size",
        F.struct("size", "high", low).alias("fingerprint"),
    )


def _build_shingle_sets(texts: DataFrame, n_words: int) -> DataFrame:
    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches_by_text_size(batches):
            sets = ShingleSets.of_texts(batch["text"], n_words)
            yield batch.drop_columns("text").append_column(
                "shingles", arrays.to_list_array(sets.values, sets.offsets)
            )

    return texts.mapInArrow(
        shingle_batches, "id bigint, copies bigint, size bigint, shingles array<bigint>"
    )


register_pickle_by_value(__name__)

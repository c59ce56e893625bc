"""Helpers for reading and validating embeddings."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seriescast.llm.arrays import from_list_array
from seriescast.llm.frames import deduplicate_by_key
from seriescast.operators.grouped import register_pickle_by_value


def read_vectors(embeddings: DataFrame, *extra_cols: Column) -> DataFrame:
    """Return one row per ``vec_id``, renaming it to ``id`` and ``embedding`` to ``vector``.

    The vector is null if it is empty, all zeros, or has a null or non-finite component. Rows with a null id are
    dropped, and rows that share an id are deduplicated using a content hash as the tiebreaker.
    """
    all_finite = F.forall(
        "embedding", lambda value: F.coalesce(F.abs(value) < float("inf"), F.lit(False))
    )
    vector = F.when(
        all_finite & F.exists("embedding", lambda value: value != 0), F.col("embedding")
    )
    vectors = embeddings.select(
        F.col("vec_id").cast("bigint").alias("id"), vector.alias("vector"), *extra_cols
    )
    return deduplicate_by_key(vectors, "id", F.xxhash64(*vectors.columns))


def as_matrix(vectors: pa.ListArray, min_width: int = 0) -> np.ndarray:
    """Stack vectors as rows of a float64 matrix, zero-padded to the longest vector and to at least ``min_width``."""
    values, offsets = from_list_array(vectors)
    lengths = np.diff(offsets)
    matrix = np.zeros((len(lengths), lengths.max(initial=min_width)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix


register_pickle_by_value(__name__)

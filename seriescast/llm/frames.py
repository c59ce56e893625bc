"""DataFrame helpers shared by several operators. They use only built-in Spark functions."""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row even if ``body`` uses it for every array element."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def deduplicate_by_key(df: DataFrame, key: str, order_by: Column | str) -> DataFrame:
    """Drop rows with a null ``key`` and keep the first row per key, ordered by ``order_by``."""
    row_number = F.row_number().over(Window.partitionBy(key).orderBy(order_by))
    ranked = df.where(F.col(key).isNotNull()).select(
        F.col(key).alias("key"), F.struct("*").alias("row"), row_number
    )
    return ranked.toDF("key", "row", "place").where("place = 1").select("row.*")


def deterministic_sample(df: DataFrame, size: int, key: str) -> DataFrame:
    """Sample at most ``size`` rows by a hash of ``key``, so the result is reproducible."""
    hash_bucket = F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(max(df.count(), 1)))
    # Pre-filter so that each of potentially many tasks does not have to send its own top ``size`` rows.
    return df.where(hash_bucket < 2 * size + 100).orderBy(hash_bucket, key).limit(size)


def literal_table(
    spark: SparkSession, rows: Sequence[Mapping], schema: str
) -> DataFrame:
    """Build a small DataFrame, such as model parameters, from rows embedded as a literal in the query plan."""
    return spark.range(0, 1, 1, 1).select(
        F.inline(F.from_json(F.lit(json.dumps(rows)), f"array<struct<{schema}>>"))
    )

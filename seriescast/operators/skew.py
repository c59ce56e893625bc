"""Salting for skewed joins: spread a hot key's rows over several tasks and replicate its lookup rows to each."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriescast.session import SALT_ROWS, get_task_count

SALT = "_salt"
# Caps the number of hot keys that are collected and broadcast. Any key beyond the cap has under 0.01% of the rows.
_MAX_HOT_KEYS = 10_000
_HEAVY_KEY_REPLICAS = 256
_PAGE_ROWS = 1_000


@dataclass(frozen=True)
class Salting:
    """Salt counts per hot key, indexed by key hash so that null keys can be salted too. Other keys get one salt."""

    keys: tuple[str, ...]
    salts: Mapping[int, int]

    @classmethod
    def for_demand(cls, demand: DataFrame, keys: Sequence[str]) -> Salting | None:
        """Build a salting plan from a table of ``keys`` and ``count``, or return None if there are no hot keys.

        The counts may be estimates: they affect partition balance, never results.
        """
        rows_per_salt = SALT_ROWS.get(demand.sparkSession)
        max_salts = get_task_count(demand.sparkSession)
        hot_keys_df = demand.where(F.col("count") > rows_per_salt).select(
            F.xxhash64(*keys), "count"
        )
        top_keys = hot_keys_df.orderBy(F.desc("count")).take(_MAX_HOT_KEYS)
        salts = {
            key_hash: min(math.ceil(count / rows_per_salt), max_salts)
            for key_hash, count in top_keys
        }
        return cls(tuple(keys), salts) if salts else None

    def scatter(self, df: DataFrame, id_cols: Sequence[str]) -> DataFrame:
        """Assign each row one of its key's salts by hashing ``id_cols``, the columns that identify the row."""
        salt = F.pmod(F.xxhash64(*id_cols), F.col("_salts")).cast("int")
        return self._with_salts(df).select(*df.columns, salt.alias(SALT))

    def replicate(self, lookup_df: DataFrame, heavy: bool = False) -> DataFrame:
        """Replicate each row once per salt of its key. Set ``heavy`` for wide rows to split large fan-outs into stages."""
        max_salts = max(self.salts.values())
        fan_out = _HEAVY_KEY_REPLICAS if heavy else max(max_salts, 2)
        return replicate_rows(
            self._with_salts(lookup_df), self.keys, "_salts", SALT, max_salts, fan_out
        ).drop("_salts")

    def _with_salts(self, df: DataFrame) -> DataFrame:
        hot_keys_df = df.sparkSession.createDataFrame(
            pa.table({"_key": [*self.salts], "_salts": [*self.salts.values()]})
        )
        joined_df = df.join(
            F.broadcast(hot_keys_df), F.xxhash64(*self.keys) == F.col("_key"), "left"
        )
        return joined_df.select(
            *df.columns, F.coalesce("_salts", F.lit(1)).alias("_salts")
        )


def replicate_rows(
    df: DataFrame,
    keys: Sequence[str],
    count_col: str,
    index_col: str,
    most: int,
    fan: int,
) -> DataFrame:
    """Replicate each row ``count_col`` times, with a zero-based replica index in ``index_col``.

    ``most`` is an upper bound on ``count_col``. A task creates at most ``fan`` replicas of a row; if more are needed,
    the replicas are shuffled and replicated again.
    """
    stride = 1
    while stride * fan < most:
        stride *= fan
    replicas = df.withColumn(index_col, F.lit(0))
    while stride:
        last_index = F.least(F.col(index_col) + stride * fan, F.col(count_col)) - 1
        replicas = replicas.withColumn(
            index_col,
            F.explode(F.sequence(index_col, last_index.cast("int"), F.lit(stride))),
        )
        stride //= fan
        if stride:
            replicas = replicas.repartition(*keys, index_col)
    return replicas


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    id_cols: Sequence[str],
    how: str = "inner",
    demand: DataFrame | None = None,
) -> DataFrame:
    """Run an inner or left join, salting hot keys to handle any degree of skew in ``df``.

    If ``df`` is expensive to compute twice, pass its estimated row counts per join key as ``demand``.
    """
    salting = Salting.for_demand(
        df.groupBy(*keys).count() if demand is None else demand, keys
    )
    if salting is None:
        return df.join(lookup_df, list(keys), how)
    return (
        salting.scatter(df, id_cols)
        .join(salting.replicate(lookup_df), [*keys, SALT], how)
        .drop(SALT)
    )


def paged_cross_join(
    left_df: DataFrame, right_df: DataFrame, id_cols: Sequence[str]
) -> DataFrame:
    """Cross join ``left_df`` with ``right_df``, which must be narrow but may have any number of rows.

    ``right_df`` is hashed into pages of bounded size, and each left row joins every page. A single page is broadcast.
    """
    n_pages = right_df.count() // _PAGE_ROWS + 1
    paged_df = right_df.withColumn(
        "_page", F.pmod(F.hash(*right_df.columns), F.lit(n_pages))
    )
    exploded_df = left_df.withColumn(
        "_page", F.explode(F.sequence(F.lit(0), F.lit(n_pages - 1)))
    )
    if n_pages == 1:
        return exploded_df.join(F.broadcast(paged_df), "_page").drop("_page")
    return salted_join(exploded_df, paged_df, ["_page"], id_cols).drop("_page")

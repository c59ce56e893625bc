"""Window operations over ordered series of any length.

A plain window processes each series in a single task. ``OrderedSeries`` first checks the series lengths. If all are
short, it uses plain windows, which share one shuffle. Otherwise it splits the long series into *blocks* of consecutive
rows at sampled boundaries, runs the same windows within each block, and corrects the results using a summary with one
row per block: trailing values for lags, and partial aggregates for positions and totals. Both strategies return the
same rows.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from seriescast.functions.values import as_column
from seriescast.session import LONG_SERIES_ROWS
from seriescast.sources.scratch import materialize

# Many small blocks balance well across tasks. Block size grows with the input to cap the broadcast boundary table.
_MIN_BLOCKS_PER_SERIES = 8
_MAX_BLOCKS = 100_000
_SAMPLES_PER_BLOCK = 32
# For a few lags, one expression per lag is fastest. For more, a single window frame is faster, especially to plan.
_MAX_LAG_EXPRESSIONS = 16
_BLOCK = "_block"
_IS_MULTI_BLOCK = "_is_cut"


@dataclass(frozen=True)
class BlockAggregate:
    """An aggregate that can be computed per block and then merged across blocks. Nulls are ignored."""

    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]
    value: Column

    @classmethod
    def sum(cls, value: Column | str) -> BlockAggregate:
        return cls(
            F.sum,
            lambda left, right: F.coalesce(left + right, left, right),
            as_column(value),
        )

    @classmethod
    def min(cls, value: Column | str) -> BlockAggregate:
        return cls(F.min, F.least, as_column(value))

    @classmethod
    def max(cls, value: Column | str) -> BlockAggregate:
        return cls(F.max, F.greatest, as_column(value))

    @classmethod
    def count(cls) -> BlockAggregate:
        return cls.sum(F.lit(1))

    @classmethod
    def digest(cls, *columns: Column | str) -> BlockAggregate:
        """Return an order-independent hash aggregate. The rows must be distinct."""
        return cls(
            F.bit_xor,
            lambda left, right: F.coalesce(left.bitwiseXOR(right), left, right),
            F.xxhash64(*columns),
        )


@dataclass(frozen=True)
class OrderedSeries:
    """Rows partitioned into series by ``keys`` and sorted within each by ``order``, which must have no ties.

    Null is a regular key value, except in ``join``. ``cuts_null`` is true if a series with a null key was split into
    blocks.
    """

    frame: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    borders: DataFrame | None = None
    cuts_null: bool = False

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        distinct: bool = False,
        sized_like: DataFrame | None = None,
        costly: bool = False,
    ) -> OrderedSeries:
        """Create series of unknown length. Without keys, the table is one series. ``distinct`` deduplicates rows.

        If ``sized_like`` is given, series lengths are estimated from it. It should have about as many rows per key
        and be cheaper to count, typically the unfiltered input. Long series are read several times, so set ``costly``
        to materialize an expensive input first when there are any.
        """
        keys, order, threshold = (
            tuple(keys),
            tuple(order),
            LONG_SERIES_ROWS.get(df.sparkSession),
        )
        sizing_df = df if sized_like is None else sized_like
        if keys and _max_series_length(sizing_df, keys) <= threshold:
            return cls(
                df.repartition(*keys).distinct() if distinct else df, keys, order
            )
        if costly:
            df = materialize(df, "series")
        block_size = math.ceil(
            max(threshold / _MIN_BLOCKS_PER_SERIES, sizing_df.count() / _MAX_BLOCKS)
        )
        boundaries = _sample_block_boundaries(df, keys, order, block_size)
        boundaries = materialize(
            boundaries.where(F.col("count") >= threshold) if keys else boundaries,
            "borders",
        )
        blocked = _assign_blocks(df, keys, order, boundaries)
        has_null_key = any(
            not boundaries.where(F.isnull(key)).isEmpty() for key in keys
        )
        return cls(
            blocked.distinct() if distinct else blocked,
            keys,
            order,
            boundaries,
            has_null_key,
        )

    @classmethod
    def short(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> OrderedSeries:
        """Create series whose length is bounded by construction, such as those with one row per calendar day."""
        return cls(df, tuple(keys), tuple(order))

    @property
    def rows(self) -> DataFrame:
        """The rows, without the internal block columns."""
        return self.frame.drop(_BLOCK, _IS_MULTI_BLOCK)

    def long_series(self) -> DataFrame | None:
        """Return the keys and estimated row ``count`` of the series split into blocks, or None if all are short."""
        return None if self.borders is None else self.borders.drop("_borders")

    def where(self, condition: Column) -> OrderedSeries:
        return replace(self, frame=self.frame.where(condition))

    def with_columns(self, **columns: Column) -> OrderedSeries:
        return replace(self, frame=self.frame.withColumns(columns))

    def drop(self, *names: str) -> OrderedSeries:
        return replace(self, frame=self.frame.drop(*names))

    def subdivide(self, *keys: str) -> OrderedSeries:
        """Add ``keys`` to the partition keys, so that later operations treat each subgroup as a separate series."""
        return replace(self, keys=(*self.keys, *keys))

    def reorder(self, *order: str) -> OrderedSeries:
        """Return the same series with a different sort order."""
        if self.borders is None:
            return replace(self, order=order)
        return OrderedSeries.of(materialize(self.rows, "series"), self.keys, order)

    def join(self, other: DataFrame) -> OrderedSeries:
        """Inner join with ``other`` on the series keys. For long series, its rows are replicated to every block."""
        if self.borders is None:
            return replace(self, frame=self.frame.join(other, list(self.keys)))
        block_ids = F.sequence(F.lit(0), F.coalesce(F.array_size("_borders"), F.lit(0)))
        per_block = _with_block_boundaries(other, self.keys, self.borders).withColumn(
            _BLOCK, F.explode(block_ids)
        )
        return replace(
            self, frame=self.frame.join(per_block.drop("_borders"), self._parts)
        )

    def with_previous(self, column: str, count: int, name: str) -> OrderedSeries:
        """Add the values of the ``count`` preceding rows as an array, oldest first and null where there is no row."""
        return self._with_neighbours(column, count, name, F.asc)

    def with_following(self, column: str, count: int, name: str) -> OrderedSeries:
        """Add the values of the ``count`` following rows as an array, nearest first and null where there is no row."""
        return self._with_neighbours(column, count, name, F.desc).with_columns(
            **{name: F.reverse(name)}
        )

    def with_position(
        self, name: str = "pos", **totals: BlockAggregate
    ) -> OrderedSeries:
        """Number each series' rows from 0, and add ``totals`` over the whole series in the same pass."""
        return self.with_folds({name: BlockAggregate.count()}, totals).with_columns(
            **{name: F.col(name) - 1}
        )

    def with_folds(
        self,
        running: Mapping[str, BlockAggregate],
        totals: Mapping[str, BlockAggregate],
    ) -> OrderedSeries:
        """Add ``running`` aggregates up to and including each row, and ``totals`` over its whole series."""
        aggs = {**running, **totals}

        def with_frame(window: WindowSpec, name: str, running_end: int) -> WindowSpec:
            end = running_end if name in running else Window.unboundedFollowing
            return window.rowsBetween(Window.unboundedPreceding, end)

        block_window = Window.partitionBy(*self._parts).orderBy(*self.order)
        local_aggs = {
            name: agg.aggregate(agg.value).over(with_frame(block_window, name, 0))
            for name, agg in aggs.items()
        }
        if self.borders is None:
            return self.with_columns(**local_aggs)

        series_window = self._across_blocks(F.asc)
        partials = self._cut_rows.groupBy(*self._parts).agg(
            *(a.aggregate(a.value).alias(n) for n, a in aggs.items())
        )
        cross_block_aggs = F.struct(
            *(
                a.aggregate(n).over(with_frame(series_window, n, -1)).alias(n)
                for n, a in aggs.items()
            )
        )
        corrected = {
            name: agg.combine(F.col("_outside")[name], F.col(name))
            for name, agg in running.items()
        }
        corrected |= {
            name: F.coalesce(F.col("_outside")[name], F.col(name)) for name in totals
        }
        summary = partials.select(*self._parts, cross_block_aggs.alias("_outside"))
        df = self._with_summary(self.frame.withColumns(local_aggs), summary)
        return replace(self, frame=df.withColumns(corrected).drop("_outside"))

    def _with_neighbours(
        self, column: str, count: int, name: str, direction: Callable[[str], Column]
    ) -> OrderedSeries:
        block_window = Window.partitionBy(*self._parts).orderBy(
            *map(direction, self.order)
        )
        if count <= _MAX_LAG_EXPRESSIONS:
            local_lags = F.array(
                *(
                    F.lag(column, offset).over(block_window)
                    for offset in range(count, 0, -1)
                )
            )
        else:
            # Wrap the values in a struct because collect_list drops nulls.
            collected = F.collect_list(F.struct(column)).over(
                block_window.rowsBetween(-count, -1)
            )[column]
            local_lags = F.slice(
                F.concat(F.array_repeat(F.lit(None), count), collected), -count, count
            )
        if self.borders is None:
            return self.with_columns(**{name: local_lags})

        # Fill in the lags of a block's first rows with the values carried over from the preceding blocks.
        row_num = F.col("_row")
        merged_lags = F.concat(
            F.slice("_handed_on", row_num, count),
            F.slice(name, count + 2 - row_num, count),
        )
        corrected = F.when(
            (row_num <= count) & F.col("_handed_on").isNotNull(), merged_lags
        ).otherwise(F.col(name))
        df = self.frame.withColumns(
            {name: local_lags, "_row": F.row_number().over(block_window)}
        )
        df = self._with_summary(df, self._handed_on(column, count, direction))
        return replace(
            self, frame=df.withColumn(name, corrected).drop("_row", "_handed_on")
        )

    def _handed_on(
        self, column: str, count: int, direction: Callable[[str], Column]
    ) -> DataFrame:
        """Return the ``count`` values preceding each block of a long series, padded with nulls if there are fewer."""
        reverse = F.desc if direction is F.asc else F.asc
        tail_rows = first_n_per_group(
            self._cut_rows,
            self._parts,
            [reverse(name) for name in self.order],
            count,
            "_from_end",
        )
        tail = F.sort_array(F.collect_list(F.struct("_from_end", column)), asc=False)[
            column
        ]
        tails = tail_rows.groupBy(*self._parts).agg(tail.alias("_tail"))
        # Every block in the summary has at least one row, so looking back `count` blocks is enough.
        preceding = F.flatten(
            F.collect_list("_tail").over(
                self._across_blocks(direction).rowsBetween(-count, -1)
            )
        )
        padded = F.concat(F.array_repeat(F.lit(None), count), preceding)
        return tails.select(
            *self._parts, F.slice(padded, -count, count).alias("_handed_on")
        )

    def _with_summary(self, df: DataFrame, summary: DataFrame) -> DataFrame:
        # Use a null-safe join only when needed, because it cannot reuse the windows' shuffle.
        return (
            _null_safe_left_join(df, summary, self._parts)
            if self.cuts_null
            else df.join(summary, self._parts, "left")
        )

    def _across_blocks(self, direction: Callable[[str], Column]) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(direction(_BLOCK))

    @property
    def _cut_rows(self) -> DataFrame:
        return self.frame.where(F.col(_IS_MULTI_BLOCK))

    @property
    def _parts(self) -> list[str]:
        # Partitioning by the flag lets Spark push a filter on it below the windows, so summaries skip short series.
        return (
            [*self.keys]
            if self.borders is None
            else [*self.keys, _IS_MULTI_BLOCK, _BLOCK]
        )


def first_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    count: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``count`` rows of each group, numbered from 1 in ``rank_col``.

    Spark applies the limit both before and after the shuffle, so large groups do not cause skew.
    """
    ranked = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked.where(F.col(rank_col) <= count)


def latest_n_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], count: int = 1
) -> DataFrame:
    """Return the top ``count`` rows of each group by descending ``order``."""
    return first_n_per_group(
        df, keys, [F.desc(name) for name in order], count, "_rank"
    ).drop("_rank")


def add_duplicate_index(df: DataFrame, name: str) -> DataFrame:
    """Number the duplicates of each row from 0 as a tiebreaker. Scales to any number of duplicates."""
    chunk_size = LONG_SERIES_ROWS.get(df.sparkSession)
    grouped = df.groupBy(*df.columns).agg((F.count("*") - 1).alias("_last"))
    chunks = grouped.withColumn(
        "_first", F.explode(F.sequence(F.lit(0), "_last", F.lit(chunk_size)))
    )
    skewed = chunks.where(F.col("_last") >= chunk_size).repartition(
        *df.columns, "_first"
    )
    indices = F.sequence("_first", F.least(F.col("_first") + chunk_size - 1, "_last"))
    return (
        chunks.where(F.col("_last") < chunk_size)
        .union(skewed)
        .select(*df.columns, F.explode(indices).alias(name))
    )


def _max_series_length(df: DataFrame, keys: Sequence[str]) -> int:
    longest = df.groupBy(*keys).count().orderBy(F.desc("count")).select("count").first()
    return longest["count"] if longest else 0


def _sample_block_boundaries(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], block_size: int
) -> DataFrame:
    """Return the sorted block boundaries and estimated row count of each series that spans several blocks."""
    samples_per_block = min(_SAMPLES_PER_BLOCK, block_size)
    is_sampled = (
        F.pmod(
            F.xxhash64(*keys, *order), F.lit(math.ceil(block_size / samples_per_block))
        )
        == 0
    )
    sample = (
        df.where(is_sampled).select(*keys, F.struct(*order).alias("_at")).distinct()
    )
    ranked = sample.withColumn(
        "_rank", F.row_number().over(Window.partitionBy(*keys).orderBy("_at"))
    )
    boundaries = ranked.where(F.col("_rank") % samples_per_block == 0).groupBy(*keys)
    estimated_rows = (F.count("*") + 1) * block_size
    return boundaries.agg(
        F.sort_array(F.collect_list("_at")).alias("_borders"),
        estimated_rows.alias("count"),
    )


def _null_safe_left_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left join on ``keys`` using null-safe equality."""
    key_aliases = {key: f"_sought_{index}" for index, key in enumerate(keys)}
    conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    joined = df.join(lookup.withColumnsRenamed(key_aliases), conditions, "left").drop(
        *key_aliases.values()
    )
    return joined.select(*keys, *(name for name in joined.columns if name not in keys))


def _with_block_boundaries(
    df: DataFrame, keys: Sequence[str], boundaries: DataFrame
) -> DataFrame:
    if not keys:
        return df.withColumns(
            {
                "_borders": boundaries.select("_borders").scalar(),
                _IS_MULTI_BLOCK: F.lit(True),
            }
        )
    joined = _null_safe_left_join(df, F.broadcast(boundaries.drop("count")), keys)
    return joined.withColumn(_IS_MULTI_BLOCK, F.col("_borders").isNotNull())


def _assign_blocks(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], boundaries: DataFrame
) -> DataFrame:
    """Assign each row a block index: the number of boundaries at or before it.

    The binary search is unrolled so that it stays within Spark's code generation.
    """
    max_boundaries = boundaries.agg(F.max(F.size("_borders"))).first()[0] or 1
    blocked = _with_block_boundaries(df, keys, boundaries).withColumn(_BLOCK, F.lit(0))
    for bit in reversed(range(max_boundaries.bit_length())):
        reached_boundary = F.try_element_at(
            "_borders", F.col(_BLOCK) + (1 << bit)
        ) <= F.struct(*order)
        blocked = blocked.withColumn(
            _BLOCK, F.col(_BLOCK) + F.when(reached_boundary, 1 << bit).otherwise(0)
        )
    # Each step references the previous one twice. The explode is an optimizer barrier against exponential inlining.
    return blocked.withColumn(_BLOCK, F.explode(F.array(_BLOCK))).drop("_borders")

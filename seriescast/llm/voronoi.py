"""Exact set-similarity self-join under Jaccard distance, using recursive Voronoi partitioning.

Pivots partition a region into cells: a set's *home* cell is that of its nearest pivot, or an outer cell if no pivot is
within ``reach``. By the triangle inequality, a set can be within ``radius`` of another cell's sets only if that pivot
is at most ``2 * radius`` further away than its nearest; within that window it is copied to the cell as a *replica*.
Sets are only replicated to higher-numbered cells and two replicas are never compared, so every candidate pair is
considered exactly once. Cells are then partitioned recursively (Jacox and Samet, 2008; Silva and Reed, 2012).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriescast.llm import arrays
from seriescast.llm.linking import link_cliques, link_within_groups
from seriescast.llm.shingles import ShingleSets
from seriescast.operators.grouped import register_pickle_by_value
from seriescast.operators.skew import salted_join
from seriescast.session import get_task_count
from seriescast.sources.scratch import materialize

# A member's mask has one bit for each level at which it was replicated, plus this bit if it is in its cell's core.
_CORE_BIT = 62
# A cell that retains more than this fraction of its parent region's load cannot usefully be split further.
_MIN_SHRINK_FACTOR = 0.8
# Safety margin for floating-point error in distance bounds. The final similarity test uses exact integer arithmetic.
_ROUNDING_TOLERANCE = 1e-9
_MEMBERS_SCHEMA = "region bigint, id bigint, copies bigint, load double, mask bigint, parent_load double, in_core boolean"


@dataclass(frozen=True)
class VoronoiJoin:
    """Links sets whose Jaccard similarity is at least ``threshold``.

    Pivots are derived from about ``pivot_sample`` sets per region. Each task compares two blocks at a time, each capped
    at roughly ``block_shingles`` shingles or ``block_sets`` sets. These three settings do not affect the result.
    """

    threshold: Fraction
    pivot_sample: int = 32
    block_shingles: int = 1 << 18
    block_sets: int = 1_024

    def links(self, sets: DataFrame, regions: DataFrame) -> DataFrame:
        """Return the links between ``sets`` (``id``, ``copies``, ``size``, ``shingles``) within each of ``regions``
        (``id``, ``region``), in the output format of ``link_within_groups``.
        """
        load = F.greatest(
            F.col("size") / self.block_shingles, F.lit(1 / self.block_sets)
        )
        members = regions.join(sets.select("id", "copies", load.alias("load")), "id")
        leaves = self._leaves(
            materialize(members.withColumn("mask", F.lit(0).cast("bigint")), "regions"),
            sets,
        )

        # Sets within half the radius of a pivot form a clique, so dense clusters of any size skip pairwise comparison.
        clique_links = link_cliques(leaves.where("in_core"), "region")

        mask = F.when(F.col("in_core"), 1 << _CORE_BIT).otherwise(F.col("mask"))
        groups = leaves.select(
            F.col("region").alias("group"), "id", "load", mask.alias("mask")
        )
        return clique_links.union(
            link_within_groups(
                groups, sets.drop("size"), _JaccardSpace(self.threshold).comparison
            )
        )

    def _leaves(self, members: DataFrame, sets: DataFrame) -> DataFrame:
        """Split every region, then recursively split each cell that shrank and whose home load exceeds one block.

        Replicas do not count: they can appear in every cell, so splitting on their load would multiply them per level.
        """
        leaves = []
        regions = _aggregate_region_stats(members)
        for level in range(_CORE_BIT):
            members = materialize(self._split(members, regions, sets, level), "regions")
            has_shrunk = F.col("total_load") < _MIN_SHRINK_FACTOR * F.col("parent_load")
            regions = (
                _aggregate_region_stats(members, "parent_load")
                .where(has_shrunk & (F.col("home_load") > 1))
                .drop("parent_load")
            )
            if level == _CORE_BIT - 1 or regions.isEmpty():
                break
            joined = salted_join(members, regions, ["region"], ["id"], "left")
            leaves.append(
                joined.where(F.col("count").isNull()).select(*members.columns)
            )
        return (
            materialize(reduce(DataFrame.union, leaves, members), "regions")
            if leaves
            else members
        )

    def _split(
        self, members: DataFrame, regions: DataFrame, sets: DataFrame, level: int
    ) -> DataFrame:
        """Split each region into cells, processing it in block-sized hash buckets.

        The region's sample is replicated to every bucket, so all buckets select the same pivots.
        """
        id_hash = F.xxhash64("id", F.lit(level))
        n_buckets = F.ceil("total_load")
        own_bucket = F.pmod(F.xxhash64(id_hash), n_buckets)
        is_sample = F.pmod(id_hash, F.col("count")) < self.pivot_sample
        buckets = F.when(is_sample, F.sequence(F.lit(0), n_buckets - 1)).otherwise(
            F.array(own_bucket)
        )
        with_stats = salted_join(
            members, regions, ["region"], ["id"], demand=regions
        ).hint("shuffle_hash")
        bucketed = with_stats.join(sets.select("id", "shingles"), "id").withColumn(
            "piece", F.explode(buckets)
        )
        flags = [
            is_sample.alias("is_sample"),
            (F.col("piece") == own_bucket).alias("is_member"),
        ]
        rows = bucketed.select(
            "region",
            "piece",
            "id",
            "copies",
            "load",
            "mask",
            "total_load",
            "shingles",
            *flags,
        )
        partitioned = rows.repartition(
            get_task_count(sets.sparkSession), "region", "piece"
        )
        sorted_rows = partitioned.sortWithinPartitions("region", "piece", "id")
        return sorted_rows.mapInArrow(
            partial(_JaccardSpace(self.threshold).assign, level), _MEMBERS_SCHEMA
        )


@dataclass(frozen=True)
class _JaccardSpace:
    """Executor-side logic for pivot selection, cell assignment and pairwise comparison."""

    threshold: Fraction

    @property
    def radius(self) -> float:
        return float(1 - self.threshold)

    @property
    def reach(self) -> float:
        """Maximum distance from a pivot to its home sets. Kept below 0.5 so they share most shingles with the pivot."""
        return min(2 * self.radius, 0.45)

    def assign(
        self, level: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch, buckets in arrays.rebatch_by_group(batches, "region", "piece"):
            sets = ShingleSets(*arrays.from_list_array(batch["shingles"]))
            is_sample, is_member = (
                batch[name].to_numpy(zero_copy_only=False)
                for name in ("is_sample", "is_member")
            )
            assignments = []
            for bucket in buckets:
                pivots = self._pivots(
                    sets[bucket.start + np.flatnonzero(is_sample[bucket])]
                )
                members = bucket.start + np.flatnonzero(is_member[bucket])
                member_indices, *cell_info = self._cells(
                    sets[members].distances(pivots)
                )
                assignments.append((members[member_indices], *cell_info))
            rows, cells, is_replica, is_near_pivot = map(
                np.concatenate, zip(*assignments)
            )
            assigned = batch.drop_columns("shingles").take(rows)
            masks = assigned["mask"].to_numpy() | is_replica.astype(np.int64) << level
            parent_hashes = arrays.mix64(
                assigned["region"].to_numpy().view(np.uint64) + np.uint64(level + 1)
            )
            columns = {
                "region": arrays.mix64(parent_hashes + cells.astype(np.uint64)).view(
                    np.int64
                ),
                **{name: assigned[name] for name in ("id", "copies", "load")},
                "mask": masks,
                "parent_load": assigned["total_load"],
                "in_core": is_near_pivot & (masks == 0),
            }
            yield pa.record_batch(columns)

    def _pivots(self, sample: ShingleSets) -> ShingleSets:
        """Return one pivot per cluster in the sample: its majority-vote set, which is more central than any member."""
        pivots = []
        unassigned = np.ones(len(sample), bool)
        for seed, in_reach in enumerate(sample.distances(sample) <= self.reach):
            if unassigned[seed]:
                pivots.append(sample[in_reach & unassigned].majority())
                unassigned &= ~in_reach
        return ShingleSets.of_arrays(pivots)

    def _cells(
        self, distances: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Assign sets to cells from set-to-pivot distances. Return (set index, cell, is replica, is near pivot)."""
        distances = np.column_stack([np.full(len(distances), np.inf), distances])
        min_distance = distances.min(axis=1, keepdims=True)
        cells = np.arange(distances.shape[1])
        home_cell = np.where(
            min_distance <= self.reach, distances.argmin(axis=1, keepdims=True), 0
        )
        window = (
            np.minimum(min_distance + 2 * self.radius, self.reach + self.radius)
            + _ROUNDING_TOLERANCE
        )
        rows, cells = np.nonzero(
            (cells == home_cell) | (cells > home_cell) & (distances <= window)
        )
        return (
            rows,
            cells,
            cells != home_cell[rows, 0],
            distances[rows, cells] <= self.radius / 2 - _ROUNDING_TOLERANCE,
        )

    def comparison(self, batch: pa.RecordBatch) -> Callable[[slice, slice], np.ndarray]:
        sets = ShingleSets(*arrays.from_list_array(batch["shingles"]))

        def meets_threshold(left: slice, right: slice) -> np.ndarray:
            intersection, union = sets[left].overlaps(sets[right])
            return (
                intersection * self.threshold.denominator
                >= union * self.threshold.numerator
            )

        return meets_threshold


def _aggregate_region_stats(members: DataFrame, *extra_keys: str) -> DataFrame:
    loads = [
        F.sum("load").alias("total_load"),
        F.sum(F.when(F.col("mask") == 0, F.col("load"))).alias("home_load"),
    ]
    return members.groupBy("region", *extra_keys).agg(
        F.count("*").alias("count"), *loads
    )


register_pickle_by_value(__name__)

"""Shared similarity join steps: collapse exact duplicates, compare within groups of any size, and label components.

Each group is split into blocks of bounded size. Each pair of blocks forms a tile, which one task compares as a matrix.
Instead of emitting all matching pairs, a tile emits each point's link count and one link per point that preserves
connectivity.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriescast.llm.arrays import rebatch_by_group
from seriescast.llm.components import connected_components, find_component_roots
from seriescast.operators.grouped import register_pickle_by_value
from seriescast.operators.skew import salted_join
from seriescast.session import get_task_count
from seriescast.sources.scratch import materialize

#: Takes a batch of points and returns a function that computes the adjacency matrix between two slices of its rows.
ComparatorFactory = Callable[[pa.RecordBatch], Callable[[slice, slice], np.ndarray]]


def with_representatives(df: DataFrame) -> DataFrame:
    """Replace ``fingerprint`` with its minimum ``id`` (``representative``) and its row count (``copies``)."""
    fingerprint_counts = df.groupBy("fingerprint").agg(
        F.min("id").alias("representative"), F.count("*").alias("count")
    )
    duplicates = materialize(fingerprint_counts.where(F.col("count") > 1), "copies")
    joined = salted_join(
        df, duplicates, ["fingerprint"], ["id"], "left", demand=duplicates
    )
    output_cols = {
        "representative": F.coalesce("representative", "id"),
        "copies": F.coalesce("count", F.lit(1)),
    }
    return materialize(
        joined.withColumns(output_cols).drop("fingerprint", "count"), "representatives"
    )


def link_within_groups(
    members: DataFrame, points: DataFrame, comparator_factory: ComparatorFactory
) -> DataFrame:
    """Compare the members of each group and return ``id``, ``n_links`` and ``other`` per linked member and tile.

    ``members`` has ``group``, ``id``, ``load`` (the fraction of a block that the member occupies) and ``mask``. Two
    members whose masks share a bit are not compared. ``points`` has ``id``. ``copies`` and any other column that
    ``comparator_factory`` reads must be in one of the two DataFrames.
    """

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, tiles in rebatch_by_group(batches, "group", "tile"):
            yield _compute_tile_links(batch, tiles, comparator_factory(batch))

    block_counts = members.groupBy("group", "mask").agg(
        F.ceil(F.sum("load")).alias("n"), F.count("*").alias("count")
    )
    layouts = block_counts.groupBy("group").agg(
        F.map_from_entries(F.collect_list(F.struct("mask", "n"))).alias("blocks"),
        F.sum("count").alias("count"),
    )
    layouts = materialize(layouts.where(F.col("count") > 1), "layouts")
    assigned = salted_join(
        members, layouts.drop("count"), ["group"], ["id"], demand=layouts
    )

    own_block = F.array(
        "mask", F.pmod(F.xxhash64("id"), F.col("blocks")[F.col("mask")])
    )
    comparable_blocks = F.map_filter(
        "blocks", lambda mask, _: mask.bitwiseAND(F.col("mask")) == 0
    )
    assigned = (
        assigned.withColumns({"own": own_block, "blocks": comparable_blocks})
        .where(F.size("blocks") > 0)
        .drop("mask", "load")
    )
    with_points = (
        assigned.hint("shuffle_hash")
        .join(points, "id")
        .select("*", F.explode("blocks").alias("mask", "n"))
    )
    replicated = with_points.withColumn(
        "n", F.explode(F.sequence(F.lit(0), F.col("n") - 1))
    )
    own_block = F.col("own")
    other_block = F.array("mask", "n")
    tile_cols = {
        "tile": F.xxhash64(
            F.least(own_block, other_block), F.greatest(own_block, other_block)
        ),
        "is_right": own_block > other_block,
    }
    tiled = replicated.withColumns(tile_cols).drop("own", "blocks", "mask", "n")
    partitioned = tiled.repartition(
        get_task_count(members.sparkSession), "group", "tile"
    )
    sorted_tiles = partitioned.sortWithinPartitions("group", "tile", "is_right")
    return sorted_tiles.mapInArrow(
        compare_tiles, "id bigint, n_links bigint, other bigint"
    )


def link_cliques(members: DataFrame, *keys: str) -> DataFrame:
    """Return links in the format of ``link_within_groups`` for groups known to be fully connected."""
    cliques = members.groupBy(*keys).agg(
        F.min("id").alias("other"), F.sum("copies").alias("total")
    )
    joined = salted_join(members, cliques, keys, ["id"])
    return joined.select(
        "id", (F.col("total") - F.col("copies")).alias("n_links"), "other"
    )


def with_components(df: DataFrame, links: DataFrame) -> DataFrame:
    """Add ``n_links`` and ``component_id`` to ``with_representatives`` output, given links between representatives."""
    links = materialize(links, "links")
    degrees = links.groupBy("id").agg(F.sum("n_links").alias("n_links"))
    components = degrees.join(connected_components(links), "id").withColumnRenamed(
        "id", "representative"
    )
    joined = salted_join(
        df, materialize(components, "components"), ["representative"], ["id"], "left"
    )
    output_cols = {
        "n_links": F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1,
        "component_id": F.coalesce("component", "representative"),
    }
    return joined.withColumns(output_cols).drop("component")


def _compute_tile_links(
    batch: pa.RecordBatch, tiles: list[slice], comparator: Callable
) -> pa.RecordBatch:
    ids = batch["id"].to_numpy()
    copies = batch["copies"].to_numpy()
    is_right = batch["is_right"].to_numpy(zero_copy_only=False)
    n_links = np.zeros(len(ids), np.int64)
    root_ids = ids.copy()
    for tile in tiles:
        right_start = tile.stop - np.count_nonzero(is_right[tile])
        left = slice(tile.start, right_start)
        right = slice(right_start, tile.stop) if right_start < tile.stop else tile
        adjacency = (
            np.triu(comparator(left, right), 1)
            if left == right
            else comparator(left, right)
        )
        rows, columns = np.nonzero(adjacency)
        if len(rows):
            n_links[left] += adjacency @ copies[right]
            n_links[right] += copies[left] @ adjacency
            root_ids[tile] = ids[tile][
                find_component_roots(
                    tile.stop - tile.start, rows, columns + right.start - tile.start
                )
            ]
    return pa.record_batch({"id": ids, "n_links": n_links, "other": root_ids}).filter(
        n_links > 0
    )


register_pickle_by_value(__name__)

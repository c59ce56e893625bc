"""Shared helpers for starting streaming queries and deduplicating streams."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from seriescast.sources.tables import Table


def start(
    stream_df: DataFrame,
    output: str,
    process_batch: Callable[[DataFrame, int], object],
    every: str | None,
    mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` on each micro-batch.

    ``every`` is the trigger interval. Without it, the query processes all available data and then stops.
    """
    writer = stream_df.writeStream.outputMode(mode).option(
        "checkpointLocation", f"{output}/checkpoint"
    )
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    return writer.foreachBatch(process_batch).start()


def upsert_aggregate_stream(
    agg_df: DataFrame, table: Table, output: str, every: str | None
) -> StreamingQuery:
    """Upsert the groups of a streaming aggregation that changed in each micro-batch."""
    return start(
        agg_df, output, lambda updates_df, _: table.upsert(updates_df), every, "update"
    )


def create_trigger_stream(spark: SparkSession) -> DataFrame:
    """Create a stream that emits one row per trigger, for jobs that poll for their input."""
    return (
        spark.readStream.format("rate-micro-batch")
        .option("rowsPerBatch", 1)
        .option("numPartitions", 1)
        .load()
    )


def deduplicate_stream(
    stream_df: DataFrame, id_col: str, event_time_col: str, max_delay: str | None
) -> DataFrame:
    """Deduplicate a stream on the non-null column ``id_col``, keeping the first row for each ID.

    Without ``max_delay``, IDs stay in state indefinitely. Setting it, for example to ``"3 days"``, adds a watermark on
    ``event_time_col``: IDs behind the watermark are evicted from state and late rows are dropped.

    Streaming ``dropDuplicates`` sends all duplicates of a row to one task, so each Arrow batch is deduplicated before
    the shuffle to limit skew.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(
                np.unique(
                    batch[id_col].to_numpy(zero_copy_only=False), return_index=True
                )[1]
            )

    pre_deduped_df = stream_df.mapInArrow(deduplicate_batches, stream_df.schema)
    if max_delay is None:
        return pre_deduped_df.dropDuplicates([id_col])
    return pre_deduped_df.withWatermark(event_time_col, max_delay).dropDuplicates(
        [id_col, event_time_col]
    )

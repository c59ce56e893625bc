"""Streaming jobs that serve forecast requests from a static model store."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from seriescast.functions.scaling import Bounds
from seriescast.jobs.serving import (
    publish_messages,
    select_rejections,
    select_responses,
)
from seriescast.operators import requests
from seriescast.operators.requests import SCHEDULED_BOUNDS, SERVICE_BOUNDS
from seriescast.sources.scratch import cached, new_scratch_path
from seriescast.sources.tables import TableLayout, Table
from seriescast.streaming.runner import deduplicate_stream, start, create_trigger_stream

TRIGGER_INTERVAL = "2 minutes"

#: A stream of ``request_files``, or a function that returns those currently in a directory. Polling is supported
#: because Spark's file stream source reads each path only once, even if the file is overwritten.
FileVersions = DataFrame | Callable[[], DataFrame]


def forecast_from_files(
    files: FileVersions,
    models: DataFrame,
    output: str,
    every: str | None = TRIGGER_INTERVAL,
    bounds: Bounds | None = SCHEDULED_BOUNDS,
) -> StreamingQuery:
    """Append the response for each new request file version to ``results``."""
    return _process_file_versions(
        files, models, output, every, bounds, lambda responses_df: None
    )


def follow_files(
    files: FileVersions,
    models: DataFrame,
    output: str,
    every: str | None = TRIGGER_INTERVAL,
    bounds: Bounds | None = SCHEDULED_BOUNDS,
) -> StreamingQuery:
    """Maintain each request file's latest message in the ``messages`` text output as files are overwritten.

    Failed versions are written to ``failed`` and leave the previous message unchanged. The ``files`` table holds the
    latest version and the latest successful version of each path, and ``results`` holds the responses for all versions.
    """
    files_table = Table(
        models.sparkSession, f"{output}/files", TableLayout(keys=["file_path"])
    )
    failed_table = Table(
        models.sparkSession, f"{output}/failed", TableLayout(keys=["version_id"])
    )

    def publish(responses_df: DataFrame) -> None:
        existing_df = (
            files_table.read(responses_df.select("file_path").distinct())
            if files_table.exists()
            else None
        )
        files_table.upsert(requests.merge_latest_responses(existing_df, responses_df))
        failed_table.upsert(select_rejections(responses_df))
        publish_messages(
            files_table.read().select("file_path", "answered.message"), output
        )

    return _process_file_versions(files, models, output, every, bounds, publish)


def serve_requests(
    pending: DataFrame,
    models: DataFrame,
    output: str,
    every: str | None = None,
    bounds: Bounds | None = SERVICE_BOUNDS,
    max_delay: str | None = None,
) -> StreamingQuery:
    """Process each request exactly once, appending to the ``answers``, ``responses`` (JSON) and ``rejected`` tables."""
    spark = pending.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Evaluate the batch even if a replay skips every write, because its state is only committed on evaluation.
        with cached(batch_df) as requests_df, cached(
            requests.forecast_requests(requests_df, models, bounds)
        ) as responses_df:
            Table(spark, f"{output}/answers").append(responses_df, batch_id)
            Table(spark, f"{output}/responses", TableLayout(format="json")).append(
                select_responses(responses_df), batch_id
            )
            Table(spark, f"{output}/rejected").append(
                select_rejections(responses_df), batch_id
            )

    return start(
        deduplicate_stream(pending, "request_id", "received_at", max_delay),
        output,
        process_batch,
        every,
    )


def _process_file_versions(
    files: FileVersions,
    models: DataFrame,
    output: str,
    every: str | None,
    bounds: Bounds | None,
    publish: Callable[[DataFrame], None],
) -> StreamingQuery:
    """Forecast from new file versions and pass the responses to ``publish``.

    A version only counts as processed once it is in ``results``, so it may be published again after a restart.
    """
    spark = models.sparkSession
    results_table = Table(spark, f"{output}/results")

    def process_batch(versions_df: DataFrame, batch_id: int | None) -> None:
        with cached(
            requests.forecast_request_files(versions_df, models, bounds)
        ) as responses_df:
            publish(responses_df)
            results_table.append(responses_df, batch_id)

    def poll_files(trigger_df: DataFrame, batch_id: int) -> None:
        with cached(results_table.without_stored(files(), "version_id")) as versions_df:
            if not (versions_df.isEmpty() and results_table.exists()):
                process_batch(versions_df, None)

    if isinstance(files, DataFrame):
        return start(files, output, process_batch, every)
    return start(
        create_trigger_stream(spark),
        new_scratch_path(spark, "ticks"),
        poll_files,
        every,
    )

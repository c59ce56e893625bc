"""Scratch space for intermediate tables, in the shared folder that ``spark.checkpoint.dir`` names."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from seriescast.session import overridden
from seriescast.sources.folders import Folder

#: Parquet options for rows that contain model weights. Small row groups limit the size of read batches.
WIDE_ROW_OPTIONS = {
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.enable.dictionary": "false",
}

_SCRATCH_FOLDER_NAME = f"seriescast-{uuid.uuid4().hex}"


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique temporary path that is accessible to all executors until the application exits."""
    root = f"{_get_scratch_root(spark).rstrip('/')}/{_SCRATCH_FOLDER_NAME}"
    Folder(spark, root).create_temporary()
    return f"{root}/{label}-{uuid.uuid4().hex[:12]}"


def materialize(rows: DataFrame, label: str, wide: bool = False) -> DataFrame:
    """Write ``rows`` to a scratch table and read them back. The result has no prior lineage and survives executor loss."""
    path = new_scratch_path(rows.sparkSession, label)
    # Shuffle files are not needed after the write, but would otherwise remain until garbage collection.
    with overridden(
        rows.sparkSession,
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled",
        "true",
    ):
        rows.write.options(**(WIDE_ROW_OPTIONS if wide else {})).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache ``rows`` and unpersist them on exit. Partitions lost with an executor are recomputed."""
    rows.persist()
    try:
        rows.count()
        yield rows
    finally:
        rows.unpersist()


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="seriescast-"))
    return sc.getCheckpointDir()

"""Output tables, stored as plain Spark output at fixed paths so ``spark.read`` or any other tool can read them.

Spark's overwrite mode deletes existing data before writing, so an interrupted job leaves nothing to read. This module
instead writes to a sibling ``_staging`` directory and commits by renaming. Replaced data is deleted if this application
wrote it; otherwise it is archived under ``_replaced``, which readers can ignore. Each table supports a single writer.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession, Window
from pyspark.sql import functions as F

from seriescast.session import TABLE_BUCKETS
from seriescast.sources.folders import Folder
from seriescast.sources.scratch import cached

#: Partition columns for append-only tables and keyed tables, respectively.
BATCH, BUCKET = "batch_id", "key_bucket"

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Directories committed by this application, mapped to their ``Folder.extent()`` at commit time.
_placed: dict[str, tuple[int, int]] = {}


@dataclass(frozen=True)
class TableLayout:
    """Storage configuration for a table.

    If ``keys`` is set, the table holds one row per key: the row with the highest ``newest_by`` values, with ties going
    to the last write. It is then partitioned by a hash of the keys, or of ``bucket_by``, a SQL expression over them.
    """

    keys: Sequence[str] = ()
    newest_by: Sequence[str] = ()
    bucket_by: str | None = None
    partition_by: Sequence[str] = ()
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)


class Table:
    """Write handle for a table. Creating one completes any commit that a previous writer left unfinished."""

    def __init__(
        self, spark: SparkSession, path: str, layout: TableLayout = TableLayout()
    ):
        self.spark = spark
        self.path = path
        self.layout = layout
        self._folder = Folder(spark, path)
        self._schema = None
        self._staging = self._folder.beside("_staging")
        self._swap_in(own=False)

    def exists(self) -> bool:
        return bool(self._folder.names("[^_.]*", most=1))

    def read(self, filter_df: DataFrame | None = None) -> DataFrame:
        """Read the table. The result is valid until the underlying files are replaced.

        If ``filter_df`` is given, only matching rows are returned and other buckets are pruned. It must contain the
        bucketing columns.
        """
        if filter_df is None:
            return self._scan()
        return self._scan(self._buckets_of(filter_df)).join(
            filter_df, filter_df.columns, "left_semi"
        )

    def replace(self, df: DataFrame) -> Table:
        """Overwrite the table with ``df``."""
        self._stage(df).move_to(self._staging / "whole")
        return self._swap_in(own=True)

    def append(self, df: DataFrame, batch_id: int | None = None) -> Table:
        """Append ``df`` atomically. An existing ``batch_id`` is skipped, so streaming replays are idempotent."""
        batch_dir = (
            self._folder / f"{BATCH}={time.time_ns() if batch_id is None else batch_id}"
        )
        if not batch_dir.exists():
            self._stage(df).move_to(batch_dir)
        return self

    def append_by_task(self, df: DataFrame) -> Table:
        """Append ``df`` with per-task commits, so finished tasks survive an interruption. Do not mix with ``append``."""
        self._schema = df.schema
        self._writer(df).option(
            "mapreduce.fileoutputcommitter.algorithm.version", 2
        ).mode("append").save(self.path)
        return self

    def upsert(self, df: DataFrame) -> Table:
        """Upsert ``df`` idempotently, rewriting only the affected buckets. Keys must be unique within ``df``."""
        if not self.layout.keys:
            raise ValueError(f"The table at {self.path} has no keys to upsert by.")
        if not self.exists():
            return self.replace(df)
        dedup_window = Window.partitionBy(*self.layout.keys).orderBy(
            *map(F.desc, [*self.layout.newest_by, "_is_new"])
        )
        with cached(df.withColumn("_is_new", F.lit(True))) as updates_df:
            if buckets := self._buckets_of(updates_df):
                combined_df = self._scan(buckets).unionByName(
                    updates_df, allowMissingColumns=True
                )
                merged_df = combined_df.withColumn(
                    "_rank", F.row_number().over(dedup_window)
                ).where(F.col("_rank") == 1)
                self._stage(merged_df.select(*df.columns)).move_to(
                    self._staging / "buckets"
                )
        return self._swap_in(own=True)

    def without_stored(self, df: DataFrame, key: str) -> DataFrame:
        """Return the rows of ``df`` whose ``key`` is not yet in the table."""
        return (
            df.join(self.read().select(key).distinct(), key, "left_anti")
            if self.exists()
            else df
        )

    def _scan(self, buckets: list[str] | None = None) -> DataFrame:
        df = self.spark.read.load(
            self.path, self.layout.format, self._schema, **self.layout.options
        )
        if buckets is not None:
            df = df.where(F.col(BUCKET).isin(buckets))
        return (
            df.select(*self._schema.names) if self._schema else df.drop(BATCH, BUCKET)
        )

    def _bucket(self) -> Column:
        """Return each row's bucket name, such as ``3of16``. The name records the table's original bucket count."""
        existing = self._folder.names(f"{BUCKET}=*", most=1)
        n_buckets = (
            int(existing[0].rpartition("of")[2])
            if existing
            else TABLE_BUCKETS.get(self.spark)
        )
        key_hash = (
            F.xxhash64(F.expr(self.layout.bucket_by))
            if self.layout.bucket_by
            else F.xxhash64(*self.layout.keys)
        )
        return F.concat_ws("of", F.pmod(key_hash, F.lit(n_buckets)), F.lit(n_buckets))

    def _buckets_of(self, df: DataFrame) -> list[str]:
        return [row[0] for row in df.select(self._bucket()).distinct().collect()]

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return df.write.format(self.layout.format).options(**self.layout.options)

    def _stage(self, df: DataFrame) -> Folder:
        temp_dir, self._schema = self._staging / uuid.uuid4().hex, df.schema
        partitions = dict.fromkeys(self.layout.partition_by, _NULL_PARTITION)
        if self.layout.keys:
            df = df.withColumn(BUCKET, self._bucket()).hint("rebalance", BUCKET)
            partitions = {BUCKET: f"0of{TABLE_BUCKETS.get(self.spark)}"}
        self._writer(df).partitionBy(*partitions).save(temp_dir.path)
        if partitions and not temp_dir.names("*=*", most=1):
            # Write an empty file so readers can still infer the schema.
            empty_partition = temp_dir / "/".join(map("=".join, partitions.items()))
            self._writer(df.drop(*partitions).limit(0)).save(empty_partition.path)
        return temp_dir

    def _swap_in(self, own: bool) -> Table:
        """Commit fully staged data, either the whole table or individual buckets, by renaming it into place."""
        table_dir = self._staging / "whole"
        buckets_dir = self._staging / "buckets"
        moves = [(table_dir, self._folder)] if table_dir.exists() else []
        for staged, target in moves + [
            (buckets_dir / name, self._folder / name)
            for name in buckets_dir.names("*=*")
        ]:
            self._retire(
                target,
                own=target.exists()
                and _placed.pop(target.path, None) == target.extent(),
            )
            staged.move_to(target)
            if own:
                self._note_as_placed(target)
        self._retire(buckets_dir, own)
        return self

    def _note_as_placed(self, folder: Folder) -> None:
        for committed_dir in (
            folder,
            *(folder / name for name in folder.names(f"{BUCKET}=*")),
        ):
            _placed[committed_dir.path] = committed_dir.extent()

    def _retire(self, folder: Folder, own: bool) -> None:
        if own:
            folder.remove()
        elif folder.exists():
            folder.move_to(self._folder.beside("_replaced") / uuid.uuid4().hex)


def save(
    df: DataFrame, output: str, name: str, layout: TableLayout = TableLayout()
) -> DataFrame:
    """Overwrite the table ``name`` in the output directory with ``df`` and read it back."""
    return Table(df.sparkSession, f"{output}/{name}", layout).replace(df).read()

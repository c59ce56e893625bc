"""SparkSession setup and the tuning settings that the library reads from the session config."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark import SparkConf
from pyspark.sql import SparkSession

_RECOMMENDED_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Recording a Python call site for every column operation dominates the time to build wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Epochs and micro-batches rerun the same plans; these settings cut repeated codegen and explain overhead.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    # Streams accept arbitrarily late data, so keep their state on disk in RocksDB rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class IntSetting:
    """An integer session setting with a default value."""

    key: str
    default: int

    def get(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


#: Row count above which a series is split into blocks that are processed by separate tasks.
LONG_SERIES_ROWS = IntSetting("spark.seriescast.longSeriesRows", 50_000)
#: Row count above which a join or model key is salted across several tasks.
SALT_ROWS = IntSetting("spark.seriescast.saltRows", 2_000)
#: Approximate maximum number of a run's samples per task. Affects the execution plan, never the model.
TASK_SAMPLES = IntSetting("spark.seriescast.taskSamples", 32_768)
#: Number of partitions in a new keyed table. An upsert rewrites only the affected partitions.
TABLE_BUCKETS = IntSetting("spark.seriescast.tableBuckets", 8)


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. The recommended settings override the launcher's, and ``conf`` overrides both."""
    spark_conf = (
        SparkConf()
        .setAppName("seriescast")
        .setAll(list({**_RECOMMENDED_CONF, **(conf or {})}.items()))
    )
    if master:
        spark_conf.setMaster(master)
    return SparkSession.builder.config(conf=spark_conf).getOrCreate()


def get_task_count(spark: SparkSession) -> int:
    """Return the task count for a compute-heavy stage, which AQE would otherwise size by data volume alone."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions", "1")),
        spark.sparkContext.defaultParallelism,
    )


@contextmanager
def overridden(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a session setting. If overlapping contexts set the same value, only the first restores it."""
    previous_value = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(key)
        elif previous_value != value:
            spark.conf.set(key, previous_value)

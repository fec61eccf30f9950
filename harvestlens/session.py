"""Spark session defaults, configurable size limits and concurrency helpers."""

from collections.abc import Callable, Collection, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from math import ceil

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

MAX_BROADCAST_BYTES = "spark.harvestlens.maxBroadcastBytes"
MAX_GROUP_ROWS = "spark.harvestlens.maxGroupRows"
ROWS_PER_TASK = "spark.harvestlens.rowsPerTask"

_SHUFFLE_FILE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Performance tuning only; these settings do not affect job results.
_RECOMMENDED_CONFIG = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session, applying the recommended config to any unset keys."""
    builder = SparkSession.builder.appName("harvestlens")
    # Recording the Python call site of every column expression slows down planning.
    builder = builder.config("spark.python.sql.dataFrameDebugging.enabled", "false")
    if master:
        builder = builder.master(master)
    spark = builder.config(map=dict(conf or {})).getOrCreate()
    for key, value in _RECOMMENDED_CONFIG.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def get_max_broadcast_bytes(spark: SparkSession) -> int:
    """Return the maximum measured size, in bytes, at which a lookup table is broadcast."""
    return int(spark.conf.get(MAX_BROADCAST_BYTES, str(32 * 1024 * 1024)))


def get_max_group_rows(spark: SparkSession) -> int:
    """Return the maximum rows per key for one task; larger groups are split across tasks."""
    return int(spark.conf.get(MAX_GROUP_ROWS, "200000"))


def estimate_num_partitions(df: DataFrame) -> int:
    """Count the rows and estimate the partitions needed to sort or group them in memory."""
    return ceil(df.count() / int(df.sparkSession.conf.get(ROWS_PER_TASK, "1500000")))


def get_default_num_partitions(spark: SparkSession) -> int:
    """Return the minimum number of partitions Spark uses by default for a non-trivial shuffle."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return min(shuffle_partitions, spark.sparkContext.defaultParallelism)


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup after each query instead of at garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_FILE_CLEANUP, None)
    spark.conf.set(_SHUFFLE_FILE_CLEANUP, "true")
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(_SHUFFLE_FILE_CLEANUP)
        else:
            spark.conf.set(_SHUFFLE_FILE_CLEANUP, previous_value)


def write_concurrently(
    spark: SparkSession, write_fn: Callable[[str], DataFrame], names: Collection[str]
) -> dict[str, DataFrame]:
    """Call ``write_fn`` concurrently for each name, so independent writes share the cluster."""
    with ThreadPoolExecutor(len(names)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(write_fn), name)
            for name in names
        ]
    return {name: future.result() for name, future in zip(names, futures)}

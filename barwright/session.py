"""SparkSession defaults and accessors for the library's own session settings."""

import math
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

GROUP_ROWS_KEY = "spark.barwright.groupRows"
TASK_ROWS_KEY = "spark.barwright.taskRows"
BROADCAST_ROWS_KEY = "spark.barwright.broadcastRows"
BROADCAST_BYTES_KEY = "spark.barwright.broadcastBytes"
TABLE_BUCKETS_KEY = "spark.barwright.tableBuckets"

# Performance tuning only; none of these settings affect results.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Window functions and partitioned writes cost far more per byte than the 1 MB default assumes.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    # The default INT96 encoding has no statistics, so timestamp filters cannot skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # A single micro-batch compiles more classes than fit in the default 100-entry cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a Python call site for every column expression dominates planning time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "barwright",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by ``settings``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


@contextmanager
def changed_settings(
    spark: SparkSession, changes: Mapping[str, object]
) -> Iterator[None]:
    """Temporarily override session settings, restoring the original values on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in changes}
    for key, value in changes.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def small_file_settings(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily tune the session for listing or reading thousands of small files.

    By default, Spark launches one listing task per path and assumes a 4 MB open cost per file.
    """
    listing_parallelism = 2 * spark.sparkContext.defaultParallelism
    overrides = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": listing_parallelism,
        "spark.sql.files.openCostInBytes": 128 * 2**10,
    }
    return changed_settings(spark, overrides)


def get_max_group_rows(spark: SparkSession) -> int:
    """Return the maximum rows per key for a single task; larger groups are split."""
    return int(spark.conf.get(GROUP_ROWS_KEY, "20000"))


def estimate_task_count(spark: SparkSession, row_count: int) -> int:
    """Estimate the number of tasks needed to expand a small input into ``row_count`` rows.

    Spark sizes partitions by shuffle bytes, which do not reflect the expanded output.
    """
    required_tasks = math.ceil(
        row_count / int(spark.conf.get(TASK_ROWS_KEY, "2000000"))
    )
    return max(required_tasks, int(spark.conf.get("spark.sql.shuffle.partitions")))


def get_max_broadcast_rows(spark: SparkSession) -> int:
    """Return the maximum row count for broadcasting a narrow lookup table."""
    return int(spark.conf.get(BROADCAST_ROWS_KEY, "1000000"))


def get_max_broadcast_bytes(spark: SparkSession) -> int:
    """Return the maximum size in bytes for broadcasting a lookup table."""
    return int(spark.conf.get(BROADCAST_BYTES_KEY, str(64 * 2**20)))


def get_bucket_count(spark: SparkSession) -> int:
    """Return the bucket count for new tables that are hash-partitioned by account or ticker."""
    return int(spark.conf.get(TABLE_BUCKETS_KEY, "8"))

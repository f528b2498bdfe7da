"""Helpers to read file streams, start streaming jobs and replay stored rows through them."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import percentile_approx
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

Job = Callable[[DataFrame], DataStreamWriter]


def watch(
    spark: SparkSession, path: str, schema: StructType, max_files: int | None = None
) -> DataFrame:
    """Stream the Parquet files under ``path`` recursively, at most ``max_files`` per batch."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def start(
    writer: DataStreamWriter, checkpoint_path: str, interval: str | None = None
) -> StreamingQuery:
    """Resume from ``checkpoint_path``, triggering every ``interval`` or else until caught up."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        writer.option("checkpointLocation", checkpoint_path).trigger(**trigger).start()
    )


def write_and_process_batch(rows: DataFrame, job: Job, work_dir: str) -> None:
    """Append ``rows`` under ``work_dir`` and run ``job`` from its checkpoint until caught up."""
    rows.write.mode("append").parquet(f"{work_dir}/landing")
    stream = watch(rows.sparkSession, f"{work_dir}/landing", rows.schema)
    start(job(stream), f"{work_dir}/progress").awaitTermination()


def replay(
    rows: DataFrame, order_by: Column, job: Job, work_dir: str, num_batches: int = 3
) -> None:
    """Replay all ``rows`` through ``job`` in batches of similar size, restarting it for each.

    Batches follow ``order_by``, a timestamp or numeric column, with nulls last. Rows with equal
    values go in the same batch.
    """
    percentages = [i / num_batches for i in range(1, num_batches + 1)]
    upper_bounds = (
        rows.agg(percentile_approx(order_by, percentages, 100)).first()[0] or []
    )
    for bound in sorted(set(upper_bounds[:-1])):
        write_and_process_batch(rows.where(order_by <= bound), job, work_dir)
        rows = rows.where(order_by.isNull() | (order_by > bound))
    write_and_process_batch(rows, job, work_dir)

"""Bar table maintenance: compaction and retention."""

import logging
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from barwright.functions.tickers import Tickers, matches_tickers
from barwright.functions.times import timestamp_literal, parse_iso_time
from barwright.sources.bars import gold_table, raw_table, silver_table
from barwright.sources.frames import require
from barwright.sources.tables import FILE_BYTES, Table
from barwright.workspace import materialize

log = logging.getLogger(__name__)

LAYERS = {"bronze": raw_table, "silver": silver_table, "gold": gold_table}
RETENTION_DAYS = 90


@dataclass(frozen=True)
class CompactionResult:
    """Data file counts before and after compaction."""

    files_before: int
    files_after: int


def finish_write(spark: SparkSession, table_path: str, *, layer: str) -> Table:
    """Complete an interrupted write so that the table is readable again."""
    if layer not in LAYERS:
        raise ValueError(f"layer must be one of {', '.join(LAYERS)}")
    table = LAYERS[layer](spark, table_path)
    table.resume()
    require(spark, table_path, f"{layer} table")
    return table


def compact_bars(
    spark: SparkSession,
    table_path: str,
    *,
    layer: str,
    tickers: Tickers = None,
    file_bytes: int = FILE_BYTES,
) -> CompactionResult:
    """Compact the partitions containing the given tickers, sorting by ticker and timestamp."""
    table = finish_write(spark, table_path, layer=layer)
    files_before = table.file_count()
    table.compact(matches_tickers(tickers), file_bytes)
    result = CompactionResult(files_before, table.file_count())
    log.info("compacted %s: %s", table_path, result)
    return result


def _delete_expired_rows(
    table: Table, written_at: Column, cutoff: datetime | None
) -> DataFrame:
    table.resume()
    is_expired = written_at < timestamp_literal(cutoff) if cutoff else lit(False)
    expired_counts = materialize(
        table.read().where(is_expired).groupBy("ticker").count()
    )
    table.remove(is_expired)
    retained_rows = table.read().select(
        "ticker", lit(1).alias("kept"), written_at.alias("written_at")
    )
    return (
        retained_rows.unionByName(expired_counts, allowMissingColumns=True)
        .groupBy("ticker")
        .agg(
            count("kept").alias("kept_rows"),
            coalesce(F.sum("count"), lit(0)).alias("expired_rows"),
            F.min("written_at").alias("oldest_kept"),
        )
    )


def expire_bars(
    spark: SparkSession,
    raw_path: str,
    silver_path: str,
    *,
    run_time: datetime,
    days: int = RETENTION_DAYS,
) -> DataFrame:
    """Delete bronze and silver rows written more than ``days`` ago; 0 disables expiration.

    Age is based on write time, not bar timestamp, and rows of unknown age are retained. Returns
    retained and expired row counts per layer and ticker.
    """
    if days < 0:
        raise ValueError("days must not be negative")
    cutoff = run_time - timedelta(days=days) if days else None
    bronze_stats = _delete_expired_rows(
        raw_table(spark, raw_path), parse_iso_time(col("processed_at")), cutoff
    )
    silver_stats = _delete_expired_rows(
        silver_table(spark, silver_path), col("silver_loaded_at"), cutoff
    )
    return bronze_stats.selectExpr("'bronze' AS layer", "*").unionByName(
        silver_stats.selectExpr("'silver' AS layer", "*")
    )

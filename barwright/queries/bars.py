"""Queries that load, merge and maintain the bronze and silver bar tables."""

import logging
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from barwright.errors import QualityGateError
from barwright.functions.tickers import Tickers
from barwright.operators import bars
from barwright.plans import maintenance, reports, silver
from barwright.plans.gold import LOOKBACK_DAYS
from barwright.queries.dataset import NOW, load, get_table_path
from barwright.schemas import BAR_KEY, OHLCV, SILVER_BARS, STORED_BARS
from barwright.sources.bars import (
    write_raw_bars,
    read_bars,
    read_raw_bars,
    silver_table,
)
from barwright.workspace import new_scratch_path, materialize

log = logging.getLogger(__name__)


def deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the dataset's raw bars and parse their delivery timestamps."""
    return bars.parse_deliveries(load(spark, data_dir, "bronze_bars"))


def create_silver_table(
    spark: SparkSession, data_dir: str, layout: str | None = None
) -> str:
    """Copy the dataset's stored bars into a new, writable silver table and return its path."""
    path = f"{new_scratch_path(spark, 'bars')}/silver"
    silver.import_bars(
        spark, get_table_path(data_dir, "stored_bars"), path, layout=layout
    )
    return path


def create_refreshed_silver_table(spark: SparkSession, data_dir: str) -> str:
    """Run the hourly load on a table from ``create_silver_table`` and return its path.

    The table is unchanged if the batch fails the quality gate.
    """
    path = create_silver_table(spark, data_dir)
    try:
        silver.refresh_silver(
            spark, get_table_path(data_dir, "bronze_bars"), path, run_time=NOW
        )
    except QualityGateError as exc:
        log.error("nothing was merged: %s", exc)
    return path


def _create_bronze_table(
    spark: SparkSession, data_dir: str, groups: int | None = None
) -> str:
    path = f"{new_scratch_path(spark, 'bars')}/bronze"
    write_raw_bars(load(spark, data_dir, "bronze_bars"), path, groups)
    return path


def scan_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all raw bars partitioned by date and ticker, then read back the last 48 hours."""
    return read_raw_bars(
        spark, _create_bronze_table(spark, data_dir), since=NOW - bars.LOAD_LOOKBACK
    )


def bar_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert all raw bars to the silver schema without deduplicating them."""
    return bars.to_silver(deliveries(spark, data_dir), NOW)


def dedup_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate raw bars, keeping the most recently delivered version of each."""
    return bars.get_latest_versions(deliveries(spark, data_dir))


def bar_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each bar's revision history for point-in-time analysis."""
    return bars.build_revision_history(deliveries(spark, data_dir))


def resample_daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate silver bars into daily bars."""
    return bars.aggregate_daily_bars(load(spark, data_dir, "stored_bars"))


def silver_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the silver table after the hourly load, unchanged if the quality gate fails."""
    return silver_table(spark, create_refreshed_silver_table(spark, data_dir)).read()


def silver_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the silver table from the full bronze history, quarantining invalid bars."""
    scratch_dir = new_scratch_path(spark, "backfill")
    bronze_path = get_table_path(data_dir, "bronze_bars")
    silver.backfill_silver(
        spark,
        bronze_path,
        f"{scratch_dir}/silver",
        f"{scratch_dir}/quarantine",
        run_time=NOW,
    )
    return silver_table(spark, f"{scratch_dir}/silver").read()


def upsert_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all bronze history into silver without the quality gate; label rows by change type."""
    table = silver_table(spark, create_silver_table(spark, data_dir))
    source_df = materialize(dedup_latest(spark, data_dir).dropna(subset=list(BAR_KEY)))
    table.upsert(bars.to_silver(source_df, NOW))
    changes_df = bars.classify_merge_changes(
        load(spark, data_dir, "stored_bars"), source_df
    )
    return (
        table.read()
        .join(changes_df, list(BAR_KEY), "left")
        .fillna({"change": "kept"})
        .select(*BAR_KEY, *OHLCV, "processed_at", "change")
    )


def compact_table(spark: SparkSession, data_dir: str, writers: int = 4) -> DataFrame:
    """Write the silver bars as many small files, split by load and ticker, then compact them."""
    table = silver_table(spark, f"{new_scratch_path(spark, 'compaction')}/silver")
    silver_df = bars.to_silver(load(spark, data_dir, "stored_bars"))
    repartitioned_df = silver_df.repartition(writers, "silver_loaded_at", "ticker")
    sorted_df = repartitioned_df.sortWithinPartitions(*table.folders, *BAR_KEY)
    sorted_df.write.partitionBy(*table.folders).parquet(table.path)
    maintenance.compact_bars(spark, table.path, layer="silver")
    return table.read().select(STORED_BARS.names)


def expire_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply 90-day retention to bronze and silver copies and count retained and expired rows."""
    bronze_path = _create_bronze_table(spark, data_dir, groups=4)
    silver_path = create_silver_table(spark, data_dir)
    return maintenance.expire_bars(spark, bronze_path, silver_path, run_time=NOW)


def scan_table(
    spark: SparkSession, data_dir: str, tickers: Tickers = None
) -> DataFrame:
    """Read the last 90 days of a silver table, pruning older partitions."""
    since = NOW - timedelta(days=LOOKBACK_DAYS)
    return read_bars(
        spark, create_silver_table(spark, data_dir), tickers, since, SILVER_BARS
    )


def ticker_history(
    spark: SparkSession,
    data_dir: str,
    tickers: Tickers = " qorvux,QKELEDU, ,qboseka.b,NOSUCH,QORVUX",
) -> DataFrame:
    """Return the given tickers' last 90 days of bars, numbered in ticker and timestamp order."""
    path = get_table_path(data_dir, "stored_bars")
    history = reports.bar_history(spark, path, run_time=NOW, tickers=tickers)
    log.info("%d bars, beginning with %s", history.total_rows, history.preview)
    return history.rows

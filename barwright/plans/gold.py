"""Jobs that fill the feature (gold) table and publish the signal snapshot."""

import logging
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit

from barwright.functions.tickers import Tickers
from barwright.functions.times import (
    date_partition_columns,
    timestamp_literal,
    utc_date,
)
from barwright.operators import features
from barwright.schemas import GOLD_FEATURES, SNAPSHOT
from barwright.sources import files
from barwright.sources.bars import gold_table, read_bars
from barwright.sources.frames import require_complete
from barwright.sources.snapshot import publish_snapshot, read_snapshot
from barwright.sources.tables import MERGE, validate_write_mode
from barwright.workspace import materialize_with_metrics

log = logging.getLogger(__name__)

# A refresh reads LOOKBACK_DAYS of history and writes only the last FRESH_HOURS.
LOOKBACK_DAYS = 90
FRESH_HOURS = 48


@dataclass(frozen=True)
class GoldLoadResult:
    """Row counts of a gold load: bars used to compute the features, and rows written."""

    rows_computed: int
    rows_written: int


def read_latest_features(spark: SparkSession, gold_path: str) -> DataFrame:
    """Read the latest feature row for each ticker, regardless of age.

    Only the key columns are scanned in full. Other columns are read just for the dates needed.
    """
    require_complete(spark, gold_path, "feature table")
    latest_times = (
        read_bars(spark, gold_path)
        .groupBy("ticker")
        .agg(F.max("timestamp").alias("time"))
    )
    days = [
        day for (day,) in latest_times.select(utc_date("time")).distinct().collect()
    ]
    candidates = read_bars(
        spark, gold_path, schema=GOLD_FEATURES, on_days=lambda day: day.isin(days)
    )
    return features.get_latest_features(candidates)


def republish_snapshot(spark: SparkSession, gold_path: str, snapshot_path: str) -> None:
    """Publish each ticker's latest signal from the gold table, ignoring any previous snapshot."""
    publish_snapshot(read_latest_features(spark, gold_path), snapshot_path)
    log.info("published %s", snapshot_path)


def store_fresh_features(
    recent_bars: DataFrame,
    gold_path: str,
    snapshot_path: str,
    since: datetime,
    run_time: datetime,
    mode: str = MERGE,
) -> GoldLoadResult:
    """Write the features from ``since`` onward and publish the snapshot.

    ``recent_bars`` is the output of ``features.get_recent_bars_with_lookback``. The previous
    snapshot is reused for older rows only if this job published it and neither it nor the table
    has changed since. Otherwise, e.g. after an interruption or backfill, the whole table is read.
    """
    validate_write_mode(mode)
    spark = recent_bars.sparkSession
    is_fresh = col("timestamp") >= timestamp_literal(since)
    recent_bars, counts = materialize_with_metrics(
        recent_bars,
        rows_computed=coalesce(F.sum("bar_count"), lit(0)),
        rows_written=count_if(is_fresh),
    )
    table = gold_table(spark, gold_path)
    table.resume()
    is_incremental = mode == MERGE and table.exists()
    was_in_sync = table.is_marked(files.version(spark, snapshot_path))
    fresh_features = features.compute_recent_features(recent_bars, since, run_time)
    if is_incremental:
        table.upsert(
            fresh_features,
            outline=recent_bars.where(is_fresh).withColumns(
                date_partition_columns("timestamp")
            ),
        )
    else:
        table.overwrite(fresh_features)

    if is_incremental and not was_in_sync:
        republish_snapshot(spark, gold_path, snapshot_path)
    else:
        candidates = read_bars(spark, gold_path, since=since, schema=SNAPSHOT)
        if is_incremental:
            candidates = candidates.union(
                read_snapshot(spark, snapshot_path).where(~is_fresh)
            )
        publish_snapshot(
            features.build_snapshot_from_features(candidates), snapshot_path
        )
    table.mark(files.version(spark, snapshot_path))
    result = GoldLoadResult(**counts)
    log.info("refreshed %s: %s", gold_path, result)
    return result


def refresh_gold(
    spark: SparkSession,
    silver_path: str,
    gold_path: str,
    snapshot_path: str,
    *,
    run_time: datetime,
    tickers: Tickers = None,
    lookback_days: int = LOOKBACK_DAYS,
    fresh_hours: int = FRESH_HOURS,
    mode: str = MERGE,
    visible_before: datetime | None = None,
) -> GoldLoadResult:
    """Refresh the recent features and publish the snapshot.

    The lookback period is treated as each ticker's full history. ``visible_before`` is an
    exclusive cutoff on bar timestamps, for reproducing a past run.
    """
    bars = read_bars(
        spark, silver_path, tickers, run_time - timedelta(days=lookback_days)
    )
    if visible_before is not None:
        bars = bars.where(col("timestamp") < timestamp_literal(visible_before))
    since = run_time - timedelta(hours=fresh_hours)
    recent_bars = features.get_recent_bars_with_lookback(bars, since)
    return store_fresh_features(
        recent_bars, gold_path, snapshot_path, since, run_time, mode
    )


def backfill_gold(
    spark: SparkSession,
    silver_path: str,
    gold_path: str,
    *,
    run_time: datetime,
    snapshot_path: str | None = None,
    layout: str | None = None,
) -> None:
    """Rebuild the feature table from the full history, and optionally publish the snapshot.

    ``layout`` is ``day``, ``ticker`` or ``ticker-month``; it defaults to the existing layout.
    """
    all_features = features.compute_all_features(
        read_bars(spark, silver_path), run_time
    )
    gold_table(spark, gold_path, layout).overwrite(all_features)
    log.info("rebuilt %s", gold_path)
    if snapshot_path is not None:
        republish_snapshot(spark, gold_path, snapshot_path)


def publish_signals(spark: SparkSession, silver_path: str, snapshot_path: str) -> None:
    """Publish each ticker's current signal directly from the silver table."""
    publish_snapshot(
        features.build_snapshot_from_bars(read_bars(spark, silver_path)), snapshot_path
    )
    log.info("published %s", snapshot_path)

"""Incrementally update the silver table, the gold feature table and the snapshot as bars arrive."""

import logging
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, trunc
from pyspark.sql.streaming import DataStreamWriter

from barwright.functions.times import as_utc, timestamp_literal, to_micros, utc_date
from barwright.operators import features, quality
from barwright.operators.bars import (
    LOAD_LOOKBACK,
    delivery_delay,
    get_latest_versions,
    parse_deliveries,
    to_silver,
)
from barwright.operators.keyed import skew_aware_join
from barwright.plans.gold import FRESH_HOURS, LOOKBACK_DAYS, store_fresh_features
from barwright.schemas import BAR_SUMS, DATE, TEXT, build_schema
from barwright.sources.bars import read_bars, silver_table
from barwright.sources.tables import Table
from barwright.workspace import materialize

log = logging.getLogger(__name__)


def _upsert_latest_bars(bars: DataFrame, silver_path: str) -> None:
    """Upsert bars, keeping the latest version: a batch may be older than what is stored."""
    silver_table(bars.sparkSession, silver_path).absorb(
        bars,
        choose=lambda versions: to_silver(
            get_latest_versions(versions, ["silver_loaded_at"])
        ),
    )


def silver_stream(
    raw: DataFrame,
    silver_path: str,
    audit_path: str,
    run_time: datetime | None = None,
    lateness: timedelta = LOAD_LOOKBACK,
) -> DataStreamWriter:
    """Merge raw bars into the silver table, dropping those delivered more than ``lateness`` late.

    Invalid bars go to ``<audit_path>/quarantine`` and per-batch counts to ``<audit_path>/batches``.
    Rows are stamped with ``run_time``, which defaults to the batch's processing time.
    """
    is_late = (delivery_delay() > to_micros(lateness)).eqNullSafe(True)
    is_invalid = ~is_late & quality.is_bad()

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        def write_audit(rows: DataFrame, name: str) -> None:
            rows.write.mode("overwrite").parquet(
                f"{audit_path}/{name}/batch={batch_id}"
            )

        deliveries = materialize(parse_deliveries(batch))
        batch_metrics = materialize(
            deliveries.agg(
                count("*").alias("deliveries"),
                count_if(is_late).alias("late_rows"),
                count_if(is_invalid).alias("bad_rows"),
            )
        )
        counts = batch_metrics.first()
        if counts.bad_rows:
            rejected = deliveries.where(is_invalid).withColumn(
                "reasons", quality.failed_checks()
            )
            write_audit(rejected, "quarantine")
        if counts.deliveries > counts.late_rows + counts.bad_rows:
            valid_bars = deliveries.where(~is_late & ~is_invalid)
            _upsert_latest_bars(
                to_silver(valid_bars, run_time or datetime.now(UTC)), silver_path
            )
        write_audit(batch_metrics, "batches")
        log.info("batch %d into %s: %s", batch_id, silver_path, counts)

    return raw.writeStream.foreachBatch(process_batch)


def _update_daily_sums(batch: DataFrame, history_path: str) -> DataFrame:
    """Update and return the VWAP sums per ticker and day, stored in ``<history_path>.sums``."""
    spark = batch.sparkSession
    history = silver_table(spark, history_path)
    schema = build_schema(build_schema(ticker=TEXT, date=DATE), BAR_SUMS, month=DATE)
    daily = Table(
        spark,
        f"{history_path.rstrip('/')}.sums",
        schema,
        ("ticker", "date"),
        ("month",),
    )
    daily.resume()
    affected_bars = history.read_alongside(batch) if daily.exists() else history.read()
    sums = features.aggregate_bar_sums(
        affected_bars, utc_date("timestamp").alias("date")
    )
    daily.upsert(materialize(sums.withColumn("month", trunc("date", "month"))))
    return daily.read()


def _read_recent_bars(
    tickers: DataFrame,
    daily: DataFrame,
    history_path: str,
    start: datetime,
    since: datetime,
) -> DataFrame:
    """Apply ``features.get_recent_bars_with_lookback`` to ``tickers``, pruning date partitions.

    Pre-aggregated daily sums cover the full days between ``start`` and ``since``. Of those days,
    only the last few are scanned: the ones with the bars needed to fill the window frames.
    """
    first_day = as_utc(start).date()
    last_day = as_utc(since).date()
    is_full_day = (col("date") > first_day) & (col("date") < last_day)
    daily = daily.where(is_full_day & (F.last_day("month") > first_day))
    full_days = materialize(daily.join(tickers, "ticker", "left_semi"))
    running_count = F.sum("bar_count").over(
        Window.partitionBy("ticker").orderBy(desc("date"))
    )
    warmup_days = full_days.withColumn("later", running_count - col("bar_count")).where(
        col("later") < features.FEATURE_LOOKBACK
    )
    days = [
        first_day,
        *(day for (day,) in warmup_days.select("date").distinct().collect()),
    ]
    bars = read_bars(
        tickers.sparkSession,
        history_path,
        since=start,
        on_days=lambda day: day.isin(days) | (day >= last_day),
    )
    bars = skew_aware_join(bars, tickers, ["ticker"], "left_semi")
    older_bars = bars.where(col("timestamp") < timestamp_literal(since))
    partial_days = older_bars.withColumn("date", utc_date("timestamp")).where(
        ~is_full_day
    )
    subtotals = full_days.select("ticker", *BAR_SUMS.names).union(
        features.aggregate_bar_sums(partial_days)
    )
    sums = subtotals.groupBy("ticker").agg(
        *(F.sum(name).alias(name) for name in BAR_SUMS.names)
    )
    return features.get_recent_bars_with_lookback(bars, since, sums)


def gold_stream(
    bars: DataFrame,
    history_path: str,
    gold_path: str,
    snapshot_path: str,
    run_time: datetime | None = None,
    lookback_days: int = LOOKBACK_DAYS,
) -> DataStreamWriter:
    """Recompute and republish the recent features of each ticker that receives a silver bar.

    Incoming bars are stored in the silver table at ``history_path``, so a late bar corrects all
    subsequent features. The stream must be that table's only writer, since it maintains daily sums
    next to it to avoid scanning the full lookback. Lookbacks are relative to ``run_time``, which
    defaults to each batch's processing time.
    """

    def process_batch(batch: DataFrame, _: int) -> None:
        if batch.isEmpty():
            return
        spark = batch.sparkSession
        now = run_time or datetime.now(UTC)
        batch = to_silver(batch)
        start = now - timedelta(days=lookback_days)
        since = now - timedelta(hours=FRESH_HOURS)
        _upsert_latest_bars(batch, history_path)
        daily = _update_daily_sums(batch, history_path)
        recent = _read_recent_bars(
            batch.select("ticker").distinct(), daily, history_path, start, since
        )
        store_fresh_features(recent, gold_path, snapshot_path, since, now)

    return bars.writeStream.foreachBatch(process_batch)

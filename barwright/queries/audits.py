"""Data quality and feed health reports."""

import logging

from pyspark.sql import DataFrame, SparkSession

from barwright.errors import QualityGateError
from barwright.operators import alarms, audits, features, prices, quality
from barwright.operators.bars import LOAD_LOOKBACK
from barwright.plans import reports, silver
from barwright.queries.bars import (
    dedup_latest,
    deliveries,
    create_refreshed_silver_table,
)
from barwright.queries.dataset import NOW, load, get_table_path
from barwright.queries.indicators import create_gold_table
from barwright.sources.bars import read_raw_bars

log = logging.getLogger(__name__)


def duplicate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bronze rows that deduplication removes for each ticker."""
    return audits.count_duplicates(load(spark, data_dir, "bronze_bars"))


def dq_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of each quality check in the deduplicated bronze history."""
    return quality.violation_report(dedup_latest(spark, data_dir))


def dq_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quality gate result and all violations for each ticker's bronze history."""
    return silver.check_history(spark, get_table_path(data_dir, "bronze_bars")).tickers


def late_bar_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report raw bar arrival delays and count bars that arrive too late for the hourly load."""
    return audits.lateness_by_date(deliveries(spark, data_dir))


def approx_daily_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct ticker and bar counts in the raw feed, per day and overall."""
    return audits.approx_coverage(load(spark, data_dir, "bronze_bars"))


def load_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the five latest silver loads, counting only rows not since overwritten."""
    return reports.load_history(spark, get_table_path(data_dir, "stored_bars"))


def audit_stored_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how far a gold table built before the hourly load lags the refreshed silver table."""
    table_paths = create_refreshed_silver_table(spark, data_dir), create_gold_table(
        spark, data_dir
    )
    return reports.audit_tables(spark, *table_paths).tickers


def ticker_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize row count, time range, freshness and averages per ticker in the silver table."""
    return reports.summarize_tickers(
        spark, get_table_path(data_dir, "stored_bars"), run_time=NOW
    )


def bar_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in the hourly series, which row-based window frames silently ignore."""
    return audits.find_gaps(load(spark, data_dir, "stored_bars"))


def approx_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of each ticker's bar returns."""
    return audits.approx_return_quantiles(load(spark, data_dir, "stored_bars"))


def signal_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count published signals the next hourly load changes (zero if it fails the quality gate)."""
    stored_df = load(spark, data_dir, "stored_bars")
    since = NOW - LOAD_LOOKBACK
    raw_df = read_raw_bars(spark, get_table_path(data_dir, "bronze_bars"), since=since)
    try:
        batch_df, _ = silver.gated_batch(raw_df)
    except QualityGateError as exc:
        log.error("nothing would be merged: %s", exc)
        batch_df = stored_df.limit(0)
    return features.compute_restatements(stored_df, batch_df, since)


def reconcile_daily_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the close of each day's last bar with the vendor's daily close."""
    vendor_prices_df = prices.build_price_series(load(spark, data_dir, "daily_prices"))
    return prices.reconcile_closes(
        load(spark, data_dir, "stored_bars"), vendor_prices_df
    )


def alarm_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each function's consecutive rate-limit or error alarm periods into incidents."""
    matches_df = alarms.match_alarm_rules(load(spark, data_dir, "ingest_logs"))
    return alarms.merge_alarm_periods(alarms.find_alarm_periods(matches_df))

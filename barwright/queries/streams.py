"""Streaming queries that replay a full table in batches, restarting the job between batches."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from barwright import schemas
from barwright.plans.prices import PriceStore, build_quote_averages
from barwright.queries.dataset import NOW, load, get_table_path
from barwright.queries.trading import read_executed_trades, create_trading_book
from barwright.schemas import BAR_KEY, BAR_METRICS, OHLCV
from barwright.sources.bars import gold_table, silver_table
from barwright.sources.prices import cleaned_table
from barwright.streaming import accounts, alarms, bars, prices, quotes
from barwright.streaming.runner import replay
from barwright.workspace import new_scratch_path


def stream_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all bronze bars and return the resulting silver table."""
    work_dir = new_scratch_path(spark, "silver-stream")
    table = silver_table(spark, f"{work_dir}/silver")
    job = partial(
        bars.silver_stream,
        silver_path=table.path,
        audit_path=f"{work_dir}/audit",
        run_time=NOW,
    )
    replay(load(spark, data_dir, "bronze_bars"), col("timestamp"), job, work_dir)
    return table.read().select(*BAR_KEY, *OHLCV, *BAR_METRICS, "processed_at")


def stream_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream silver bars in load order and return the resulting gold feature table."""
    work_dir = new_scratch_path(spark, "gold-stream")
    table = gold_table(spark, f"{work_dir}/gold")
    job = partial(
        bars.gold_stream,
        history_path=f"{work_dir}/history",
        gold_path=table.path,
        snapshot_path=f"{work_dir}/snapshot.parquet",
        run_time=NOW,
    )
    replay(load(spark, data_dir, "stored_bars"), col("silver_loaded_at"), job, work_dir)
    return table.read()


def stream_vendor_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream vendor files in arbitrary order and return the cleaned rows."""
    store = PriceStore(new_scratch_path(spark, "vendor-stream"))
    job = partial(
        prices.vendor_stream, cleaned_path=store.cleaned, report_path=store.file_report
    )
    replay(load(spark, data_dir, "vendor_quotes"), F.hash("file_key"), job, store.root)
    return (
        cleaned_table(spark, store.cleaned).read().select(schemas.CLEANED_QUOTES.names)
    )


def stream_regime_flips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream daily prices in event-time order and return the regime change alerts."""
    work_dir = new_scratch_path(spark, "regime-stream")
    table = prices.regime_flip_table(spark, f"{work_dir}/alerts")
    job = partial(
        prices.regime_flip_stream,
        alerts_path=table.path,
        state_path=f"{work_dir}/state",
    )
    replay(load(spark, data_dir, "daily_prices"), col("timestamp"), job, work_dir)
    return table.read().select(schemas.REGIME_ALERTS.names)


def stream_quote_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the live quote stream into hourly bars."""
    work_dir = new_scratch_path(spark, "quote-stream")
    table = quotes.quote_bar_table(spark, f"{work_dir}/bars")
    job = partial(quotes.quote_bar_stream, bars_path=table.path)
    replay(load(spark, data_dir, "live_quotes"), col("received_at"), job, work_dir)
    return table.read().select(schemas.QUOTE_BARS.names)


def stream_quote_regime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each incoming live quote against its ticker's latest 50-row SMA."""
    work_dir = new_scratch_path(spark, "quote-stream")
    table = quotes.labelled_quote_table(spark, f"{work_dir}/labelled")
    averages_path = f"{work_dir}/averages"
    build_quote_averages(spark, get_table_path(data_dir, "daily_prices"), averages_path)
    job = partial(
        quotes.quote_regime_stream,
        averages_path=averages_path,
        labelled_path=table.path,
    )
    replay(load(spark, data_dir, "live_quotes"), col("received_at"), job, work_dir)
    return table.read().select(schemas.LABELLED_QUOTES.names)


def stream_threshold_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the ingestion logs and return the triggered alarms."""
    work_dir = new_scratch_path(spark, "alarm-stream")
    table = alarms.alarm_table(spark, f"{work_dir}/alarms")
    job = partial(alarms.alarm_stream, alarms_path=table.path)
    replay(load(spark, data_dir, "ingest_logs"), col("event_id"), job, work_dir)
    return table.read().select(schemas.ALARMS.names)


def stream_trader(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the signal feed in run order and return the executed trades."""
    book_path = create_trading_book(spark, data_dir)
    job = partial(accounts.trader_stream, book_path=book_path)
    feed = load(spark, data_dir, "signal_feed")
    replay(feed, col("run_at"), job, new_scratch_path(spark, "signal-stream"))
    return read_executed_trades(spark, book_path)


def stream_account_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the trade log and return the final totals for each account."""
    work_dir = new_scratch_path(spark, "trade-stream")
    table = accounts.totals_table(spark, f"{work_dir}/totals")
    job = partial(
        accounts.account_totals_stream,
        totals_path=table.path,
        state_path=f"{work_dir}/state",
    )
    replay(load(spark, data_dir, "trade_log"), col("timestamp"), job, work_dir)
    return table.read()

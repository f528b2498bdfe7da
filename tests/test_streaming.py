"""Streaming tests for late data, duplicates across batches, empty batches and crash recovery."""

from datetime import timedelta
from functools import partial

import pytest

from barwright.operators.features import (
    compute_all_features,
    build_snapshot_from_features,
)
from barwright.queries.dataset import TABLE_SCHEMAS
from barwright.schemas import LIVE_QUOTES, QUOTE_AVERAGES, STORED_BARS
from barwright.sources.bars import silver_table
from barwright.sources.prices import cleaned_table, file_report_table
from barwright.sources.tables import Table
from barwright.streaming import accounts, alarms, bars, prices, quotes, runner
from tests.support import (
    ago,
    list_data_files,
    day,
    make_raw_bar,
    frame,
    hour,
    make_prices,
    save,
    corrupt_files,
    stopped_at,
    trade,
    values,
)

MINUTE = timedelta(minutes=1)


@pytest.fixture
def feeder(spark, tmp_path):
    """Return a factory for functions that write an input batch and restart a streaming job."""

    def make_sender(table_name, job, **options):
        configured_job = partial(job, **options)
        return lambda *rows: runner.write_and_process_batch(
            frame(spark, TABLE_SCHEMAS[table_name], rows), configured_job, tmp_path
        )

    return make_sender


def crash_after_first_write():
    """Simulate a crash after a micro-batch writes rows but before the stream commits it."""
    return stopped_at(Table, "_save", damage=lambda write, *args: write(*args))


def quote(minute, amount):
    return "A", hour(0) + minute * MINUTE, f'{{"data": {{"amount": {amount}}}}}'


def test_stale_bar_does_not_overwrite_newer_version(spark, tmp_path, feeder):
    silver_path = f"{tmp_path}/silver"
    audit_path = f"{tmp_path}/audit"
    send_batch = feeder(
        "bronze_bars",
        bars.silver_stream,
        silver_path=silver_path,
        audit_path=audit_path,
    )
    send_batch()
    with crash_after_first_write():
        send_batch(
            make_raw_bar("A", ago(5), 2.0, "2025-04-01T21:00:00Z"),
            make_raw_bar("A", ago(6), close=None),
        )
    send_batch(
        make_raw_bar("A", ago(5), 9.0, "2025-04-01T20:00:00Z"),
        make_raw_bar("A", ago(5), 8.0, "2025-04-09T00:00:00Z"),
        make_raw_bar("A", ago(4), 3.0),
    )
    assert values(silver_table(spark, silver_path).read(), "close") == [(2.0,), (3.0,)]
    assert values(spark.read.parquet(f"{audit_path}/quarantine"), "reasons") == [
        ("null_close",)
    ]
    batch_counts = values(
        spark.read.parquet(f"{audit_path}/batches"), "batch", "late_rows", "bad_rows"
    )
    assert batch_counts == [(0, 0, 0), (1, 0, 1), (2, 1, 0)]


def test_vendor_file_is_ingested_exactly_once_after_crash(spark, tmp_path, feeder):
    cleaned_path = f"{tmp_path}/cleaned"
    report_path = f"{tmp_path}/report"
    send_batch = feeder(
        "vendor_quotes",
        prices.vendor_stream,
        cleaned_path=cleaned_path,
        report_path=report_path,
    )
    row = {"file_key": "raw/prices/A_20250101_000000.parquet", "c4_close": "1"}
    with crash_after_first_write():
        send_batch(row, row)
    send_batch({"file_key": "raw/prices/B.parquet", "c4_close": "unreadable"})
    assert values(cleaned_table(spark, cleaned_path).read(), "ticker") == [
        ("A",),
        ("A",),
    ]
    assert values(file_report_table(spark, report_path).read(), "status") == [
        ("bad_price",),
        ("saved",),
    ]


def test_regime_flips_are_logged_exactly_once_after_crash(spark, tmp_path, feeder):
    alerts_path = f"{tmp_path}/alerts"
    state_path = f"{tmp_path}/state"
    send_batch = feeder(
        "daily_prices",
        prices.regime_flip_stream,
        alerts_path=alerts_path,
        state_path=state_path,
    )
    series = make_prices("A", [1.0] * 6 + [2.0, 3.0, 4.0, 1.0])
    with crash_after_first_write():
        send_batch(*series[:8])
    send_batch(*series[8:], {**series[7], "price": 99.0})
    assert values(
        prices.regime_flip_table(spark, alerts_path).read(), "timestamp", "to_regime"
    ) == [
        (day(0), "BEARISH"),
        (day(6), "BULLISH"),
        (day(9), "BEARISH"),
    ]


def test_quote_bars_include_late_quotes_and_read_only_affected_partitions(
    spark, tmp_path, feeder
):
    bars_path = f"{tmp_path}/bars"
    send_batch = feeder("live_quotes", quotes.quote_bar_stream, bars_path=bars_path)
    with crash_after_first_write():
        send_batch(quote(30, 5), quote(600, 7), quote(5000, 9))
    send_batch()
    corrupt_files(list_data_files(f"{bars_path}.seen/date=2025-01-04"))
    send_batch(quote(10, 1), quote(600, 7), quote(601, 8))
    stored_bars = values(
        quotes.quote_bar_table(spark, bars_path).read(), "open", "close", "quotes"
    )
    assert stored_bars == [(1, 5, 2), (7, 8, 2), (9, 9, 1)]


def test_deduplicates_quotes_without_stateful_operators(spark, tmp_path):
    save(
        spark, LIVE_QUOTES, [quote(1, 5)] * 50_000 + [quote(2, 6)], tmp_path / "landing"
    )
    stream_df = runner.watch(spark, f"{tmp_path}/landing", LIVE_QUOTES)
    bars_path = f"{tmp_path}/bars"
    query = runner.start(
        quotes.quote_bar_stream(stream_df, bars_path), f"{tmp_path}/progress"
    )
    query.awaitTermination()
    assert query.recentProgress[0].stateOperators == []
    assert spark.read.parquet(f"{bars_path}.seen").count() == 2
    assert values(quotes.quote_bar_table(spark, bars_path).read(), "quotes") == [(2,)]


def test_duplicate_quote_is_labelled_once(spark, tmp_path, feeder):
    averages_path = save(spark, QUOTE_AVERAGES, [("A", 3.0)], tmp_path / "sma")
    labelled_path = f"{tmp_path}/out"
    job = quotes.quote_regime_stream
    send_batch = feeder(
        "live_quotes", job, averages_path=averages_path, labelled_path=labelled_path
    )
    with crash_after_first_write():
        send_batch(quote(1, 5), quote(1, 5))
    send_batch(quote(1, '"5.0"'), quote(0, 3))
    labelled_df = quotes.labelled_quote_table(spark, labelled_path).read()
    assert values(labelled_df, "amount", "regime") == [(3, "BEARISH"), (5, "BULLISH")]


def test_alarm_threshold_counts_late_log_lines_but_not_duplicates(
    spark, tmp_path, feeder
):
    table = alarms.alarm_table(spark, f"{tmp_path}/alarms")
    send_batch = feeder("ingest_logs", alarms.alarm_stream, alarms_path=table.path)
    first, second, third = [
        (i, hour(0) + i * MINUTE, "f", "INFO", "[RATE_LIMIT]") for i in range(3)
    ]
    with crash_after_first_write():
        send_batch(second, third, (9, hour(50), "f", "ERROR", None))
    send_batch(third)
    assert values(table.read(), "rule", "hits") == [("errors", 1)]
    send_batch(first)
    assert values(table.read(), "rule", "hits") == [("errors", 1), ("rate_limit", 3)]


def test_late_original_trade_replaces_its_retry(spark, tmp_path, feeder):
    totals_path = f"{tmp_path}/totals"
    state_path = f"{tmp_path}/state"
    send_batch = feeder(
        "trade_log",
        accounts.account_totals_stream,
        totals_path=totals_path,
        state_path=state_path,
    )
    with crash_after_first_write():
        send_batch(
            trade("retry", "a", "X", "SELL", 1, 10, hour(0) + MINUTE, pnl=9),
            trade("later", "a", "X", "BUY", 1, 3, day(40)),
            trade("other", "b", "X", "BUY", 1, 5, hour(1)),
        )
    send_batch()
    corrupt_files(list_data_files(f"{state_path}/seen/date={day(40).date()}"))
    send_batch(trade("original", "a", "X", "SELL", 1, 10, hour(0), pnl=2))
    totals_df = accounts.totals_table(spark, totals_path).read()
    assert values(totals_df, *totals_df.columns) == [
        ("a", 100_007, 2, 2),
        ("b", 99_995, 1, 0),
    ]

"""Tests for vendor file ingestion, trend regimes and backtests."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from barwright import cli
from barwright.errors import JobError, MissingInputError
from barwright.operators import backtest, prices, quotes
from barwright.operators.window_search import search_windows
from barwright.plans import prices as jobs
from barwright.plans import reports, watchdog
from barwright.schemas import DAILY_PRICES, LIVE_QUOTES
from barwright.sources import loose_files
from barwright.sources.prices import (
    cleaned_table,
    feature_table,
    file_report_table,
    read_prices,
)
from barwright.sources.tables import Table
from barwright.streaming import runner
from barwright.streaming.prices import vendor_file_stream
from tests.sequential import trend_backtest
from tests.support import (
    assert_same_rows,
    list_data_files,
    day,
    frame,
    make_prices,
    random_walk,
    collect_records,
    save,
    stopped_at,
    values,
    write_parquet_file,
)


def make_price_series(spark, **closes_by_ticker):
    rows = [
        row
        for ticker, closes in closes_by_ticker.items()
        for row in make_prices(ticker, closes)
    ]
    return prices.build_price_series(frame(spark, DAILY_PRICES, rows))


def test_backtest_matches_worked_example(spark):
    series = make_price_series(
        spark, A=[10.0, 12.0, 14.0, 14.0, 11.0, 13.0], SHORT=[5.0]
    )
    curve = values(backtest.equity_curve(series, window=2), "timestamp", "position")
    assert [position for _, position in curve] == [0, 1, 1, 0, 1]
    sweep_df = backtest.window_sweep(series, [2])
    assert values(sweep_df, "ticker", "ending_balance", "trades", "buy_and_hold") == [
        ("A", pytest.approx(10_000 * 11 / 14 * 0.999**3), 3, 13_000),
        ("SHORT", 10_000, 0, 10_000),
    ]


def sequential_results(closes_by_ticker, windows, config):
    for ticker, closes in closes_by_ticker.items():
        for window in windows:
            balance, trades, row_count = trend_backtest(
                closes, window, config.balance, config.fee_rate
            )
            result = {"ending_balance": balance, "trades": trades}
            yield {"ticker": ticker, "window_size": window, **result}, row_count


def test_window_sweep_and_search_match_sequential_backtest(spark, any_session):
    closes_with_nulls = random_walk(90, 1, 0.03)
    closes_with_nulls[20] = closes_with_nulls[27] = closes_with_nulls[-1] = None
    step_closes = [1.1] * 12 + [2.2] * 30 + [1.1] * 12 + [3.3] * 20
    closes_by_ticker = {
        "HOLED": closes_with_nulls,
        "STEPS": step_closes,
        "SHORT": [1.0, 2.0, 3.0, 4.0],
    }
    series = make_price_series(spark, **closes_by_ticker)
    windows = range(1, 12)
    config = backtest.BacktestConfig(500.0, 0.01)
    expected = list(sequential_results(closes_by_ticker, windows, config))
    sweep_df = backtest.window_sweep(series, windows, config).drop("buy_and_hold")
    assert_same_rows(sweep_df, [row for row, _ in expected])
    search_df = search_windows(series, windows, config)
    assert_same_rows(search_df, [row for row, row_count in expected if row_count >= 2])


def test_window_search_combines_segments_of_long_series(spark):
    closes_by_ticker = {"LONG": random_walk(5000, 2)}
    windows = range(5, 201, 65)
    expected = [
        row
        for row, _ in sequential_results(
            closes_by_ticker, windows, backtest.DEFAULT_BACKTEST_CONFIG
        )
    ]
    assert_same_rows(
        search_windows(make_price_series(spark, **closes_by_ticker), windows), expected
    )


@pytest.mark.parametrize("window", [4, 201])
def test_quote_averages_rejects_out_of_range_window(spark, window):
    with pytest.raises(ValueError, match="from 5 to 200"):
        quotes.quote_averages(make_price_series(spark, A=[1.0]), window)


def test_price_pipeline_handles_vendor_filenames_and_reruns(spark, tmp_path):
    landing_dir = tmp_path / "in box+1"
    store = jobs.PriceStore(f"{tmp_path}/store")
    valid_file = landing_dir / "raw/prices/A+B C_20250110_220000.parquet"
    days = [f"2025-01-0{i}" for i in range(1, 9)]
    write_parquet_file(
        valid_file,
        {"timestamp": days, "4. close": list("12345678"), "5. volume": ["n/a"] * 8},
    )
    write_parquet_file(
        landing_dir / "raw/prices/D_20250110_220000.parquet", {"timestamp": days}
    )

    def run_pipeline():
        regimes_df = jobs.load_vendor_files(spark, str(landing_dir), store.root)
        return values(regimes_df, "ticker", "price", "sma_7", "action", "series_rows")

    with stopped_at(jobs, "merge_into_history"):
        run_pipeline()
    assert run_pipeline() == [("A+B C", 8.0, 5.0, "BUY/HOLD", 8)]
    write_parquet_file(valid_file, {"timestamp": days[:1], "4. close": ["1"]})
    assert run_pipeline() == [("A+B C", 8.0, 5.0, "BUY/HOLD", 8)]
    assert values(
        cleaned_table(spark, store.cleaned).read(), "cleaned_key", "price"
    ) == [("cleaned/prices/A+B C_20250110_220000.parquet", 1.0)]
    report_df = file_report_table(spark, store.file_report).read()
    assert values(report_df, "status", "total_rows") == [
        ("no_price_column", 8),
        ("saved", 1),
    ]


def test_features_and_regimes_use_latest_price_even_when_lower(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    store = jobs.PriceStore(f"{tmp_path}/store")
    for fetched_at, close in (("20250102_000000", "100"), ("20250103_000000", "90")):
        columns = {"timestamp": ["2025-01-01"], "4. close": [close]}
        write_parquet_file(landing_dir / f"raw/prices/A_{fetched_at}.parquet", columns)
    assert values(
        jobs.load_vendor_files(spark, str(landing_dir), store.root), "price"
    ) == [(90,)]
    jobs.build_price_features(spark, store.cleaned, f"{tmp_path}/features")
    assert values(feature_table(spark, f"{tmp_path}/features").read(), "price") == [
        (90,)
    ]
    assert values(reports.trend_regimes(spark, store.cleaned), "price") == [(90,)]


def test_new_file_rebuilds_only_affected_ticker(spark, tmp_path):
    store = jobs.PriceStore(f"{tmp_path}/store")
    tickers = [f"T{i}" for i in range(10)]

    def load_batch(folder, batch_tickers, date):
        for ticker in batch_tickers:
            columns = {"timestamp": [date], "4. close": ["1"]}
            write_parquet_file(
                tmp_path / folder / f"raw/prices/{ticker}_{folder}.parquet", columns
            )
        return jobs.load_vendor_files(spark, str(tmp_path / folder), store.root)

    load_batch("first", tickers, "2025-01-01")
    files_before = list_data_files(store.history) | list_data_files(store.features)
    regimes = values(
        load_batch("second", ["T0"], "2025-01-02"), "ticker", "series_rows"
    )
    assert regimes == [(ticker, 1 + (ticker == "T0")) for ticker in tickers]
    assert len(files_before - list_data_files(store.root)) == 2 < len(files_before)


EXPECTED_STATUSES = dict.fromkeys(["TEXT", "TYPED", "DATED", "NANOS[1]"], "saved") | {
    "EMPTY": "empty",
    "JUNK": "unreadable",
    "TORN": "unreadable",
    "TWICE": "unreadable",
    "ENDLESS": "bad_price",
}


@pytest.fixture
def mixed_landing(tmp_path):
    """Create a landing directory with one file per ``EXPECTED_STATUSES`` entry. Defects are synthetic."""
    string_columns = {"timestamp": ["2025-01-01"], "4. close": ["2.5"]}
    naive_timestamps = pa.array([day(0).replace(tzinfo=None)], pa.timestamp("ns"))
    contents = {
        "TEXT": string_columns | {"note": ["x"]},
        "TYPED": {
            "timestamp": [day(0)],
            "4. close": [2.5],
            "note": [7],
            "1. open": [2.0],
        },
        "DATED": {"timestamp": [day(0).date()], "price": [2.5], "Ticker": ["theirs"]},
        "NANOS[1]": {
            "timestamp": naive_timestamps,
            "4. close": [2.5],
            "5. volume": [10],
        },
        "EMPTY": {"4. close": pa.array([], pa.string())},
        "TWICE": string_columns | {"note": [1], "NOTE": [2]},
        "ENDLESS": string_columns | {"4. close": [float("inf")]},
    }
    paths = {
        name: tmp_path / f"landing/raw/prices/{name}_1.parquet"
        for name in EXPECTED_STATUSES
    }
    for name, path in paths.items():
        write_parquet_file(path, contents.get(name, contents["TEXT"]))
    paths["JUNK"].write_bytes(b"junk")
    paths["TORN"].write_bytes(b"PAR1" + b"\xff" * 40 + paths["TORN"].read_bytes()[44:])
    return tmp_path / "landing"


def get_file_statuses(report_df):
    return {
        key[11:-10]: status for key, status in values(report_df, "file_key", "status")
    }


@pytest.mark.parametrize("as_stream", [False, True])
def test_invalid_files_are_reported_without_blocking_valid_files(
    spark, tmp_path, mixed_landing, as_stream
):
    store = jobs.PriceStore(f"{tmp_path}/store")
    (mixed_landing / "raw/prices/HOLLOW_1.parquet").touch()
    if as_stream:
        listing = loose_files.watch_files(spark, str(mixed_landing))
        job = vendor_file_stream(
            listing, str(mixed_landing), store.cleaned, store.file_report
        )
        runner.start(job, f"{tmp_path}/progress").awaitTermination()
    else:
        jobs.load_vendor_files(spark, str(mixed_landing), store.root)
    report_df = file_report_table(spark, store.file_report).read()
    assert get_file_statuses(report_df) == EXPECTED_STATUSES | {"HOLLOW": "unreadable"}
    cleaned_rows = values(
        cleaned_table(spark, store.cleaned).read(), "ticker", "timestamp", "price"
    )
    assert cleaned_rows == [
        (name, day(0), 2.5) for name in ("DATED", "NANOS[1]", "TEXT", "TYPED")
    ]


def test_stream_reports_zero_byte_file_when_it_is_the_only_input(spark, tmp_path):
    (tmp_path / "landing/raw/prices").mkdir(parents=True)
    (tmp_path / "landing/raw/prices/HOLLOW_1.parquet").touch()
    folders = "landing", "progress", "cleaned", "report"
    assert (
        cli.main(
            ["stream-vendor-files", *(f"--{f}-path={tmp_path}/{f}" for f in folders)]
        )
        == 0
    )
    report_df = file_report_table(spark, f"{tmp_path}/report").read()
    assert get_file_statuses(report_df) == {"HOLLOW": "unreadable"}


def test_large_and_zero_byte_files_are_validated(spark, mixed_landing, monkeypatch):
    (mixed_landing / "raw/prices/NO BYTES_1.parquet").touch()
    monkeypatch.setattr(loose_files, "_LOADABLE_BYTES", 0)
    result = loose_files.read_files(loose_files.list_files(spark, str(mixed_landing)))
    expected = {
        name: status
        for name, status in EXPECTED_STATUSES.items()
        if status in ("empty", "unreadable")
    }
    assert get_file_statuses(result.rejected) == expected | {"NO BYTES": "unreadable"}


def test_cleaned_files_preserve_extra_columns_and_are_fully_overwritten(
    spark, tmp_path, mixed_landing, strained
):
    def ingest(landing_dir):
        cleaned_path = f"{tmp_path}/cleaned"
        report_df = jobs.ingest_vendor_files(
            spark, str(landing_dir), cleaned_path, f"{tmp_path}/report"
        )
        rows = [
            pq.ParquetFile(path).read().to_pylist()[0]
            for path in list_data_files(cleaned_path)
        ]
        assert (
            values(read_prices(spark, cleaned_path), "timestamp", "price")
            == [(day(0), 2.5)] * 4
        )
        return get_file_statuses(report_df), {
            row["ticker"]: dict(list(row.items())[7:]) for row in rows
        }

    extra_columns = {
        "TEXT": {"note": "x"},
        "TYPED": {"note": 7, "1. open": 2.0},
        "DATED": {"vendor_Ticker": "theirs"},
        "NANOS[1]": {},
    }
    assert ingest(mixed_landing) == (EXPECTED_STATUSES, extra_columns)
    updated_columns = {"timestamp": ["2025-01-01"], "price": ["2.5"], "tags": [["a"]]}
    write_parquet_file(tmp_path / "later/raw/prices/TEXT_1.parquet", updated_columns)
    assert ingest(tmp_path / "later") == (
        {"TEXT": "saved"},
        extra_columns | {"TEXT": {"tags": ["a"]}},
    )


def test_small_files_are_batched_into_tasks_and_preserve_column_types(spark, tmp_path):
    extra_columns = {
        "a.`b": pa.array([1], pa.int8()),
        "seen": [day(1)],
        "on": [day(1).date()],
    }
    for i in range(300):
        columns = {"timestamp": ["2025-01-01"], "price": [str(i)], **extra_columns}
        write_parquet_file(tmp_path / f"landing/raw/prices/T{i}_1.parquet", columns)
    sc = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()
    sc.setLocalProperty("spark.jobGroup.id", "small-files")
    try:
        jobs.ingest_vendor_files(
            spark, *(f"{tmp_path}/{f}" for f in ("landing", "out", "report"))
        )
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    job_infos = map(tracker.getJobInfo, tracker.getJobIdsForGroup("small-files"))
    stages = [
        tracker.getStageInfo(stage_id) for job in job_infos for stage_id in job.stageIds
    ]
    assert max(stage.numTasks for stage in stages if stage) < 300
    cleaned_df = spark.read.parquet(f"{tmp_path}/out")
    assert cleaned_df.dtypes[7:10] == [
        ("a.`b", "tinyint"),
        ("seen", "timestamp"),
        ("on", "date"),
    ]
    expected = [(i, 1, day(1), day(1).date()) for i in range(300)]
    assert values(cleaned_df, "price", *extra_columns) == expected


def test_quote_payload_must_be_single_json_document(spark):
    suffixes = ["", " \n", ',{"x":1}', "] junk", "]", ",1]", " junk", "}"]
    responses = [
        ("A", day(n), '{"data":{"amount":5}}' + suffix)
        for n, suffix in enumerate(suffixes)
    ]
    parsed_df = quotes.with_amounts(frame(spark, LIVE_QUOTES, responses))
    assert [amount for _, amount in values(parsed_df, "received_at", "amount")] == [
        5,
        5,
        *[None] * 6,
    ]


def test_read_prices_infers_ticker_from_filename(spark, tmp_path, any_session):
    naive_timestamps = [day(0).replace(tzinfo=None)]
    write_parquet_file(
        tmp_path / "good/XYZ_20250102_000000.parquet",
        {"timestamp": naive_timestamps, "price": [7]},
    )
    write_parquet_file(
        tmp_path / "bad/XYZ_20250102_000000.parquet", {"timestamp": naive_timestamps}
    )
    assert collect_records(read_prices(spark, f"{tmp_path}/good")) == [
        {
            "ticker": "XYZ",
            "timestamp": day(0),
            "price": 7.0,
            "volume": None,
            "fetched_at": day(1),
        }
    ]
    with pytest.raises(JobError, match="price"):
        read_prices(spark, f"{tmp_path}/bad")


def test_watchdog_alerts_once_per_regime_change_across_restarts(spark, tmp_path):
    prices_path = f"{tmp_path}/prices"
    watchdog_dir = f"{tmp_path}/watchdog"
    with pytest.raises(MissingInputError, match="no price table"):
        watchdog.watch_regimes(spark, prices_path, watchdog_dir, run=1)
    save(spark, DAILY_PRICES, make_prices("A", [1.0] * 7), prices_path)
    with stopped_at(Table, "upsert"):
        watchdog.watch_regimes(spark, prices_path, watchdog_dir, run=1)
    assert watchdog.watch_regimes(spark, prices_path, watchdog_dir, run=2) == 0
    save(spark, DAILY_PRICES, make_prices("A", [2.0], first_day=7), prices_path)
    assert watchdog.watch_regimes(spark, prices_path, watchdog_dir, run=3) == 1
    alerts = values(
        watchdog.alert_log(spark, watchdog_dir).read(),
        "run",
        "from_regime",
        "to_regime",
    )
    assert alerts == [(1, "", "BEARISH"), (3, "BEARISH", "BULLISH")]

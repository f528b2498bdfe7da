"""Tests for indicators and signals: worked examples and invariance checks."""

import pytest

from barwright.operators import features, indicators, views
from barwright.operators.exponential import compute_exponential_macd
from barwright.operators.timeline import Timeline
from barwright.queries import indicators as queries
from barwright.queries.dataset import NOW
from barwright.schemas import GOLD_FEATURES, SNAPSHOT, STORED_BARS
from barwright.session import GROUP_ROWS_KEY
from tests.sequential import exponential_average
from tests.sql_cases import COLUMN_DECIMALS
from tests.support import (
    assert_same_rows,
    bar,
    make_bars,
    frame,
    hour,
    random_walk,
    collect_records,
    settings,
    read_table_rows,
    values,
)


def compute_features(spark, bars):
    return collect_records(
        features.compute_all_features(frame(spark, STORED_BARS, bars), NOW)
    )


def test_indicator_values_during_warmup(spark):
    inputs = [
        (10.0, 100.0),
        (11.0, 200.0),
        (9.0, 0.0),
        (12.0, 100.0),
        (13.0, 100.0),
        (17.0, 700.0),
    ]
    bars = [
        bar("A", hour(n), close, volume=volume)
        for n, (close, volume) in enumerate(inputs)
    ]
    columns = (
        "sma_5",
        "sma_20",
        "rsi_14",
        "bb_upper",
        "bb_pct_b",
        "vwap",
        "volume_z_20",
    )
    rows = values(
        compute_features(spark, bars), "timestamp", *columns, "signal_golden_cross"
    )
    assert [row[1:] for row in rows] == [
        (10, 10, 100, None, None, 10, 0, 0),
        (10.5, 10.5, 100, 11.91421356, 0.6768, 10.66666667, 0.7071, 0),
        (10, 10, 33.3333, 12, 0.25, 10.66666667, -1, 0),
        (10.5, 10.5, 66.6667, 13.0819889, 0.7905, 11, 0, 0),
        (11, 11, 71.4286, 14.16227766, 0.8162, 11.4, 0, 0),
        (12.4, 12, 81.8182, 17.65685425, 0.9419, 14.66666667, 1.9764, 1),
    ]


def test_constant_series_triggers_only_rsi_overbought_signal(spark):
    rows = compute_features(spark, [bar("A", hour(n), 1.1) for n in range(70)])
    assert list(rows[0]) == GOLD_FEATURES.names
    rows_after_first = [row for row in rows if row["timestamp"] > hour(0)]
    expected = {
        **dict.fromkeys(["macd_line", "bb_width", "volatility_20", "volume_z_20"], 0),
        **dict.fromkeys(["signal_golden_cross", "signal_macd", "signal_bb"], 0),
        **{
            "rsi_14": 100,
            "signal_rsi": -1,
            "bb_pct_b": None,
            "signal_composite": "HOLD",
        },
    }
    assert set(values(rows_after_first, *expected)) == {tuple(expected.values())}


def test_features_are_independent_of_future_bars_other_tickers_and_input_order(
    spark, any_session
):
    series = make_bars("A", random_walk(120, 1))
    expected = compute_features(spark, series[:80])
    all_features = compute_features(
        spark, (series + make_bars("B", random_walk(50, 2)))[::-1]
    )
    actual = [
        row
        for row in all_features
        if row["ticker"] == "A" and row["timestamp"] < hour(80)
    ]
    assert_same_rows(actual, expected)


def test_incremental_features_and_snapshot_match_full_computation(spark):
    bars = make_bars("A", random_walk(200, 3)) + make_bars("ENDED", random_walk(9, 4))
    bars += make_bars("NEW", random_walk(9, 5), hour(190))
    all_features = compute_features(spark, bars)
    bars_df = frame(spark, STORED_BARS, bars)
    recent_features = [row for row in all_features if row["timestamp"] >= hour(150)]
    assert_same_rows(
        features.compute_features_since(bars_df, hour(150), NOW),
        recent_features,
        {"vwap": 8},
    )
    snapshot_df = features.build_snapshot_from_features(
        frame(spark, GOLD_FEATURES, all_features)
    )
    assert_same_rows(features.build_snapshot_from_bars(bars_df), snapshot_df)


def test_chained_moving_averages_require_combined_lookback(spark):
    timeline = Timeline.of(
        frame(spark, STORED_BARS, make_bars("A", [1.0])), lookback=32
    )
    with pytest.raises(ValueError, match="33 rows back"):
        indicators.macd(indicators.moving_averages(timeline, indicators.MACD_AVERAGES))


def recursive_macd(bars):
    for ticker in {row["ticker"] for row in bars}:
        series = [row for row in bars if row["ticker"] == ticker]
        timestamps, closes = zip(*values(series, "timestamp", "close"))
        fast_ema, slow_ema = exponential_average(closes, 12), exponential_average(
            closes, 26
        )
        macd_line = [fast - slow for fast, slow in zip(fast_ema, slow_ema)]
        for timestamp, *metrics in zip(
            timestamps, fast_ema, slow_ema, macd_line, exponential_average(macd_line, 9)
        ):
            metrics.append(metrics[2] - metrics[3])
            columns = ("ema_12", "ema_26", "macd_line", "macd_signal", "macd_hist")
            rounded_metrics = {
                column: round(value, 8) for column, value in zip(columns, metrics)
            }
            yield {"ticker": ticker, "timestamp": timestamp, **rounded_metrics}


@pytest.mark.parametrize("dataset", ["sample_dir", "odd_dir"])
def test_ema_matches_recursive_reference(spark, request, dataset):
    data_dir = request.getfixturevalue(dataset)
    expected = recursive_macd(read_table_rows(data_dir, "stored_bars"))
    assert_same_rows(
        queries.recursive_ema_macd(spark, data_dir), expected, COLUMN_DECIMALS
    )


@pytest.mark.parametrize("start", [[1e9] * 100, [1e60]])
def test_sliced_ema_matches_reference_with_extreme_initial_values(spark, start):
    bars = make_bars("A", start + random_walk(3000, 6))
    with settings(
        spark, {GROUP_ROWS_KEY: 300, "spark.sql.session.timeZone": "Europe/Berlin"}
    ):
        result_df = compute_exponential_macd(frame(spark, STORED_BARS, bars)).where(
            "ema_26 < 1e5"
        )
        expected = [row for row in recursive_macd(bars) if row["ema_26"] < 1e5]
        assert_same_rows(result_df, expected, COLUMN_DECIMALS)


def test_screen_snapshot_returns_match_counts_and_all_columns(spark):
    labels = {"A": "BUY", "B": "BUY", "C": "HOLD"}
    rows = [
        {"ticker": ticker, "signal_composite": label}
        for ticker, label in labels.items()
    ]
    screened_df = views.screen_snapshot(
        frame(spark, SNAPSHOT, rows), ["bUy", "sell"], full=True
    )
    assert screened_df.columns == ["request", *SNAPSHOT.names, "matched", "total"]
    actual = values(screened_df, "request", "ticker", "matched", "total")
    assert actual == [("bUy", "A", 2, 3), ("bUy", "B", 2, 3)]
    assert views.screen_snapshot(frame(spark, SNAPSHOT, []), ["any"]).count() == 0

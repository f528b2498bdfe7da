"""Tests that compare approximations with exact results and evaluate models on held-out data."""

import math
import random
from collections import defaultdict
from itertools import combinations, pairwise

import numpy as np
import pytest

from barwright.models import bad_ticks, direction, volatility, vote_weights
from barwright.operators.correlation import find_correlated_pairs
from barwright.queries import audits, indicators_sql, models, prices_sql
from barwright.queries.dataset import ONE_WEEK_AGO, NOW, load
from barwright.schemas import STORED_BARS, VOTES
from tests.support import (
    assert_same_rows,
    make_bars,
    frame,
    hour,
    random_walk,
    collect_records,
    run_sql,
    read_table_rows,
    values,
)


@pytest.fixture(params=["large", "odd"])
def data_dir(request, data_root, odd_dir):
    if request.param == "odd":
        request.getfixturevalue("strained")
    return odd_dir if request.param == "odd" else f"{data_root}/sf0.1"


def group_by_ticker(rows):
    rows_by_ticker = defaultdict(list)
    for row in sorted(rows, key=lambda row: row["timestamp"]):
        rows_by_ticker[row["ticker"]].append(row)
    return rows_by_ticker


def test_approx_coverage_is_within_five_percent(spark, data_dir):
    exact = run_sql(
        """
        SELECT timestamp::DATE AS bar_date, count(*) AS deliveries,
               count(DISTINCT ticker) AS tickers, count(DISTINCT (ticker, timestamp)) AS bars
        FROM bronze_bars WHERE ticker IS NOT NULL AND timestamp IS NOT NULL
        GROUP BY ROLLUP (bar_date)
        """,
        data_dir,
    )
    estimated = values(audits.approx_daily_coverage(spark, data_dir), *exact[0])
    for actual, expected in zip(estimated, values(exact, *exact[0]), strict=True):
        assert actual[:2] == expected[:2]
        assert actual[2:] == pytest.approx(expected[2:], rel=0.05, abs=2)


def test_approx_quantiles_are_within_rank_error_bound(spark, data_dir):
    bars_by_ticker = group_by_ticker(read_table_rows(data_dir, "stored_bars"))
    estimated = collect_records(audits.approx_return_quantiles(spark, data_dir))
    assert len(estimated) == len(bars_by_ticker)
    for row in estimated:
        returns = sorted(
            (b["close"] - b["open"]) / b["open"] * 100
            for b in bars_by_ticker[row["ticker"]]
        )
        assert row["bars"] == len(returns)
        for percentile in (1, 5, 50, 95, 99):
            min_rank = max(math.floor((percentile / 100 - 0.001) * len(returns)), 1)
            max_rank = min(
                math.ceil((percentile / 100 + 0.001) * len(returns)) + 1, len(returns)
            )
            assert (
                returns[min_rank - 1]
                <= row[f"p{percentile:02}"]
                <= returns[max_rank - 1]
            )


def check_pairs(pairs, vectors):
    """Assert pairs are unique, meet the threshold and have exact correlations; return the miss rate."""
    tickers = sorted(vectors)
    corr_matrix = np.corrcoef([vectors[ticker] for ticker in tickers])
    all_pairs = combinations(enumerate(tickers), 2)
    expected = {
        (a, b): corr_matrix[i, j]
        for (i, a), (j, b) in all_pairs
        if corr_matrix[i, j] >= 0.85
    }
    pairs = values(pairs, "ticker_a", "ticker_b", "correlation")
    assert len({row[:2] for row in pairs}) == len(pairs)
    assert [row[2] for row in pairs] == pytest.approx(
        [expected[row[:2]] for row in pairs], abs=1e-12
    )
    return 1 - len(pairs) / len(expected)


def test_approx_correlated_pairs_have_high_recall(spark, data_dir):
    returns = defaultdict(lambda: defaultdict(float))
    for row in run_sql(prices_sql.DAILY_RETURNS, data_dir):
        age = (NOW.date() - row["timestamp"].date()).days
        if row["daily_return"] is not None and 1 <= age <= 90:
            returns[row["ticker"]][age] += row["daily_return"]
    vectors = {
        t: [r[age] for age in range(1, 91)] for t, r in returns.items() if len(r) >= 45
    }
    nonconstant_vectors = {
        ticker: vector for ticker, vector in vectors.items() if len(set(vector)) > 1
    }
    assert (
        check_pairs(
            models.approx_correlated_pairs(spark, data_dir), nonconstant_vectors
        )
        <= 0.05
    )


def test_splitting_skewed_buckets_preserves_recall(spark, any_session):
    rng = np.random.default_rng(1)
    market_returns, base_returns = rng.normal(size=(2, 90))
    vectors = {f"copy{n}": base_returns * (n + 1) for n in range(100)}
    vectors |= {f"near{n}": market_returns + rng.normal(0, 0.4, 90) for n in range(60)}
    vectors |= {f"lone{n}": rng.normal(size=90) for n in range(140)}
    vectors_df = frame(spark, "ticker string, vector array<double>", vectors.items())
    assert (
        check_pairs(find_correlated_pairs(vectors_df, block_rows=30), vectors) <= 0.01
    )


def test_vote_weights_match_least_squares_fit_on_all_rows(spark, data_dir):
    samples = [
        (
            [1, *(row[vote] for vote in VOTES)],
            (next_row["close"] / row["close"] - 1) * 100,
        )
        for series in group_by_ticker(
            run_sql(indicators_sql.COMPOSITE_SIGNALS, data_dir)
        ).values()
        for row, next_row in pairwise(series)
    ]
    design_matrix, targets = zip(*samples)
    expected = [
        {"term": term, "weight": float(weight), "training_rows": len(samples)}
        for term, weight in zip(
            vote_weights.TERMS, np.linalg.pinv(design_matrix) @ targets
        )
    ]
    assert_same_rows(models.learn_vote_weights(spark, data_dir), expected)


def test_collinear_terms_share_weight(spark):
    weights_df = vote_weights.fit_vote_weights(
        frame(spark, STORED_BARS, make_bars("A", [100.0, 102.0]))
    )
    expected = dict.fromkeys(VOTES, 0) | {"intercept": 1, "signal_rsi": -1}
    assert dict(values(weights_df, "term", "weight")) == pytest.approx(expected)


def test_direction_model_beats_base_rate(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    samples = [
        (
            row["ticker"],
            row["timestamp"],
            next_row["close"] > row["close"],
            next_row["timestamp"],
        )
        for series in group_by_ticker(read_table_rows(data_dir, "stored_bars")).values()
        for row, next_row in pairwise(series)
    ]
    scored = models.predict_next_direction(spark, data_dir)
    scored = values(scored, *scored.columns)
    assert [row[:3] for row in scored] == sorted(
        s[:3] for s in samples if s[1] >= ONE_WEEK_AGO
    )
    *_, labels, probabilities = map(np.array, zip(*scored))
    base_rate = np.mean(
        [label for *_, label, label_time in samples if label_time < ONE_WEEK_AGO]
    )
    model_loss, baseline_loss = (
        -np.log(np.where(labels, p, 1 - p)).mean() for p in (probabilities, base_rate)
    )
    assert model_loss < baseline_loss - 0.005


def test_volatility_forecast_beats_persistence_baseline(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    expected = [
        {name: row[name] for name in ("ticker", "timestamp", "volatility_20")}
        | {"actual": future_row["volatility_20"]}
        for series in group_by_ticker(
            run_sql(indicators_sql.ROLLING_VOLATILITY, data_dir)
        ).values()
        for row, future_row in zip(series[19:], series[39:])
        if row["timestamp"] >= ONE_WEEK_AGO
    ]
    scored_df = models.forecast_volatility(spark, data_dir)
    assert_same_rows(
        scored_df.drop("forecast"), expected, {"volatility_20": 6, "actual": 6}
    )
    current, actual, forecast = np.array(
        values(scored_df, "volatility_20", "actual", "forecast")
    ).T
    assert forecast.min() >= 0
    assert np.mean((forecast - actual) ** 2) < 0.9 * np.mean((current - actual) ** 2)


def test_predictions_are_independent_of_future_prices_and_slicing(
    spark, tmp_path, request
):
    def predict(closes):
        bars_df = frame(spark, STORED_BARS, make_bars("A", closes))
        direction_df = direction.predict_direction(
            bars_df, hour(150), f"{tmp_path}/model"
        ).scored
        volatility_df = volatility.forecast_volatility(bars_df, hour(150)).scored
        return [
            [
                value
                for timestamp, value in values(df, "timestamp", column)
                if timestamp < hour(200)
            ]
            for df, column in ((direction_df, "p_up"), (volatility_df, "forecast"))
        ]

    closes = random_walk(250, 1)
    original = predict(closes)
    request.getfixturevalue("strained")
    for actual, expected in zip(
        predict(closes[:200] + random_walk(50, 2, 0.2)), original
    ):
        assert len(actual) == 50
        assert actual == pytest.approx(expected, rel=1e-9)


def test_models_fall_back_to_baselines_without_training_data(spark, tmp_path, odd_dir):
    bars_df = load(spark, odd_dir, "stored_bars").where("ticker = 'QKELEDU'")
    direction_result = direction.predict_direction(
        bars_df, ONE_WEEK_AGO, f"{tmp_path}/model"
    )
    volatility_result = volatility.forecast_volatility(bars_df, ONE_WEEK_AGO)
    assert set(values(direction_result.scored, "p_up")) == {(0.5,)}
    assert volatility_result.rows == 40
    assert volatility_result.model_loss == volatility_result.baseline_loss


def test_detects_injected_bad_ticks_without_false_positives(spark, any_session):
    low_vol_closes = random_walk(400, 1, 0.002)
    low_vol_closes[300:] = [close * 1.3 for close in low_vol_closes[300:]]
    bars = make_bars("CALM", low_vol_closes) + make_bars(
        "WILD", random_walk(400, 2, 0.08)
    )
    bars += make_bars("FLAT", [10.0] * 50 + [10.01] + [10.0] * 9) + make_bars(
        "NEW", [1.0, 9.0, 1.0]
    )
    rng = random.Random(3)
    for row in bars:
        row["volume"] = rng.choice([None, 0.0, *[rng.lognormvariate(5, 0.4)] * 30])
    # Inject synthetic errors. The close spike would be normal for the high-volatility ticker.
    bars[50] |= {"close": low_vol_closes[50] * 1.1, "high": low_vol_closes[50] * 1.1}
    bars[100] |= {"low": 0.0}
    bars[150] |= {"volume": 150_000.0}
    bars[200] |= {"high": bars[200]["low"]}
    bars[250] |= {"open": low_vol_closes[250] / 10, "low": low_vol_closes[250] / 10}
    flagged_df = bad_ticks.detect_bad_ticks(frame(spark, STORED_BARS, bars))
    assert values(flagged_df, "ticker", "timestamp", "reasons") == [
        ("CALM", hour(50), "close_spike"),
        ("CALM", hour(100), "wide_wick"),
        ("CALM", hour(150), "volume_spike"),
        ("CALM", hour(200), "outside_range"),
        ("CALM", hour(250), "open_spike"),
        ("NEW", hour(1), "close_spike"),
    ]


@pytest.mark.parametrize("length", [5, 9, 19, 20])
def test_detects_spike_in_short_single_ticker_dataset(spark, length):
    bars = make_bars("A", random_walk(length, 1))
    # Inject a synthetic price spike.
    bars[2] |= {"close": bars[2]["close"] * 100, "high": bars[2]["close"] * 100}
    flagged_df = bad_ticks.detect_bad_ticks(frame(spark, STORED_BARS, bars))
    assert values(flagged_df, "timestamp", "reasons") == [(hour(2), "close_spike")]


def test_bad_ticks_are_rare_and_include_every_close_above_its_high(spark, sample_dir):
    bars = read_table_rows(sample_dir, "stored_bars")
    flagged_keys = set(
        values(models.detect_bad_ticks(spark, sample_dir), "ticker", "timestamp")
    )
    assert flagged_keys >= {
        (b["ticker"], b["timestamp"]) for b in bars if b["close"] > b["high"]
    }
    assert 0 < len(flagged_keys) < len(bars) / 100


def test_second_feed_screening_meets_precision_and_recall_thresholds(spark, sample_dir):
    def is_bad_tick(reference, candidate):
        tolerances = dict.fromkeys(["open", "high", "low", "close"], 0.01) | {
            "volume": 2
        }
        columns = (name for name in tolerances if reference[name] and candidate[name])
        has_mismatch = any(
            abs(math.log(candidate[name] / reference[name])) > tolerances[name]
            for name in columns
        )
        return has_mismatch or candidate["close"] > candidate["high"]

    first_feed, second_feed = (
        {
            (row["ticker"], row["timestamp"]): row
            for row in read_table_rows(sample_dir, name)
        }
        for name in ("stored_bars", "unscreened_bars")
    )
    bad_keys = {
        key
        for key in first_feed.keys() & second_feed.keys()
        if is_bad_tick(first_feed[key], second_feed[key])
    }
    flagged_keys = set(
        values(models.screen_second_feed(spark, sample_dir), "ticker", "timestamp")
    )
    assert len(flagged_keys & bad_keys) >= 0.9 * len(flagged_keys)
    assert len(flagged_keys & bad_keys) >= 0.7 * len(bad_keys) > 0

"""Tests for the physical plan properties that scalability depends on."""

import re

import pytest

from barwright.operators.features import compute_all_features
from barwright.queries import (
    audits,
    bars,
    indicators,
    ledger,
    prices,
    snapshots,
    strategies,
)
from barwright.queries.dataset import NOW, load
from barwright.session import GROUP_ROWS_KEY, TASK_ROWS_KEY
from tests.odd_dataset import write_dataset
from tests.support import get_physical_plan, portfolio, make_prices, settings


@pytest.fixture(autouse=True)
def unabridged_plans(spark):
    with settings(spark, {"spark.sql.maxMetadataStringLength": 2000}):
        yield


def find_shuffles(plan):
    return re.findall(r"\bExchange (.*)", plan)


def test_all_features_use_one_shuffle_and_one_sort_even_when_sliced(spark, odd_dir):
    with settings(spark, {GROUP_ROWS_KEY: 100}):
        plan = get_physical_plan(
            compute_all_features(load(spark, odd_dir, "stored_bars"), NOW)
        )
    (shuffle,) = find_shuffles(plan)
    assert "_slice" in shuffle
    assert len(re.findall(r"\bSort \[", plan)) == 1
    assert "Python" not in plan


def test_indicator_query_prunes_unused_columns(spark, odd_dir):
    plan = get_physical_plan(indicators.macd(spark, odd_dir))
    assert "ReadSchema: struct<ticker:string,timestamp:timestamp,close:double>" in plan
    assert "sma_" not in plan


def test_multi_window_backtest_shuffles_only_to_deduplicate_and_sort(spark, odd_dir):
    assert (
        len(find_shuffles(get_physical_plan(strategies.backtest_risk(spark, odd_dir))))
        == 2
    )


@pytest.mark.parametrize(
    "query", [ledger.recent_trades, prices.trend_regime, snapshots.indicator_zones]
)
def test_latest_row_queries_apply_window_group_limit_before_shuffle(
    spark, odd_dir, query
):
    assert re.search(
        r"WindowGroupLimit .*, Partial", get_physical_plan(query(spark, odd_dir))
    )


@pytest.mark.parametrize("query", [bars.dedup_latest, audits.dq_report])
def test_raw_bars_are_scanned_once_and_partially_aggregated(spark, odd_dir, query):
    plan = get_physical_plan(query(spark, odd_dir))
    assert plan.count("FileScan") == 1
    assert "partial_max" in plan
    assert "Window" not in plan


@pytest.mark.parametrize("accounts", [20, 60])
def test_scenarios_are_exploded_in_bounded_partitions_and_not_shuffled(
    spark, tmp_path, accounts
):
    portfolios = [portfolio(f"a{i}", 5, [("X", 1, 1)]) for i in range(accounts)]
    data_dir = write_dataset(
        tmp_path, portfolios=portfolios, daily_prices=make_prices("X", [1.0] * 50)
    )
    with settings(spark, {TASK_ROWS_KEY: 100}):
        shuffles = find_shuffles(
            get_physical_plan(ledger.portfolio_value_at_risk(spark, data_dir))
        )
    assert any(
        re.search(rf"\(session_id#\d+, {accounts // 2}\)", shuffle)
        for shuffle in shuffles
    )
    assert not any("date#" in shuffle for shuffle in shuffles)

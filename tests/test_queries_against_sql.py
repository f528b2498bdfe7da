"""Verify that each query returns the same rows as its reference SQL statement."""

import random
from concurrent.futures import ThreadPoolExecutor

import pytest

from barwright.operators.risk import LARGE_ACCOUNT_THRESHOLD
from barwright.queries import audits, bars, indicators, ledger
from tests import odd_dataset
from tests.sql_cases import COLUMN_DECIMALS, COLUMN_DECIMALS_BY_QUERY, STATEMENTS
from tests.support import (
    STRESS_SETTINGS,
    ago,
    assert_same_rows,
    make_raw_bar,
    portfolio,
    make_prices,
    random_walk,
    run_sql,
    settings,
)


def parametrize_queries(queries):
    return pytest.mark.parametrize("query", queries, ids=lambda query: query.__name__)


def check(spark, query, data_dir):
    expected = run_sql(STATEMENTS[query], data_dir)
    assert expected
    assert_same_rows(
        query(spark, data_dir),
        expected,
        COLUMN_DECIMALS_BY_QUERY.get(query, COLUMN_DECIMALS),
    )


def started_checks(request, spark, data_dir):
    """Run the selected tests' checks concurrently, since each uses only one core on small data."""
    selected_tests = (
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    )
    queries = [item.callspec.params["query"] for item in selected_tests]
    with ThreadPoolExecutor(5) as pool:
        yield {query: pool.submit(check, spark, query, data_dir) for query in queries}
        pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="class")
def sample_checks(request, spark, sample_dir):
    yield from started_checks(request, spark, sample_dir)


@pytest.fixture(scope="class")
def odd_checks(request, spark, odd_dir):
    with settings(spark, STRESS_SETTINGS):
        yield from started_checks(request, spark, odd_dir)


@parametrize_queries(STATEMENTS)
class TestSampleDataset:
    def test_matches_sql(self, sample_checks, query):
        sample_checks[query].result()


@parametrize_queries(STATEMENTS)
class TestEdgeCaseDatasetWithStressSettings:
    def test_matches_sql(self, odd_checks, query):
        odd_checks[query].result()


@parametrize_queries(
    [bars.silver_refresh, audits.signal_restatements, indicators.bronze_to_signals]
)
def test_matches_sql_when_hourly_batch_fails_validation(spark, tmp_path, query):
    raw_bars = [*odd_dataset.bronze_bars(), make_raw_bar("QORVUX", ago(1), close=0.0)]
    check(spark, query, odd_dataset.write_dataset(tmp_path, bronze_bars=raw_bars))


def test_value_at_risk_matches_sql_for_large_account(spark, tmp_path, any_session):
    positions = [(f"T{i}", i + 1, 3) for i in range(LARGE_ACCOUNT_THRESHOLD + 5)]
    portfolios = [
        portfolio("large", 5, positions),
        portfolio("small", 5, positions[:3]),
        portfolio("none", 5),
    ]
    price_series = (
        make_prices(f"T{n}", random_walk(30, n), n % 20)
        for n in range(2, len(positions))
    )
    tables = {
        "portfolios": portfolios,
        "daily_prices": [row for series in price_series for row in series],
    }
    check(
        spark,
        ledger.portfolio_value_at_risk,
        odd_dataset.write_dataset(tmp_path, **tables),
    )


def test_point_in_time_signals_match_sql_with_late_corrections(spark, tmp_path):
    rng, raw_bars = random.Random(3), []
    for i, close in enumerate(random_walk(300, 3)):
        age = 1500 - 4 * i
        raw_bars.append(
            make_raw_bar("A", ago(age), close, ago(min(age - 1, 1300)).isoformat())
        )
        for _ in range(rng.choice([0, 0, 0, 1, 2])):
            arrival_time = ago(age - rng.choice([1, 2, 30, 300, 900])).isoformat()
            raw_bars.append(
                make_raw_bar("A", ago(age), rng.choice([close + 1, -1.0]), arrival_time)
            )
    # Correct one bar every hour so that a correction also falls in the first hour of an era.
    raw_bars += [
        make_raw_bar("B", ago(400), 1.0 + age, ago(age).isoformat())
        for age in range(300)
    ]
    # Invalidating the latest bars moves the lookback window back to bars ingested much earlier.
    raw_bars += [
        make_raw_bar("A", ago(age), -1.0, ago(-900).isoformat())
        for age in range(304, 900, 4)
    ]
    data_dir = odd_dataset.write_dataset(tmp_path, bronze_bars=raw_bars)
    check(spark, indicators.point_in_time_signals, data_dir)

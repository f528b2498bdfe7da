"""Helpers for building test data and comparing results."""

import io
import math
import random
from contextlib import contextmanager, redirect_stdout
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from barwright.queries.dataset import NOW, TABLE_SCHEMAS, get_table_path
from barwright.session import BROADCAST_ROWS_KEY, GROUP_ROWS_KEY, changed_settings

START = datetime(2025, 1, 1, tzinfo=UTC)
# Low thresholds force series slicing and salted lookups; the time zone has a half-hour offset.
STRESS_SETTINGS = {
    GROUP_ROWS_KEY: 7,
    BROADCAST_ROWS_KEY: 0,
    "spark.sql.session.timeZone": "America/St_Johns",
}


def hour(offset):
    return START + timedelta(hours=offset)


def day(offset):
    return START + timedelta(days=offset)


def ago(hours):
    return NOW - timedelta(hours=hours)


def frame(spark, schema, rows):
    """Create a DataFrame from dicts or tuples. Missing fields are null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def save(spark, schema, rows, path):
    """Append rows to a Parquet directory and return its path as a string."""
    frame(spark, schema, rows).coalesce(1).write.mode("append").parquet(str(path))
    return str(path)


def write_parquet_file(path, columns):
    """Write a single Parquet file with PyArrow to simulate a non-Spark producer."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table(columns), path)


def collect_records(result):
    """Collect a result as a list of dicts, with timestamps in UTC."""
    return (
        result.toArrow().to_pylist() if isinstance(result, DataFrame) else list(result)
    )


def values(result, *columns):
    """Return the selected columns as sorted tuples, nulls first."""
    selected = [tuple(row[name] for name in columns) for row in collect_records(result)]
    return sorted(
        selected, key=lambda row: [(value is not None, value) for value in row]
    )


def random_walk(length, seed, volatility=0.01):
    rng = random.Random(seed)
    price = 100.0
    prices = []
    for _ in range(length):
        price *= math.exp(rng.gauss(0, volatility))
        prices.append(round(price, 4))
    return prices


def bar(ticker, event_time, close=10.0, **overrides):
    """Build a cleaned (silver) bar record."""
    prices = {"open": close, "high": close * 1.01, "low": close * 0.99, "close": close}
    audit_fields = {
        "processed_at": event_time + timedelta(hours=1),
        "silver_loaded_at": event_time,
    }
    return {
        "ticker": ticker,
        "timestamp": event_time,
        **prices,
        "volume": 100.0,
        **audit_fields,
        **overrides,
    }


def make_bars(ticker, closes, start=START):
    """Build hourly silver bars, each opening at the previous close."""
    return [
        bar(
            ticker,
            start + timedelta(hours=i),
            close,
            open=open_price,
            high=max(open_price, close) * 1.001,
            low=min(open_price, close) * 0.999,
            volume=100.0 + i * 37 % 53,
        )
        for i, (open_price, close) in enumerate(zip([closes[0], *closes], closes))
    ]


def make_raw_bar(
    ticker, event_time, price=10.0, processed_at="2025-04-01T23:00:00Z", **overrides
):
    """Build a raw (bronze) bar record."""
    return (
        bar(ticker, START, price, timestamp=event_time, processed_at=processed_at)
        | overrides
    )


def make_prices(ticker, prices, first_day=0):
    """Build one price record per day."""
    return [
        {
            "ticker": ticker,
            "timestamp": day(offset),
            "price": price,
            "fetched_at": START,
        }
        for offset, price in enumerate(prices, first_day)
    ]


def portfolio(session_id, cash, positions=(), trades=0, saved_at=START):
    """Build a saved portfolio record; ``positions`` holds (ticker, quantity, average cost) tuples."""
    holdings = [
        {"ticker": t, "qty": Decimal(q), "avg_cost": Decimal(c)}
        for t, q, c in positions
    ]
    return {
        "session_id": session_id,
        "cash": Decimal(cash),
        "positions": holdings,
        "total_trades": trades,
        "created_at": START,
        "updated_at": saved_at,
    }


def trade(trade_id, session_id, ticker, action, quantity, price, event_time, pnl=0):
    """Build a trade log record."""
    quantity = Decimal(quantity)
    price = Decimal(price)
    return {
        "trade_id": trade_id,
        "session_id": session_id,
        "ticker": ticker,
        "action": action,
        "quantity": quantity,
        "price": price,
        "notional": round(quantity * price, 2),
        "signal": action,
        "pnl": Decimal(pnl),
        "timestamp": event_time,
    }


settings = changed_settings


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopped_at(owner, method, call=1, damage=None):
    """Inject and expect a crash on the given call to a method, running ``damage`` first if set."""
    original = getattr(owner, method)
    call_counter = count(1)

    def call_or_crash(*args, **kwargs):
        if next(call_counter) < call:
            return original(*args, **kwargs)
        if damage:
            damage(original, *args, **kwargs)
        raise SimulatedCrash("killed on purpose")

    with patch.object(owner, method, call_or_crash), pytest.raises(
        Exception, match="killed on purpose"
    ):
        yield


def list_data_files(directory):
    """Return the set of Parquet files under a directory, recursively."""
    return {path for path in Path(directory).rglob("*.parquet") if path.is_file()}


def corrupt_files(paths):
    """Overwrite files with invalid bytes so that any job that reads one of them fails."""
    assert paths
    for path in paths:
        path.write_bytes(b"not a Parquet file")


def read_table_rows(data_dir, name):
    return pq.read_table(get_table_path(data_dir, name)).to_pylist()


def get_physical_plan(df):
    """Return the DataFrame's physical plan as a string."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


def run_sql(sql, data_dir):
    """Run ``sql`` against a dataset in DuckDB and return the rows as dicts."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{get_table_path(data_dir, name)}'"
            )
        return connection.sql(sql).to_arrow_table().to_pylist()


def assert_same_rows(actual, expected, decimals=None):
    """Assert that rows match in any order, tolerating floating-point error from summation order.

    ``decimals`` maps rounded columns to their decimal places. Engines round ties differently, so
    these columns may differ by one in the last place, but only in a small fraction of the rows.
    """
    actual, expected = collect_records(actual), collect_records(expected)
    assert len(actual) == len(expected)
    if not actual:
        return
    assert list(actual[0]) == list(expected[0])
    float_cols = {
        name
        for row in expected
        for name, value in row.items()
        if isinstance(value, float)
    }
    sort_cols = sorted(actual[0], key=lambda name: name in float_cols)

    def sort_key(row):
        return [(row[name] is not None, row[name]) for name in sort_cols]

    rounding_mismatches = dict.fromkeys(decimals or (), 0)
    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        for name, value in expected_row.items():
            message = f"{name} differs"
            if not (isinstance(value, float) and isinstance(actual_row[name], float)):
                assert actual_row[name] == value, (message, actual_row, expected_row)
            elif not math.isclose(
                actual_row[name], value, rel_tol=1e-11, abs_tol=1e-10
            ):
                assert name in rounding_mismatches, (message, actual_row, expected_row)
                assert abs(actual_row[name] - value) < 1.01 * 10 ** -decimals[name], (
                    message,
                    actual_row,
                    expected_row,
                )
                rounding_mismatches[name] += 1
    assert (
        max(rounding_mismatches.values(), default=0) <= 2 + len(actual) / 50
    ), rounding_mismatches

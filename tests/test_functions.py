"""Tests for column expressions. The malformed input strings are synthetic."""

from datetime import UTC, date, datetime, timedelta
from decimal import Decimal

import pytest
from hypothesis import given, strategies
from hypothesis import settings as search
from pyspark.sql import functions as F
from pyspark.sql.functions import col, format_string, xxhash64

from barwright.functions import formats, times
from barwright.functions.numbers import parse_number, round_half_up
from barwright.functions.tickers import normalize_tickers
from tests.support import frame, collect_records


def apply_column_function(spark, function, data_type, inputs):
    df = frame(spark, f"given {data_type}", [(value,) for value in inputs])
    results = collect_records(df.withColumn("got", function(col("given"))))
    return {row["given"]: row["got"] for row in results}


def utc(*parts):
    return datetime(*parts, tzinfo=UTC)


def rounding_differences(df, places):
    value = col("value")
    string_cols = [
        result.cast("string")
        for result in (round_half_up(value, places), F.round(value, places))
    ]
    return df.where(~string_cols[0].eqNullSafe(string_cols[1])).take(3)


@pytest.mark.parametrize("places", [2, 4, 8])
def test_rounding_matches_spark_on_ties_across_magnitudes(spark, places):
    digits = (xxhash64("id") / F.pow(10.0, col("id") % 18 + 1)).cast("bigint")
    midpoints = format_string(f"%d.5e-{places}", digits).cast("double")
    assert not rounding_differences(
        spark.range(50_000).select(midpoints.alias("value")), places
    )


@search(max_examples=10, deadline=None, database=None, derandomize=True)
@given(numbers=strategies.lists(strategies.floats() | strategies.none(), min_size=100))
def test_rounding_matches_spark_on_arbitrary_doubles(spark, numbers):
    assert not rounding_differences(frame(spark, "value double", zip(numbers)), 8)


def test_parse_number_accepts_only_finite_decimals(spark):
    expected = {" 1.5 ": 1.5, "+.5": 0.5, "-3.": -3.0, "2E+3": 2000.0}
    expected |= dict.fromkeys(
        [None, "", ".", "NaN", "inf", "1e999", "1d", "0x1p3", "1,5", "1\n"]
    )
    assert apply_column_function(spark, parse_number, "string", expected) == expected


def test_parse_iso_time_applies_offsets_and_defaults_to_utc(spark, any_session):
    expected = {
        "2025-03-09T02:30:00": utc(2025, 3, 9, 2, 30),
        " 2025-03-09 02:30:00.25Z ": utc(2025, 3, 9, 2, 30, 0, 250_000),
        "2025-03-09T02:30:00-05:00": utc(2025, 3, 9, 7, 30),
        "2025-03-09T02:30:00+0130": utc(2025, 3, 9, 1, 0),
        "2025-03-09T02:30+01": utc(2025, 3, 9, 1, 30),
        "2025-03-09T02:30": utc(2025, 3, 9, 2, 30),
        "2025-03-09": utc(2025, 3, 9),
    }
    expected |= dict.fromkeys(
        [None, "", "2025", "10:00:00", "now", "2025-13-41T27:00:00"]
    )
    assert (
        apply_column_function(spark, times.parse_iso_time, "string", expected)
        == expected
    )


def test_parse_day_accepts_only_two_vendor_formats(spark, any_session):
    expected = {
        " 2024-02-29 ": utc(2024, 2, 29),
        "2025-03-01 23:59:59": utc(2025, 3, 1, 23, 59, 59),
    }
    expected |= dict.fromkeys(
        ["2025-02-29", "2025-3-1", "2025-03-01T00:00:00", "2025-03-01 10:00"]
    )
    assert apply_column_function(spark, times.parse_day, "string", expected) == expected


def test_date_arithmetic_uses_utc(spark, strained):
    before_epoch = utc(1969, 12, 31, 23, 59, 59, 1)
    morning = utc(2025, 1, 1, 0, 45)
    dates = {before_epoch: date(1969, 12, 31), morning: date(2025, 1, 1)}
    hours = {before_epoch: utc(1969, 12, 31, 23), morning: utc(2025, 1, 1)}
    assert apply_column_function(spark, times.utc_date, "timestamp", dates) == dates
    one_hour = timedelta(hours=1)
    assert (
        apply_column_function(
            spark, lambda t: times.period_start(t, one_hour), "timestamp", hours
        )
        == hours
    )


@pytest.mark.parametrize(
    ("function", "texts"),
    [
        (
            formats.money_text,
            {"1234.5": "$1,235", "1000": "$1,000", "999.99995": "$1,000.00"},
        ),
        (
            formats.money_text,
            {"12.5": "$12.50", "0.12345": "$0.1235", "-1234.5": "-$1,234.50"},
        ),
        (formats.profit_text, {"0": "—", "187.5": "+$187.50", "-0.01": "-$0.01"}),
        (formats.quantity_text, {"2.5": "2.5", "1200": "1200"}),
        (formats.quantity_text, {"0.00004": "0", "0.00025": "0.0003"}),
    ],
)
def test_formats_decimal_amounts(spark, function, texts):
    expected = {Decimal(amount): text for amount, text in texts.items()} | {None: "—"}
    assert apply_column_function(spark, function, "decimal(28,8)", expected) == expected


def test_formats_doubles(spark):
    numbers = {
        1.005: "1.01",
        -0.001: "-0.00",
        -0.0: "0.00",
        12345.675: "12345.68",
        None: "—",
    }
    percents = {-2.345: "2.35%", None: "0.00%"}
    assert (
        apply_column_function(spark, formats.number_text, "double", numbers) == numbers
    )
    assert (
        apply_column_function(spark, formats.percent_text, "double", percents)
        == percents
    )


def test_normalizes_ticker_lists():
    assert (
        normalize_tickers(" btc,ETH, ,btc")
        == normalize_tickers(["eth", "BTC "])
        == ["BTC", "ETH"]
    )
    assert normalize_tickers(None) == normalize_tickers(" , ") == []

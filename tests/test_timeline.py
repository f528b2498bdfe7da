"""Verify that slicing a long time series preserves results and bounds window partition size."""

import random

import pytest
from pyspark.sql.functions import avg, col, lit, when

from barwright.operators import timeline
from barwright.operators.timeline import Timeline
from barwright.session import GROUP_ROWS_KEY
from tests.support import assert_same_rows, frame, settings

SPACINGS = {
    "even": lambda i: i * 1000,
    "ever wider": lambda i: i**7,
    "bursts": lambda i: i // 60 * 10**15 + i,
    "one outlier": lambda i: i or -(10**17),
}


def make_series(spark, spacing):
    rng = random.Random(1)
    rows = [
        (key, SPACINGS[spacing](i), rng.choice([None, rng.uniform(0.5, 1.5)]))
        for key, length in [("long", 200), ("medium", 21), ("short", 3), (None, 25)]
        for i in range(length)
    ]
    return frame(spark, "key string, time long, value double", rows)


def apply_all_operations(series):
    value, time = col("value"), col("time")
    sparse_value = when(value > 1.45, value)
    return (
        series.add(
            mean=avg(value).over(series.trailing(30)), ahead=series.lead(time, 25)
        )
        .add(earlier_mean=series.lag("mean", 2))
        .carry(
            total=timeline.total(value),
            product=timeline.running_product(value).before(),
            highest=timeline.highest(value),
            earliest=timeline.earliest(sparse_value),
            latest=timeline.latest(sparse_value),
            latest_before=timeline.latest(sparse_value).before(),
        )
        .where(~value.eqNullSafe(col("highest")) & (col("total").cast("int") % 40 < 20))
        .carry(upcoming=timeline.next_value(time), kept=timeline.total(lit(1)))
        .to_frame()
    )


@pytest.mark.parametrize(
    ("spacing", "size"), [*((name, 20) for name in SPACINGS), ("even", 1)]
)
def test_sliced_timeline_matches_unsliced_results(spark, spacing, size):
    df = make_series(spark, spacing)
    with settings(spark, {GROUP_ROWS_KEY: size}):
        series = Timeline.of(df, ["key"], "time", lookback=31, lookahead=25)
        assert series.sliced
        assert_same_rows(series.to_frame(), df)
        assert_same_rows(
            apply_all_operations(series),
            apply_all_operations(Timeline(df, ("key",), "time")),
        )


def test_group_size_is_bounded_with_skewed_timestamps(spark):
    time = when(col("id") < 30_000, col("id")).otherwise(col("id") * 10**9)
    df = spark.range(40_000).select(lit("hot").alias("key"), time.alias("time"))
    with settings(spark, {GROUP_ROWS_KEY: 1000}):
        series = Timeline.of(df, ["key"], "time", lookback=49)
    group_sizes = [
        row["count"] for row in series.rows.groupBy(series.groups).count().collect()
    ]
    assert max(group_sizes) <= 1200
    assert sum(group_sizes) <= 1.25 * 40_000


def test_short_series_are_not_sliced(spark):
    df = make_series(spark, "even")
    assert Timeline.of(df, ["key"], "time", lookback=5).rows is df


def test_rejects_offsets_beyond_overlap_even_when_unsliced(spark):
    series = Timeline.of(make_series(spark, "even"), ["key"], "time", lookback=4)
    series.trailing(5)
    with pytest.raises(ValueError, match="5 rows back"):
        series.trailing(6)
    with pytest.raises(ValueError, match="1 ahead"):
        series.lead("value")
    with pytest.raises(ValueError, match="1 rows back"):
        series.where(col("value") > 1).lag("value")

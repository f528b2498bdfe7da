"""Hourly point-in-time signals per ticker, using only the data delivered as of each hour.

Replicating a ticker's history for every hour would be quadratic. Instead, time is split into
256-hour buckets (the ``era`` column). A task replays one bucket of one ticker from the versions
that start or end in it and the latest versions that span it. Consecutive hours that only append
bars share one series, a *run*, so indicators process most bars once rather than once per frame.

The buckets that a version spans are decomposed into a few aligned blocks with power-of-two lengths
(dyadic intervals), and each bucket belongs to one block of each length. Only the latest bars are
kept per block and per validity interval, so group size does not grow with ticker or delivery size.
"""

from bisect import bisect_left, bisect_right, insort
from collections import defaultdict
from collections.abc import Iterator
from datetime import timedelta

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    call_function,
    coalesce,
    col,
    count,
    explode,
    expr,
    get,
    greatest,
    inline,
    least,
    lit,
    pmod,
    posexplode,
    shiftleft,
    shiftright,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType

from barwright.functions.times import to_micros
from barwright.operators import quality
from barwright.operators.keyed import get_top_n_per_key
from barwright.operators.signals import SIGNAL_LOOKBACK, with_signals
from barwright.operators.timeline import Timeline, total
from barwright.schemas import DOUBLE, INT, LONG, TEXT, build_schema
from barwright.session import estimate_task_count
from barwright.workspace import materialize_with_metrics, materialize

_HOUR_MICROS = to_micros(timedelta(hours=1))
_FRAME_SIZE = SIGNAL_LOOKBACK + 1
_BLOCK_KEY = ["ticker", "level", "block"]
_TIME_BUCKET_BITS = 8
# ``closes[i]`` is the close of the latest bar for each hour in ``hours[bounds[i]:bounds[i + 1]]``.
_RUN_SCHEMA = build_schema(
    ticker=TEXT,
    run=LONG,
    closes=ArrayType(DOUBLE),
    bounds=ArrayType(INT),
    hours=ArrayType(build_schema(hour=LONG, bars=LONG, moment=LONG)),
)


def compute_point_in_time_signals(versions: DataFrame) -> DataFrame:
    """Compute each ticker's bar count and signal as of every hour in which it was updated.

    ``versions`` is the output of ``bars.build_revision_history``. A version takes effect at the
    first whole hour at or after its delivery. A bar is excluded while its effective version fails
    the quality checks.
    """
    intervals, metrics = materialize_with_metrics(
        versions.select(
            "ticker",
            "timestamp",
            "close",
            (~quality.is_bad()).cast("int").alias("sound"),
            _ceil_epoch_hour("valid_from").alias("start"),
            _ceil_epoch_hour("valid_to").alias("end"),
        ),
        first=F.min(_time_bucket("start")),
        last=F.max(_time_bucket("start")),
        count=count("*"),
    )
    valid_versions = intervals.where("sound = 1 AND NOT (start <=> end)").select(
        "ticker", unix_micros("timestamp").alias("moment"), "close", "start", "end"
    )
    buckets = intervals.select("ticker", _time_bucket("start").alias("era")).distinct()
    hourly_counts = _count_known_bars(intervals).select(
        "ticker", _time_bucket("hour").alias("era"), col("hour").alias("start"), "bars"
    )
    runs = (
        _get_boundary_versions(valid_versions)
        .unionByName(
            _get_spanning_versions(
                valid_versions, buckets, metrics["first"] or 0, metrics["last"] or 0
            )
        )
        .unionByName(hourly_counts, allowMissingColumns=True)
        .groupBy("ticker", "era")
        .applyInArrow(_merge_frames_into_runs, _RUN_SCHEMA)
        .repartition(
            estimate_task_count(versions.sparkSession, metrics["count"] * _FRAME_SIZE),
            "ticker",
            "run",
        )
    )
    slice_start, slice_end = (get("bounds", col("place") + offset) for offset in (0, 1))
    series = runs.select("*", posexplode("closes").alias("place", "close")).select(
        "ticker",
        "run",
        "place",
        "close",
        F.slice("hours", slice_start + 1, slice_end - slice_start).alias("hours"),
    )
    signals = with_signals(Timeline(series, ("ticker", "run"), "place")).to_frame()
    return signals.select("*", inline("hours")).select(
        "ticker",
        timestamp_micros(col("hour") * _HOUR_MICROS).alias("run_at"),
        "bars",
        timestamp_micros("moment").alias("timestamp"),
        *"close rsi_14 vote_sum signal_composite".split(),
    )


def _ceil_epoch_hour(time: str) -> Column:
    """Round ``time`` up to a whole hour, expressed as hours since the epoch."""
    micros = unix_micros(time)
    return call_function(
        "div", micros + pmod(-micros, lit(_HOUR_MICROS)), lit(_HOUR_MICROS)
    )


def _time_bucket(hour: str) -> Column:
    return shiftright(hour, _TIME_BUCKET_BITS)


def _time_bucket_bounds() -> tuple[Column, Column]:
    """Return the inclusive start hour and exclusive end hour of a row's time bucket (``era``)."""
    return shiftleft("era", _TIME_BUCKET_BITS), shiftleft(
        col("era") + 1, _TIME_BUCKET_BITS
    )


def _block_struct(level: int, block_index: Column) -> Column:
    return struct(lit(level).alias("level"), block_index.alias("block"))


def _count_known_bars(intervals: DataFrame) -> DataFrame:
    """Count each ticker's valid bars as of every hour with an update, omitting zero counts."""
    deltas = expr("stack(2, start, sound, end, -sound) AS (hour, step)")
    hourly_deltas = (
        intervals.select("ticker", deltas)
        .dropna()
        .groupBy("ticker", "hour")
        .sum("step")
    )
    timeline = Timeline.of(
        materialize(hourly_deltas.toDF("ticker", "hour", "step")), time="hour"
    )
    return (
        timeline.carry(bars=total(col("step")))
        .to_frame()
        .where("bars > 0")
        .drop("step")
    )


def _get_boundary_versions(versions: DataFrame) -> DataFrame:
    """Assign versions to the buckets they start or end in, clipping validity to the bucket."""
    boundary_buckets = array_distinct(
        array(
            _time_bucket("start"), coalesce(_time_bucket("end"), _time_bucket("start"))
        )
    )
    start, end = _time_bucket_bounds()
    clipped_versions = versions.withColumn(
        "era", explode(boundary_buckets)
    ).withColumns({"start": greatest("start", start), "end": least("end", end)})
    interval_key = ["ticker", "era", "start", "end"]
    return get_top_n_per_key(
        clipped_versions.where("start < end"),
        interval_key,
        ["moment"],
        _FRAME_SIZE,
        "_age",
    ).drop("_age")


def _get_spanning_versions(
    versions: DataFrame, buckets: DataFrame, first: int, last: int
) -> DataFrame:
    """For each time bucket, return the latest versions that start before it and end after it."""
    level_count = (last - first + 1).bit_length()
    # Index buckets backwards from the last one, so an open-ended version's range starts at 0.
    ranges = versions.withColumns(
        {
            "low": coalesce(last + 1 - _time_bucket("end"), lit(0)),
            "high": last - _time_bucket("start"),
        }
    )
    reverse_index, (start, end) = last - col("era"), _time_bucket_bounds()
    enclosing_blocks = [
        _block_struct(level, shiftright(reverse_index, level))
        for level in range(level_count)
    ]
    return (
        buckets.select("*", inline(array(*enclosing_blocks)))
        .join(
            _get_latest_bars_per_block(ranges.where("low < high"), level_count),
            _BLOCK_KEY,
        )
        .select(
            "ticker", "era", "moment", "close", start.alias("start"), end.alias("end")
        )
    )


def _get_latest_bars_per_block(ranges: DataFrame, level_count: int) -> DataFrame:
    """Decompose each ``[low, high)`` range into dyadic blocks and keep each block's latest bars."""
    covering_blocks = []
    for level in range(level_count):
        first = shiftright(col("low") + (2**level - 1), level)
        end = shiftright("high", level)
        # A block is needed only when its parent block would extend outside the range.
        covering_blocks.append(
            when((first < end) & (first % 2 == 1), _block_struct(level, first))
        )
        covering_blocks.append(
            when((first < end) & (end % 2 == 1), _block_struct(level, end - 1))
        )
    candidates = get_top_n_per_key(
        ranges, ["ticker", "low", "high"], ["moment"], _FRAME_SIZE, "_age"
    )
    block_bars = candidates.select(
        "ticker", "moment", "close", inline(array(*covering_blocks))
    )
    return get_top_n_per_key(
        block_bars.dropna(subset="level"), _BLOCK_KEY, ["moment"], _FRAME_SIZE, "_age"
    )


def _iter_hourly_frames(
    era: pa.Table,
) -> Iterator[tuple[int, int, list[tuple[int, float]]]]:
    """Yield each updated hour, its bar count, and the ``(timestamp, close)`` of its latest bars.

    Input rows with ``bars`` set mark the updated hours; all other rows are bar versions.
    """
    column_names = "start", "end", "moment", "close", "bars"
    columns = (era[name].fill_null(0).to_numpy().tolist() for name in column_names)
    inserts = defaultdict(list)
    deletes = defaultdict(list)
    bar_counts = {}
    history = []
    for start, end, timestamp, close, bar_count in zip(*columns):
        if bar_count:
            bar_counts[start] = bar_count
        else:
            inserts[start].append((timestamp, close))
            deletes[end].append((timestamp,))
    for hour in sorted({*inserts, *deletes, *bar_counts}):
        for time in deletes.get(hour, ()):
            del history[bisect_left(history, time)]
        for bar in inserts.get(hour, ()):
            insort(history, bar)
        if hour in bar_counts:
            yield hour, bar_counts[hour], history[-_FRAME_SIZE:]


def _merge_frames_into_runs(era: pa.Table) -> pa.Table:
    """Merge the hourly frames of one ticker and time bucket into runs.

    A new run starts whenever a frame is not a continuation of the previous one.
    """
    ticker = era["ticker"][0].as_py()
    runs = []
    previous_frame = []
    for hour, bar_count, frame in _iter_hourly_frames(era):
        new_bars = (
            frame[bisect_right(frame, previous_frame[-1]) :] if previous_frame else []
        )
        if (previous_frame + new_bars)[-_FRAME_SIZE:] != frame:
            runs.append(
                {
                    "ticker": ticker,
                    "run": hour,
                    "closes": [],
                    "bounds": [0],
                    "hours": [],
                }
            )
            new_bars = frame
        run, previous_frame = runs[-1], frame
        run["closes"] += [close for _, close in new_bars]
        run["bounds"] += [len(run["hours"])] * len(new_bars)
        run["hours"].append((hour, bar_count, frame[-1][0]))
        run["bounds"][-1] += 1
    return pa.Table.from_pylist(runs, to_arrow_schema(_RUN_SCHEMA))

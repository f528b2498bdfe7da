"""Turn raw deliveries into clean bars: parse, deduplicate, enrich, merge and resample."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    max_by,
    min_by,
    struct,
    unix_micros,
    when,
)

from barwright.functions.numbers import percent_change, round_half_up
from barwright.functions.times import (
    date_partition_columns,
    timestamp_literal,
    parse_iso_time,
    utc_date,
)
from barwright.operators.keyed import get_top_row_per_key
from barwright.operators.timeline import Timeline, total, next_value
from barwright.schemas import BAR_KEY, OHLCV, SILVER_BARS
from barwright.workspace import materialize

# Lookback of the hourly load, which limits how late a bar may arrive and still be loaded.
LOAD_LOOKBACK = timedelta(hours=48)

# Prefer the latest delivery. OHLCV values break ties, so the result is independent of input order.
VERSION_RANKING = ("processed_at", *OHLCV)


def parse_deliveries(raw_bars: DataFrame) -> DataFrame:
    """Parse the ``processed_at`` string of raw bars as a timestamp; malformed values become null."""
    return raw_bars.withColumn("processed_at", parse_iso_time(col("processed_at")))


def delivery_delay() -> Column:
    """Return the microseconds from a bar's start to its parsed delivery time."""
    return unix_micros("processed_at") - unix_micros("timestamp")


def get_latest_versions(
    bars: DataFrame, extra_cols: Sequence[str] = (), **aggregations: Column
) -> DataFrame:
    """Deduplicate bars, keeping each bar's latest delivery as a whole row even if it is invalid.

    ``extra_cols`` names additional columns to keep. ``aggregations`` are computed over all
    deliveries of a bar.
    """
    latest_versions = get_top_row_per_key(
        bars, BAR_KEY, (*VERSION_RANKING, *extra_cols), **aggregations
    )
    return latest_versions.select(
        *BAR_KEY, *OHLCV, "processed_at", *extra_cols, *aggregations
    )


def close_pct_change() -> Column:
    """Return a bar's percent change from open to close, rounded to 4 decimals."""
    return round_half_up(percent_change(col("open"), col("close")), 4)


def with_bar_metrics(bars: DataFrame) -> DataFrame:
    """Add each bar's range, midpoint and percent change."""
    high, low = col("high"), col("low")
    return bars.withColumns(
        {
            "bar_range": round_half_up(high - low, 8),
            "mid_price": round_half_up((high + low) / 2, 8),
            "close_pct_change": close_pct_change(),
        }
    )


def to_silver(bars: DataFrame, loaded_at: datetime | None = None) -> DataFrame:
    """Conform bars to the silver schema; without ``loaded_at``, keep their existing load timestamp."""
    audit_cols = {"silver_loaded_at": timestamp_literal(loaded_at)} if loaded_at else {}
    enriched = with_bar_metrics(bars).withColumns(
        {**audit_cols, **date_partition_columns("timestamp")}
    )
    return enriched.select(SILVER_BARS.names)


def classify_merge_changes(target: DataFrame, source: DataFrame) -> DataFrame:
    """Classify each source bar by whether a merge inserts it, updates it or leaves it unchanged."""
    stored = target.select(*BAR_KEY, struct(*OHLCV).alias("_stored"))
    change_type = (
        when(col("_stored").isNull(), "inserted")
        .when(col("_stored") == struct(*OHLCV), "unchanged")
        .otherwise("updated")
    )
    return source.join(stored, list(BAR_KEY), "left").select(
        *BAR_KEY, change_type.alias("change")
    )


def build_revision_history(deliveries: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with every version of each bar and its validity interval."""
    delivery_key = [*BAR_KEY, "processed_at"]
    deduplicated = get_top_row_per_key(
        deliveries.dropna(subset=delivery_key), delivery_key, OHLCV
    )
    timeline = Timeline.of(
        materialize(deduplicated), BAR_KEY, "processed_at", lookback=1
    )
    values = struct(*OHLCV)
    return (
        timeline.add(_repeat=values.eqNullSafe(timeline.lag(values)))
        .where(~col("_repeat"))
        .carry(version=total(lit(1)), valid_to=next_value(col("processed_at")))
        .to_frame()
        .select(
            *BAR_KEY,
            col("version").cast("int"),
            *OHLCV,
            col("processed_at").alias("valid_from"),
            "valid_to",
        )
    )


def aggregate_daily_bars(bars: DataFrame) -> DataFrame:
    """Roll bars up to one per ticker and UTC date."""
    return bars.groupBy("ticker", utc_date("timestamp").alias("bar_date")).agg(
        min_by("open", "timestamp").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        max_by("close", "timestamp").alias("close"),
        F.sum("volume").alias("volume"),
        count("*").alias("bars"),
    )


def get_latest_closes(bars: DataFrame) -> DataFrame:
    """Return each ticker's latest ``timestamp`` and ``close``."""
    return bars.groupBy("ticker").agg(
        F.max("timestamp").alias("timestamp"),
        max_by("close", "timestamp").alias("close"),
    )

"""Data quality reports for the raw feed and the clean table."""

from collections.abc import Mapping
from datetime import datetime, timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnull,
    lit,
    percentile_approx,
    row_number,
    struct,
    unix_micros,
    when,
    xxhash64,
)

from barwright.functions.numbers import percent_change, round_half_up
from barwright.functions.times import timestamp_literal, to_micros, utc_date
from barwright.operators.bars import LOAD_LOOKBACK, delivery_delay
from barwright.operators.keyed import skew_aware_join, add_global_row_number
from barwright.operators.timeline import Timeline
from barwright.schemas import BAR_KEY, OHLCV

RETURN_QUANTILES = {"p01": 0.01, "p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}

_HOUR = timedelta(hours=1)
# 2**14 HyperLogLog registers give a standard error of about 0.8% at 8 kB per sketch.
_SKETCH_BITS = 14


def count_duplicates(raw: DataFrame) -> DataFrame:
    """Count raw rows, deduplicated bars and bars with conflicting versions for each ticker."""

    def has_conflict(col_name: str) -> Column:
        partly_null = count(col_name).between(1, count("*") - 1)
        return partly_null | (F.min(col_name) < F.max(col_name))

    per_bar = raw.groupBy(*BAR_KEY).agg(
        count("*").alias("deliveries"),
        reduce(or_, map(has_conflict, OHLCV)).alias("conflicting"),
    )
    return per_bar.groupBy("ticker").agg(
        F.sum("deliveries").alias("raw_rows"),
        count("*").alias("clean_rows"),
        (F.sum("deliveries") - count("*")).alias("duplicates_removed"),
        count_if("conflicting").alias("conflicting_bars"),
        F.max("deliveries").alias("max_deliveries"),
    )


def lateness_by_date(
    deliveries: DataFrame, allowed_delay: timedelta = LOAD_LOOKBACK
) -> DataFrame:
    """Count late deliveries, and bars whose timestamped deliveries were all late, per bar date."""
    delay = col("delay")
    threshold = to_micros(allowed_delay)
    per_bar = (
        deliveries.dropna(subset=list(BAR_KEY))
        .withColumn("delay", delivery_delay())
        .groupBy(*BAR_KEY)
        .agg(
            count("*").alias("deliveries"),
            count_if(delay.isNull()).alias("undated"),
            count_if(delay > threshold).alias("late"),
            F.min(delay).alias("least"),
            F.max(delay).alias("most"),
        )
    )
    return per_bar.groupBy(utc_date("timestamp").alias("bar_date")).agg(
        F.sum("deliveries").alias("deliveries"),
        F.sum("undated").alias("undated"),
        F.sum("late").alias("late_deliveries"),
        count("*").alias("bars"),
        count_if(col("least") > threshold).alias("missed_bars"),
        (F.max("most") / to_micros(_HOUR)).alias("max_delay_hours"),
    )


def find_gaps(bars: DataFrame, interval: timedelta = _HOUR) -> DataFrame:
    """Find gaps where consecutive bars are more than ``interval`` apart."""
    timeline = Timeline.of(bars, lookback=1)
    elapsed = unix_micros("timestamp") - unix_micros("gap_start")
    return (
        timeline.add(
            gap_start=timeline.lag("timestamp"), _last_close=timeline.lag("close")
        )
        .to_frame()
        .where(elapsed > to_micros(interval))
        .select(
            "ticker",
            "gap_start",
            col("timestamp").alias("gap_end"),
            call_function("div", elapsed - 1, lit(to_micros(interval))).alias(
                "missing_bars"
            ),
            percent_change(col("_last_close"), col("open")).alias("jump_pct"),
        )
    )


def ticker_summary(bars: DataFrame, fresh_since: datetime) -> DataFrame:
    """Summarize each ticker's row count, freshness, time range, and average close and volume."""
    return bars.groupBy("ticker").agg(
        count("*").alias("total_rows"),
        count_if(col("timestamp") >= timestamp_literal(fresh_since)).alias(
            "fresh_rows"
        ),
        F.min("timestamp").alias("earliest"),
        F.max("timestamp").alias("latest"),
        round_half_up(avg("close"), 4).alias("avg_close"),
        round_half_up(avg("volume"), 2).alias("avg_volume"),
    )


def load_history(bars: DataFrame, max_loads: int = 5) -> DataFrame:
    """Summarize the latest loads, counting only rows that no later load has overwritten."""
    loaded_at_col = "silver_loaded_at"
    # At most ``max_loads`` rows reach the unpartitioned window and the broadcast join.
    latest_loads = (
        bars.select(loaded_at_col)
        .distinct()
        .orderBy(desc(loaded_at_col))
        .limit(max_loads)
        .withColumn("load_rank", row_number().over(Window.orderBy(desc(loaded_at_col))))
    )
    return (
        bars.join(broadcast(latest_loads), loaded_at_col)
        .groupBy(loaded_at_col, "load_rank")
        .agg(
            count("*").alias("total_rows"),
            count_distinct("ticker").alias("tickers"),
            F.min("timestamp").alias("earliest"),
            F.max("timestamp").alias("latest"),
        )
    )


def feature_lag(bars: DataFrame, features: DataFrame) -> DataFrame:
    """Report the last load and the missing and stale feature row counts per ticker in ``bars``.

    ``load_rank`` is that load's rank among all loads of the table, most recent first.
    """
    sort_key = (-unix_micros("silver_loaded_at")).alias("_age")
    loads = bars.select(
        col("silver_loaded_at").alias("last_loaded_at"), sort_key
    ).distinct()
    load_ranks = add_global_row_number(loads, ["_age"], "load_rank").drop("_age")
    is_missing = isnull("_used")
    is_stale = col("_used") != struct(*OHLCV)
    lag_stats = (
        bars.join(
            features.select(*BAR_KEY, struct(*OHLCV).alias("_used")),
            list(BAR_KEY),
            "left",
        )
        .groupBy("ticker")
        .agg(
            F.max("silver_loaded_at").alias("last_loaded_at"),
            count("*").alias("clean_rows"),
            count_if(is_missing).alias("missing_rows"),
            count_if(is_stale).alias("stale_rows"),
            F.min(when(is_missing | is_stale, col("timestamp"))).alias("rebuild_from"),
        )
    )
    return skew_aware_join(lag_stats, load_ranks, ["last_loaded_at"]).select(
        *lag_stats.columns[:2], col("load_rank").cast("int"), *lag_stats.columns[2:]
    )


def approx_coverage(raw: DataFrame) -> DataFrame:
    """Estimate distinct tickers and bars per date, plus a grand total row with a null date.

    Only small HyperLogLog sketches are shuffled, and the total is the union of the daily sketches.
    """
    daily = (
        raw.dropna(subset=list(BAR_KEY))
        .groupBy(utc_date("timestamp").alias("bar_date"))
        .agg(
            count("*").alias("deliveries"),
            # Hash first because the sketch ignores empty strings.
            hll_sketch_agg(xxhash64("ticker"), _SKETCH_BITS).alias("tickers"),
            hll_sketch_agg(xxhash64(*BAR_KEY), _SKETCH_BITS).alias("bars"),
        )
    )
    overall = daily.agg(
        coalesce(F.sum("deliveries"), lit(0)).alias("deliveries"),
        hll_union_agg("tickers").alias("tickers"),
        hll_union_agg("bars").alias("bars"),
    )
    return daily.unionByName(overall, allowMissingColumns=True).withColumns(
        {name: hll_sketch_estimate(name) for name in ("tickers", "bars")}
    )


def approx_return_quantiles(
    bars: DataFrame,
    quantiles: Mapping[str, float] = RETURN_QUANTILES,
    accuracy: int = 10_000,
) -> DataFrame:
    """Estimate open-to-close return quantiles per ticker, with rank error up to 1/``accuracy``."""
    returns = percent_change(col("open"), col("close"))
    per_ticker = bars.groupBy("ticker").agg(
        count("*").alias("bars"),
        percentile_approx(returns, list(quantiles.values()), accuracy).alias("_values"),
    )
    quantile_cols = [
        col("_values")[idx].alias(name) for idx, name in enumerate(quantiles)
    ]
    return per_ticker.select("ticker", "bars", *quantile_cols)

"""Compute rows of the feature (gold) table, either over the full history or incrementally."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, lit, struct, when

from barwright.functions.times import date_partition_columns, timestamp_literal
from barwright.operators import indicators
from barwright.operators.keyed import get_top_n_per_key, upsert
from barwright.operators.signals import SIGNAL_LOOKBACK, with_signals
from barwright.operators.timeline import Timeline
from barwright.schemas import BAR_KEY, BAR_SUMS, GOLD_FEATURES, OHLCV, SNAPSHOT, VOTES
from barwright.workspace import materialize

FEATURE_LOOKBACK = max(SIGNAL_LOOKBACK, max(indicators.TREND_AVERAGES.values()) - 1)


def _get_latest_bars(bars: DataFrame, count: int) -> DataFrame:
    return get_top_n_per_key(bars, ["ticker"], ["timestamp"], count, "_age")


def _compute_rolling_features(bars: DataFrame) -> Timeline:
    timeline = Timeline.of(bars, lookback=FEATURE_LOOKBACK)
    timeline = indicators.moving_averages(timeline, indicators.LONG_AVERAGE)
    return timeline.then(with_signals, indicators.volatility, indicators.volume_zscore)


def _to_gold(timeline: Timeline, loaded_at: datetime) -> DataFrame:
    metadata_cols = {
        **date_partition_columns("timestamp"),
        "gold_loaded_at": timestamp_literal(loaded_at),
    }
    return timeline.to_frame().withColumns(metadata_cols).select(GOLD_FEATURES.names)


def compute_all_features(bars: DataFrame, loaded_at: datetime) -> DataFrame:
    """Compute every indicator and signal for every bar."""
    return _to_gold(indicators.vwap(_compute_rolling_features(bars)), loaded_at)


def aggregate_bar_sums(bars: DataFrame, *group_cols: Column) -> DataFrame:
    """Compute the ``BAR_SUMS`` grouped by ticker and any additional ``group_cols``."""
    return bars.groupBy("ticker", *group_cols).agg(
        *(F.sum(term).alias(name) for name, term in _bar_sum_terms().items())
    )


def _bar_sum_terms() -> dict[str, Column]:
    return dict(
        zip(BAR_SUMS.names, (col("close") * col("volume"), col("volume"), lit(1)))
    )


def get_recent_bars_with_lookback(
    bars: DataFrame, since: datetime, history_sums: DataFrame | None = None
) -> DataFrame:
    """Return the bars from ``since`` on, plus the lookback rows needed to compute their features.

    Older history contributes only its last few bars, which fill the window frames, and each
    ticker's sums, which are attached to the latest of those bars. Both are reduced map-side. If
    ``history_sums`` is given, ``bars`` need not contain the rest of the history.
    """
    bars = bars.select(*BAR_KEY, *OHLCV, "silver_loaded_at")
    is_recent = col("timestamp") >= timestamp_literal(since)
    history = bars.where(~is_recent)
    sums_on_latest_bar = {
        name: when(col("_age") == 1, col(name)) for name in BAR_SUMS.names
    }
    lookback_bars = (
        _get_latest_bars(history, FEATURE_LOOKBACK)
        .join(
            aggregate_bar_sums(history) if history_sums is None else history_sums,
            "ticker",
        )
        .withColumns(sums_on_latest_bar)
    )
    return (
        bars.where(is_recent)
        .withColumns(_bar_sum_terms())
        .unionByName(lookback_bars.drop("_age"))
    )


def compute_recent_features(
    recent_bars: DataFrame, since: datetime, loaded_at: datetime
) -> DataFrame:
    """Compute features from ``since`` on, given materialized ``get_recent_bars_with_lookback`` rows."""
    timeline = indicators.vwap(
        _compute_rolling_features(recent_bars), col("turnover_sum"), col("volume_sum")
    )
    return _to_gold(
        timeline.where(col("timestamp") >= timestamp_literal(since)), loaded_at
    )


def compute_features_since(
    bars: DataFrame, since: datetime, loaded_at: datetime
) -> DataFrame:
    """Return the ``compute_all_features`` rows from ``since`` on, without shuffling older history."""
    return compute_recent_features(
        materialize(get_recent_bars_with_lookback(bars, since)), since, loaded_at
    )


def compute_latest_indicators(bars: DataFrame) -> DataFrame:
    """Return each ticker's latest bar with signals and volatility, using only the required lookback."""
    timeline = Timeline(_get_latest_bars(bars, SIGNAL_LOOKBACK + 1)).then(
        with_signals, indicators.volatility
    )
    return timeline.to_frame().where(col("_age") == 1).drop("_age")


def build_snapshot_from_bars(bars: DataFrame) -> DataFrame:
    """Build a snapshot of each ticker's current signal directly from clean bars."""
    return compute_latest_indicators(bars).select(SNAPSHOT.names)


def get_latest_features(features: DataFrame) -> DataFrame:
    """Return the latest stored feature row for each ticker."""
    return _get_latest_bars(features, 1).drop("_age")


def build_snapshot_from_features(features: DataFrame) -> DataFrame:
    """Build a snapshot of each ticker's current signal from stored feature rows."""
    return get_latest_features(features).select(SNAPSHOT.names)


def compute_restatements(
    stored: DataFrame, batch: DataFrame, since: datetime
) -> DataFrame:
    """Report how merging ``batch`` changes the published signals of each stored ticker.

    The batch must contain no bars before ``since``. Signals never depend on later bars, so only
    the bars from ``since`` on are labelled both before and after the merge.
    """
    is_recent = col("timestamp") >= timestamp_literal(since)
    stored = stored.select(*BAR_KEY, "close")
    batch = batch.select(*BAR_KEY, "close")
    lookback_bars = _get_latest_bars(stored.where(~is_recent), SIGNAL_LOOKBACK).drop(
        "_age"
    )
    before_merge = stored.where(is_recent).unionByName(materialize(lookback_bars))
    after_merge = upsert(before_merge, batch, BAR_KEY)
    combined = before_merge.withColumn("_merged", lit(False)).unionByName(
        after_merge.withColumn("_merged", lit(True))
    )
    timeline = with_signals(
        Timeline.of(combined, ("ticker", "_merged"), lookback=SIGNAL_LOOKBACK)
    )

    state = struct("close", array(*VOTES).alias("votes"), "signal_composite")
    old, new = col("old"), col("new")
    paired_states = (
        timeline.where(is_recent)
        .to_frame()
        .groupBy(*BAR_KEY)
        .agg(
            F.max(when(~col("_merged"), state)).alias("old"),
            F.max(when(col("_merged"), state)).alias("new"),
        )
    )
    change_conditions = {
        "bars_added": old.isNull(),
        "closes_changed": old["close"] != new["close"],
        "votes_changed": old["votes"] != new["votes"],
        "labels_changed": old["signal_composite"] != new["signal_composite"],
    }
    changes = paired_states.groupBy("ticker").agg(
        *(
            count_if(condition).alias(name)
            for name, condition in change_conditions.items()
        ),
        F.min(when(change_conditions["votes_changed"], col("timestamp"))).alias(
            "first_change"
        ),
    )
    bar_counts = stored.groupBy("ticker").agg(F.count("*").alias("bars_before"))
    return bar_counts.join(changes, "ticker", "left").fillna(0, list(change_conditions))

"""Daily price series, strict moving averages and bullish/bearish regime classification."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    lit,
    max_by,
    nanvl,
    row_number,
    struct,
    try_divide,
    when,
)

from barwright.functions.numbers import percent_change
from barwright.functions.times import utc_date
from barwright.operators.bars import aggregate_daily_bars
from barwright.operators.keyed import get_top_row_per_key, get_top_n_per_key
from barwright.operators.timeline import Timeline, latest
from barwright.schemas import BAR_KEY, PRICE_FEATURES, REGIME_ALERTS

TREND_WINDOW = 7

# Regime labels, their recommended actions, and the sentinel for a ticker with no previous regime.
BULLISH, BEARISH = "BULLISH", "BEARISH"
ACTION_BY_REGIME = {BULLISH: "BUY/HOLD", BEARISH: "SELL/STAY OUT"}
NO_REGIME = ""

# Floating-point error can shift the mean of equal prices; this must not count as a price move.
TIE_TOLERANCE = 1e-10


def deduplicate_prices(prices: DataFrame, extra_cols: Sequence[str] = ()) -> DataFrame:
    """Keep the latest fetch per ticker and day; break ties by highest price and ``extra_cols``."""
    timestamped_prices = prices.where(col("timestamp").isNotNull())
    return get_top_row_per_key(
        timestamped_prices, BAR_KEY, ("fetched_at", "price", *extra_cols)
    )


def nullify_invalid_prices(prices: DataFrame) -> DataFrame:
    """Replace non-positive prices with null, keeping their rows in the series."""
    return prices.withColumn("price", when(col("price") > 0, col("price")))


def build_price_series(prices: DataFrame, extra_cols: Sequence[str] = ()) -> DataFrame:
    """Build the (``ticker``, ``timestamp``, ``price``) series used by all daily rules."""
    return nullify_invalid_prices(deduplicate_prices(prices, extra_cols)).drop(
        "fetched_at"
    )


def strict_mean(timeline: Timeline, window: int) -> Column:
    """Return the mean of the last ``window`` prices, or null if there are fewer or any is null."""
    # Null prices propagate through the sum as NaN, which avoids a separate count over each frame.
    rolling_sum = F.sum(coalesce("price", lit(float("nan")))).over(
        timeline.trailing(window)
    )
    is_full_window = row_number().over(timeline.window) >= window
    return when(is_full_window, nanvl(rolling_sum, lit(None)) / window)


def is_above(price: Column, mean: Column) -> Column:
    """Check whether ``price`` is above ``mean`` by more than the floating-point tolerance."""
    return price - mean > mean * TIE_TOLERANCE


def is_below(price: Column, mean: Column) -> Column:
    """Check whether ``price`` is below ``mean`` by more than the floating-point tolerance."""
    return mean - price > mean * TIE_TOLERANCE


def regime(price_col: str, mean_col: str) -> Column:
    """Classify a price above its mean as bullish. Ties and nulls are conservatively bearish."""
    return when(is_above(col(price_col), col(mean_col)), BULLISH).otherwise(BEARISH)


def _build_regime_timeline(series: DataFrame, lookahead: int = 0) -> Timeline:
    timeline = Timeline.of(
        series, lookback=TREND_WINDOW, lookahead=lookahead, costly=True
    )
    return (
        timeline.add(
            sma_7=strict_mean(timeline, TREND_WINDOW), last_price=timeline.lag("price")
        )
        .add(to_regime=regime("price", "sma_7"))
        .add(from_regime=coalesce(timeline.lag("to_regime"), lit(NO_REGIME)))
    )


def price_features(series: DataFrame) -> DataFrame:
    """Build the price feature table with its 7-row SMA. ``series`` must include ``volume``."""
    features = _build_regime_timeline(series).to_frame()
    return features.withColumn("date", col("timestamp")).select(PRICE_FEATURES.names)


def compute_strict_sma(series: DataFrame, window: int) -> DataFrame:
    """Add ``sma``, the ``strict_mean`` over the last ``window`` rows."""
    timeline = Timeline.of(series, lookback=window - 1, costly=True)
    return timeline.add(sma=strict_mean(timeline, window)).to_frame()


def compute_daily_returns(series: DataFrame) -> DataFrame:
    """Add ``daily_return``, the fractional price change from the previous row."""
    timeline = Timeline.of(series, lookback=1, costly=True)
    return timeline.add(
        daily_return=col("price") / timeline.lag("price") - 1
    ).to_frame()


def compute_latest_sma(
    series: DataFrame, window: int, output_col: str = "sma"
) -> DataFrame:
    """Return each ticker's latest row with its strict SMA, aggregating at most ``window`` rows."""
    return (
        get_top_n_per_key(series, ["ticker"], ["timestamp"], window, "_age")
        .groupBy("ticker")
        .agg(
            F.max("timestamp").alias("timestamp"),
            max_by("price", "timestamp").alias("price"),
            when(count("price") == window, avg("price")).alias(output_col),
        )
    )


def _with_regime_and_action(df: DataFrame) -> DataFrame:
    """Add ``regime`` and ``action``, derived from the ``price`` and ``sma_7`` columns."""
    action = when(col("regime") == BULLISH, ACTION_BY_REGIME[BULLISH]).otherwise(
        ACTION_BY_REGIME[BEARISH]
    )
    return df.withColumn("regime", regime("price", "sma_7")).withColumn(
        "action", action
    )


def compute_current_regimes(series: DataFrame) -> DataFrame:
    """Return the regime and recommended action for each ticker's latest row."""
    return _with_regime_and_action(compute_latest_sma(series, TREND_WINDOW, "sma_7"))


def get_regimes_from_features(features: DataFrame) -> DataFrame:
    """Like ``compute_current_regimes``, but use stored SMAs and add each ticker's row count."""
    latest_features = features.groupBy("ticker").agg(
        *(
            max_by(name, "timestamp").alias(name)
            for name in ("timestamp", "price", "sma_7")
        ),
        count("*").alias("series_rows"),
    )
    regimes = _with_regime_and_action(latest_features)
    return regimes.select(*BAR_KEY, "price", "sma_7", "regime", "action", "series_rows")


def detect_regime_changes(current: DataFrame, previous: DataFrame) -> DataFrame:
    """Return alerts for tickers whose ``current`` regime differs from the ``previous`` one."""
    previous_regimes = previous.select("ticker", col("regime").alias("from_regime"))
    return (
        current.withColumnRenamed("regime", "to_regime")
        .join(previous_regimes, "ticker", "left")
        .fillna({"from_regime": NO_REGIME})
        .where(col("from_regime") != col("to_regime"))
        .select(REGIME_ALERTS.names)
    )


def build_regime_alerts(series: DataFrame) -> DataFrame:
    """Return the rows where the regime changes, with ``sma_7`` and the old and new regimes."""
    transitions = _build_regime_timeline(series).where(
        col("from_regime") != col("to_regime")
    )
    return transitions.to_frame().select(
        *series.columns, "sma_7", "from_regime", "to_regime"
    )


def compute_regime_periods(series: DataFrame) -> DataFrame:
    """Return each regime transition, the time of the next one, and the duration in rows."""
    timeline = _build_regime_timeline(series, lookahead=1)
    is_transition = col("from_regime") != col("to_regime")
    transition = when(is_transition, struct("timestamp", "from_regime", "to_regime"))
    return (
        timeline.add(_next_time=timeline.lead("timestamp"))
        .carry(_flip=latest(transition))
        .to_frame()
        .groupBy("ticker", "_flip")
        .agg(
            max_by("_next_time", "timestamp").alias("next_flip_at"),
            count("*").alias("rows_held"),
        )
        .select("ticker", "_flip.*", "next_flip_at", "rows_held")
    )


def compute_market_breadth(series: DataFrame) -> DataFrame:
    """Count the bullish, advancing and declining tickers per day."""
    rated_count = count("sma_7")
    bullish_count = count_if(col("to_regime") == BULLISH)
    return (
        _build_regime_timeline(series)
        .to_frame()
        .groupBy("timestamp")
        .agg(
            count("*").alias("tickers"),
            rated_count.alias("rated"),
            bullish_count.alias("bullish"),
            try_divide(bullish_count, rated_count).alias("bullish_share"),
            count_if(col("price") > col("last_price")).alias("advancing"),
            count_if(col("price") < col("last_price")).alias("declining"),
        )
    )


def reconcile_closes(bars: DataFrame, series: DataFrame) -> DataFrame:
    """Compare the close of each day's last bar with the vendor's close for that day."""
    bar_close = col("bar_close")
    vendor_price = col("vendor_price")
    vendor_closes = series.groupBy(
        "ticker", utc_date("timestamp").alias("bar_date")
    ).agg(max_by("price", "timestamp").alias("vendor_price"))
    status = when(vendor_price.isNull(), "no_vendor_price").when(
        bar_close == vendor_price, "equal"
    )
    return (
        aggregate_daily_bars(bars)
        .select("ticker", "bar_date", col("close").alias("bar_close"))
        .join(vendor_closes, ["ticker", "bar_date"], "left")
        .withColumn("diff_pct", percent_change(vendor_price, bar_close))
        .withColumn("status", status.otherwise("differs"))
    )

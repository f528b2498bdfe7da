"""Long-or-flat backtests for all tickers at once.

Backtests use column expressions instead of iterating over rows. A strategy gives each row a
*target position* (1 long, 0 flat, null for no change), the position is that target forward-filled,
and the balance is a cumulative product of per-row growth factors.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    inline,
    lit,
    max_by,
    min_by,
    product,
    signum,
    struct,
    when,
)

from barwright.functions.times import utc_quarter
from barwright.operators.prices import is_above, is_below, strict_mean
from barwright.operators.signals import BUY, SELL, build_signal_timeline
from barwright.operators.timeline import (
    Timeline,
    earliest,
    highest,
    latest,
    running_product,
)
from barwright.schemas import BAR_KEY, VOTES

SWEEP_WINDOWS = (7, 20, 50, 200)
FORWARD_HORIZONS = (1, 6, 24)

# Balances within this relative tolerance count as a tie, which goes to the shorter window.
BALANCE_TOLERANCE = 1e-9


@dataclass(frozen=True)
class BacktestConfig:
    """A backtest's starting balance and its fee per entry or exit, as a fraction of the balance."""

    balance: float = 10_000.0
    fee_rate: float = 0.001


DEFAULT_BACKTEST_CONFIG = BacktestConfig()


def buy_and_hold(
    price_col: str, config: BacktestConfig = DEFAULT_BACKTEST_CONFIG
) -> Column:
    """Aggregate to the balance from holding between the first and last non-null price, without fees."""
    priced_at = when(col(price_col).isNotNull(), col("timestamp"))
    return config.balance * max_by(price_col, priced_at) / min_by(price_col, priced_at)


def buy_and_hold_results(
    prices: DataFrame, config: BacktestConfig = DEFAULT_BACKTEST_CONFIG
) -> DataFrame:
    """Return each ticker's ``buy_and_hold`` balance, the benchmark for every strategy."""
    return prices.groupBy("ticker").agg(
        buy_and_hold("price", config).alias("buy_and_hold")
    )


def _simulate_positions(
    timeline: Timeline,
    prev_position: Column,
    target_position: Column,
    price_ratio: Column,
    config: BacktestConfig,
) -> Timeline:
    """Add ``position``, ``traded``, the price ``move`` while long and the balance's ``growth``.

    ``prev_position`` is the last non-null target position before a row, and ``price_ratio`` is the
    row's price divided by the previous price.
    """
    was_long = coalesce(prev_position, lit(0))
    traded = col("traded")
    return (
        timeline.add(position=coalesce(target_position, was_long))
        .add(
            traded=col("position") != was_long,
            move=coalesce(when(was_long == 1, price_ratio), lit(1.0)),
        )
        .add(growth=col("move") * when(traded, 1 - config.fee_rate).otherwise(1.0))
    )


def _apply_trend_rule(
    prices: DataFrame, windows: Sequence[int], config: BacktestConfig
) -> Timeline:
    """Simulate going long above the strict SMA and flat below it, once for each window size.

    Rows without an SMA are kept, with no target position and no balance change, so that short
    series still produce a result. The first row with an SMA is always flat.
    """
    windows = sorted(set(windows))
    if not windows or windows[0] < 1:
        raise ValueError("give at least one window, each of one row or more")
    timeline = Timeline.of(prices, lookback=windows[-1] - 1, costly=True)
    sma_cols = {f"_mean_{size}": strict_mean(timeline, size) for size in windows}
    timeline = timeline.add(**sma_cols).keep("price", *sma_cols)
    variants = [
        struct(lit(size).alias("window_size"), col(f"_mean_{size}").alias("sma"))
        for size in windows
    ]
    price = col("price")
    sma = col("sma")
    prev_price = col("_previous")
    above = is_above(price, sma)
    below = is_below(price, sma)
    timestamp = col("timestamp")
    tested_price = when(sma.isNotNull(), price)
    # These four columns are independent, so a sliced series is summarised once for all of them.
    timeline = timeline.fan_out("window_size", variants).carry(
        _previous=latest(tested_price).before(),
        _first_at=earliest(when(sma.isNotNull(), timestamp)).before(),
        _above_at=latest(when(above, timestamp)).before(),
        _below_at=latest(when(below, timestamp)).before(),
    )
    prev_position = (col("_above_at") > greatest("_first_at", "_below_at")).cast("int")
    target_position = when(above & prev_price.isNotNull(), 1).when(below, 0)
    return _simulate_positions(
        timeline, prev_position, target_position, tested_price / prev_price, config
    )


def _outcome(config: BacktestConfig) -> list[Column]:
    return [
        (config.balance * product("growth")).alias("ending_balance"),
        count_if("traded").alias("trades"),
    ]


def window_sweep(
    prices: DataFrame,
    windows: Sequence[int] = SWEEP_WINDOWS,
    config: BacktestConfig = DEFAULT_BACKTEST_CONFIG,
) -> DataFrame:
    """Return the trend rule's ending balance, trade count and benchmark per ticker and window."""
    return (
        _apply_trend_rule(prices, windows, config)
        .to_frame()
        .groupBy("ticker", "window_size")
        .agg(*_outcome(config), buy_and_hold("price", config).alias("buy_and_hold"))
    )


def equity_curve(
    prices: DataFrame,
    window: int = 20,
    config: BacktestConfig = DEFAULT_BACKTEST_CONFIG,
) -> DataFrame:
    """Return the trend rule's position and balance for every row that has an SMA."""
    return (
        _apply_trend_rule(prices, [window], config)
        .where(col("sma").isNotNull())
        .carry(_grown=running_product(col("growth")))
        .add(balance=config.balance * col("_grown"))
        .to_frame()
        .select(*BAR_KEY, "price", "sma", "position", "traded", "balance")
    )


def sweep_risk(
    prices: DataFrame,
    windows: Sequence[int] = SWEEP_WINDOWS,
    config: BacktestConfig = DEFAULT_BACKTEST_CONFIG,
) -> DataFrame:
    """Return time in the market, maximum drawdown and fees paid per ticker and window."""
    opening_balance = config.balance * coalesce("_grown", lit(1.0))
    fee = when(
        col("traded"), opening_balance * col("move") * config.fee_rate
    ).otherwise(0.0)
    return (
        _apply_trend_rule(prices, windows, config)
        .carry(_grown=running_product(col("growth")).before())
        .add(balance=opening_balance * col("growth"))
        .carry(peak=highest(col("balance")))
        .to_frame()
        .groupBy("ticker", "window_size")
        .agg(
            count("sma").alias("tested_rows"),
            count(when(col("position") == 1, col("sma"))).alias("long_rows"),
            F.max(1 - col("balance") / col("peak")).alias("max_drawdown"),
            F.sum(fee).alias("fees_paid"),
        )
    )


def select_best_window(
    candidates: DataFrame, keys: Sequence[str], balance_col: str
) -> DataFrame:
    """Given one row per window, keep each key's shortest window that ties for the highest balance."""
    key_window = Window.partitionBy(*keys)
    ties_best = col(balance_col) >= F.max(balance_col).over(key_window) * (
        1 - BALANCE_TOLERANCE
    )
    return (
        candidates.withColumn("_tying", when(ties_best, col("window_size")))
        .withColumn("_shortest", F.min("_tying").over(key_window))
        .where(col("window_size") == col("_shortest"))
        .drop("_tying", "_shortest")
    )


def walk_forward(
    prices: DataFrame,
    windows: Sequence[int] = SWEEP_WINDOWS,
    config: BacktestConfig = DEFAULT_BACKTEST_CONFIG,
) -> DataFrame:
    """Return the best window so far and its out-of-sample growth, per ticker and quarter."""
    quarter = utc_quarter("timestamp").alias("quarter_start")
    # There is one row per quarter, so each window partition stays small even for a long series.
    prior_quarters = (
        Window.partitionBy("ticker", "window_size")
        .orderBy("quarter_start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    quarterly_results = (
        _apply_trend_rule(prices, windows, config)
        .to_frame()
        .groupBy("ticker", "window_size", quarter)
        .agg(product("growth").alias("growth"))
        .withColumn(
            "past_balance", config.balance * product("growth").over(prior_quarters)
        )
        .where(col("past_balance").isNotNull())
    )
    return select_best_window(
        quarterly_results, ["ticker", "quarter_start"], "past_balance"
    ).select(
        "ticker",
        "quarter_start",
        col("window_size").alias("chosen_window"),
        "past_balance",
        "growth",
    )


def signal_backtest(
    bars: DataFrame, config: BacktestConfig = DEFAULT_BACKTEST_CONFIG
) -> DataFrame:
    """Backtest entering on BUY and exiting on SELL per ticker, with a buy-and-hold benchmark."""
    timeline = build_signal_timeline(bars).keep("close", "signal_composite")
    label = col("signal_composite")
    target_position = when(label == BUY, 1).when(label == SELL, 0)
    timeline = timeline.add(_ratio=col("close") / timeline.lag("close")).carry(
        _held=latest(target_position).before()
    )
    return (
        _simulate_positions(
            timeline, col("_held"), target_position, col("_ratio"), config
        )
        .to_frame()
        .groupBy("ticker")
        .agg(
            *_outcome(config),
            (max_by("position", "timestamp") == 1).alias("is_long"),
            buy_and_hold("close", config).alias("buy_and_hold"),
        )
    )


def forward_returns(
    bars: DataFrame, horizons: Sequence[int] = FORWARD_HORIZONS
) -> DataFrame:
    """Compute the mean forward return and hit rate per rule, vote and horizon across all tickers."""
    timeline = build_signal_timeline(bars, lookahead=max(horizons))
    label = col("signal_composite")
    votes = {name.removeprefix("signal_"): col(name).cast("int") for name in VOTES}
    votes["composite"] = when(label == BUY, 1).when(label == SELL, -1)
    vote_structs = [
        struct(lit(rule).alias("rule"), v.alias("vote")) for rule, v in votes.items()
    ]
    return_structs = [
        struct(
            lit(horizon).alias("horizon"),
            (col(f"_close_{horizon}") / col("close") - 1).alias("change"),
        )
        for horizon in horizons
    ]
    return (
        timeline.add(
            **{
                f"_close_{horizon}": timeline.lead("close", horizon)
                for horizon in horizons
            }
        )
        .to_frame()
        .select("*", inline(array(*vote_structs)))
        .where(col("vote") != 0)
        .select("rule", "vote", inline(array(*return_structs)))
        .where(col("change").isNotNull())
        .groupBy("rule", "vote", "horizon")
        .agg(
            count("*").alias("signals"),
            avg("change").alias("mean_return"),
            avg((signum("change") == col("vote")).cast("double")).alias("hit_rate"),
        )
    )

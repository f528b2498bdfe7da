"""Derive the trading decisions of long-only accounts that do not depend on shared cash.

Within a run, a ticker's signals apply BUY before SELL and lowest price first, so only the lowest
priced signal on each side can trade. The feed is therefore aggregated to *orders*, one per account,
ticker and run, before any sequential processing; duplicate signals then only need to be counted.
"""

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    inline,
    lit,
    struct,
    upper,
    when,
)

from barwright.functions.numbers import round_half_up
from barwright.operators.keyed import skew_aware_join, number_duplicates
from barwright.operators.signals import BUY, HOLD, SELL
from barwright.operators.timeline import (
    Timeline,
    earliest,
    running_product,
    total,
    next_value,
)

# Possible outcomes of a signal.
ENTRY, EXIT = "entry", "exit"
INVALID = "invalid_price_or_ticker"
IS_HOLD = "signal_is_hold"
ALREADY_HOLDING = "already_holding"
INSUFFICIENT_CASH = "insufficient_cash"
NO_POSITION = "no_position_to_sell"
SKIP_REASONS = (INVALID, IS_HOLD, ALREADY_HOLDING, INSUFFICIENT_CASH, NO_POSITION)
# A trading book also skips trades that would overflow its log, and runs superseded by a newer one.
UNSTORABLE = "amount_out_of_range"
SUPERSEDED = "superseded"

HOLDING_KEY = ("session_id", "ticker")


@dataclass(frozen=True)
class SizingPolicy:
    """An account's starting cash, the fraction of cash spent per entry, and the minimum spend."""

    starting_cash: Decimal = Decimal(100_000)
    stake: Decimal = Decimal("0.1")
    min_spend: Decimal = Decimal(1)


DEFAULT_SIZING_POLICY = SizingPolicy()


def normalize(feed: DataFrame) -> DataFrame:
    """Upper-case ticker and label, defaulting a null ticker to empty and a null label to HOLD."""
    return feed.select(
        "session_id",
        "run_at",
        coalesce(upper("ticker"), lit("")).alias("ticker"),
        coalesce(upper("signal_composite"), lit(HOLD)).alias("label"),
        "close",
    )


def is_valid() -> Column:
    """Return whether a normalized signal has a ticker and a positive price; never null."""
    return expr("(ticker <> '' AND close > 0) IS TRUE")


def validate(signals: DataFrame) -> DataFrame:
    """Add a rejection ``reason`` to each normalized signal; null if the signal is valid."""
    return signals.withColumn("reason", when(~is_valid(), INVALID))


def get_latest_runs(feed: DataFrame) -> DataFrame:
    """Return the signals from each account's latest run."""
    latest_runs = feed.groupBy("session_id").agg(F.max("run_at").alias("run_at"))
    return skew_aware_join(feed, latest_runs, ["session_id", "run_at"], "left_semi")


def aggregate_signals(signals: DataFrame, *extra_cols: str) -> DataFrame:
    """Compute the ``buy_at`` and ``sell_at`` prices and signal counts per account, ticker and run.

    ``extra_cols`` names additional columns to keep, which must be constant within each group.
    """
    is_buy, is_sell = (is_valid() & (col("label") == label) for label in (BUY, SELL))
    return signals.groupBy(*HOLDING_KEY, "run_at", *extra_cols).agg(
        F.min(when(is_buy, col("close"))).alias("buy_at"),
        F.min(when(is_sell, col("close"))).alias("sell_at"),
        count_if(is_buy).alias("buys"),
        count_if(is_sell).alias("sells"),
        count_if(~is_valid()).alias(INVALID),
        count("*").alias("signals"),
    )


def decision(label: Column, is_held: Column) -> Column:
    """Map a label to its outcome for a long-only account, given whether it holds the ticker."""
    return (
        when(label == BUY, when(is_held, ALREADY_HOLDING).otherwise(ENTRY))
        .when(label == SELL, when(is_held, EXIT).otherwise(NO_POSITION))
        .otherwise(IS_HOLD)
    )


def _find_position_changes(signals: DataFrame) -> Timeline:
    """Find orders that enter, exit or do both, nulling the price of a side that does not execute.

    An order leaves the account long exactly when it has no SELL, so one row of lookback is enough.
    """
    orders = aggregate_signals(signals.where(is_valid() & col("label").isin(BUY, SELL)))
    timeline = Timeline.of(orders, HOLDING_KEY, "run_at", lookback=1, costly=True)
    buy_price = col("buy_at")
    sell_price = col("sell_at")
    was_long = col("_was_long")
    return (
        timeline.add(_was_long=coalesce(timeline.lag(sell_price.isNull()), lit(False)))
        .add(
            buy_at=when(~was_long, buy_price),
            sell_at=when(was_long | buy_price.isNotNull(), sell_price),
        )
        .where(buy_price.isNotNull() | sell_price.isNotNull())
    )


def assign_outcomes(signals: DataFrame) -> DataFrame:
    """Add an ``outcome`` to every normalized signal, assuming each account starts flat."""
    sides = [
        struct(lit(label).alias("label"), col(price_col).alias("close"))
        for label, price_col in ((BUY, "buy_at"), (SELL, "sell_at"))
    ]
    executed_signals = (
        _find_position_changes(signals)
        .to_frame()
        .select(*HOLDING_KEY, "run_at", inline(array(*sides)))
        .withColumns({"_copy": lit(1).cast("bigint"), "_acts": lit(True)})
    )
    # The ticker was held if a BUY did not execute or a SELL did.
    is_held = (col("label") == SELL) == col("_acts").isNotNull()
    outcome = when(is_valid(), decision(col("label"), is_held)).otherwise(INVALID)
    return (
        number_duplicates(signals, "_copy")
        .join(executed_signals, [*signals.columns, "_copy"], "left")
        .select(*signals.columns, outcome.alias("outcome"))
    )


def size_pooled_entries(
    signals: DataFrame, policy: SizingPolicy = DEFAULT_SIZING_POLICY
) -> DataFrame:
    """Size every entry and attach its exit, allocating an equal cash pool to each ticker.

    A round trip multiplies its pool by a factor that depends only on the two prices, so the cash
    before an entry is a running product. A pool that cannot afford an entry never changes again.
    """
    stake = float(policy.stake)
    min_spend = float(policy.min_spend)
    cash_pools = (
        signals.where(is_valid())
        .groupBy("session_id")
        .agg((float(policy.starting_cash) / count_distinct("ticker")).alias("_pool"))
    )
    exit_struct = struct(
        col("run_at").alias("exit_at"), col("sell_at").alias("exit_price")
    )
    growth_factor = 1 - stake + stake * col("_sale.exit_price") / col("buy_at")
    timeline = (
        _find_position_changes(signals)
        .carry(_next=next_value(exit_struct))
        .where(col("buy_at").isNotNull())
        .add(
            _sale=when(col("sell_at").isNotNull(), exit_struct).otherwise(col("_next"))
        )
        .carry(entry_no=total(lit(1)), _grown=running_product(growth_factor).before())
    )
    cash = col("_cash")
    is_filled = col("_stuck_at").isNull()
    return (
        timeline.with_rows(skew_aware_join(timeline.rows, cash_pools, ["session_id"]))
        .add(_cash=col("_pool") * coalesce("_grown", lit(1.0)))
        .carry(_stuck_at=earliest(when(cash * stake < min_spend, cash)))
        .add(spend=when(is_filled, cash * stake).otherwise(0.0))
        .to_frame()
        .select(
            *HOLDING_KEY,
            "entry_no",
            "run_at",
            col("buy_at").alias("price"),
            coalesce("_stuck_at", cash).alias("cash_before"),
            "spend",
            (col("spend") / col("buy_at")).alias("quantity"),
            when(is_filled, "filled").otherwise(INSUFFICIENT_CASH).alias("status"),
            "_sale.*",
        )
    )


def compute_round_trips(entries: DataFrame) -> DataFrame:
    """Compute proceeds and P&L for the filled and closed entries from ``size_pooled_entries``."""
    proceeds = col("quantity") * col("exit_price")
    cost = col("quantity") * col("price")
    return entries.where(
        (col("status") == "filled") & col("exit_at").isNotNull()
    ).select(
        *HOLDING_KEY,
        "entry_no",
        col("run_at").alias("entry_at"),
        "exit_at",
        col("price").alias("entry_price"),
        "exit_price",
        "quantity",
        round_half_up(proceeds, 2).alias("proceeds"),
        round_half_up(proceeds - cost, 2).alias("pnl"),
        round_half_up((proceeds - cost) / cost * 100, 2).alias("pnl_pct"),
    )

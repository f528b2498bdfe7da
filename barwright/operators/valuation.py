"""Value positions, portfolios and trades at market prices."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_from_unix_date,
    date_sub,
    explode,
    inline,
    lead,
    lit,
    sequence,
    size,
    timestamp_micros,
    unix_date,
    unix_micros,
    upper,
    when,
)

from barwright.functions.numbers import percent_change, round_half_up
from barwright.functions.times import to_micros, utc_date
from barwright.operators.asof import as_of_join
from barwright.operators.bars import aggregate_daily_bars
from barwright.operators.decisions import (
    EXIT,
    HOLDING_KEY,
    DEFAULT_SIZING_POLICY,
    SizingPolicy,
    decision,
)
from barwright.operators.keyed import skew_aware_join
from barwright.operators.ledger import (
    cash_flow,
    deduplicate_trades,
    last_trade,
    money_sum,
)
from barwright.schemas import DOUBLE, LONG
from barwright.workspace import materialize


def _explode_positions(portfolios: DataFrame) -> DataFrame:
    positions = portfolios.select("session_id", inline("positions"))
    return positions.select(
        *HOLDING_KEY, col("qty").cast(DOUBLE), col("avg_cost").cast(DOUBLE)
    )


def mark_to_market(portfolios: DataFrame, prices: DataFrame) -> DataFrame:
    """Value each open position at its ticker's ``close`` in ``prices``, falling back to cost."""
    quantity = col("qty")
    mark_price = coalesce("close", "avg_cost")
    quotes = prices.select("ticker", "timestamp", "close")
    return skew_aware_join(_explode_positions(portfolios), quotes, ["ticker"]).select(
        *HOLDING_KEY,
        "qty",
        "avg_cost",
        mark_price.alias("mark_price"),
        col("timestamp").alias("priced_at"),
        (quantity * mark_price).alias("market_value"),
        (quantity * (mark_price - col("avg_cost"))).alias("unrealized_pnl"),
    )


def portfolio_summaries(
    portfolios: DataFrame,
    prices: DataFrame,
    policy: SizingPolicy = DEFAULT_SIZING_POLICY,
) -> DataFrame:
    """Return each portfolio's cash, total value and P&L since inception, rounded to the cent."""
    market_values = (
        mark_to_market(portfolios, prices)
        .groupBy("session_id")
        .agg(F.sum("market_value").alias("worth"))
    )
    total_value = col("cash").cast(DOUBLE) + coalesce("worth", lit(0.0))
    return portfolios.join(market_values, "session_id", "left").select(
        "session_id",
        F.round("cash", 2).cast(DOUBLE).alias("cash"),
        round_half_up(total_value, 2).alias("total_value"),
        round_half_up(total_value - float(policy.starting_cash), 2).alias("total_pnl"),
        size("positions").cast(LONG).alias("open_positions"),
        "total_trades",
    )


def advise_accounts(
    portfolios: DataFrame, feed: DataFrame, snapshot: DataFrame
) -> DataFrame:
    """Map the current signal to a decision for each ticker an account holds or gets signals for."""
    watchlist = feed.select("session_id", upper("ticker").alias("ticker")).where(
        "ticker <> ''"
    )
    account_tickers = _explode_positions(portfolios).join(
        watchlist.distinct(), list(HOLDING_KEY), "full"
    )
    label = col("signal_composite")
    is_held = col("qty").isNotNull()
    recommendation = when(label.isNull(), "no_signal").otherwise(
        decision(label, is_held)
    )
    pnl = col("qty") * (col("close") - col("avg_cost"))
    return skew_aware_join(
        account_tickers, snapshot.select("ticker", "close", label), ["ticker"]
    ).select(
        *HOLDING_KEY,
        "close",
        label,
        recommendation.alias("decision"),
        when(recommendation == EXIT, pnl).alias("pnl"),
    )


def check_trade_prices(
    trades: DataFrame, bars: DataFrame, bar_interval: timedelta = timedelta(hours=1)
) -> DataFrame:
    """Compute each trade price's percent deviation from the last bar close as of the trade time."""
    latest_bar_start = timestamp_micros(
        unix_micros("timestamp") - to_micros(bar_interval)
    )
    bar_columns = {"bar_timestamp": col("timestamp"), "bar_close": col("close")}
    deviation = percent_change(col("bar_close"), col("price").cast(DOUBLE))
    return as_of_join(trades, bars, latest_bar_start, bar_columns).select(
        "trade_id", "ticker", *bar_columns, deviation.alias("deviation_pct")
    )


def _with_end_date(
    changes: DataFrame, keys: Sequence[str], end_date: date
) -> DataFrame:
    """Add ``_until``, the inclusive end date of each row's validity period for its key.

    There is at most one row per key and date, so the number of calendar days bounds the window.
    """
    next_change_date = lead("value_date").over(
        Window.partitionBy(*keys).orderBy("value_date")
    )
    return changes.withColumn(
        "_until", coalesce(date_sub(next_change_date, 1), lit(end_date))
    )


def _explode_date_ranges(date_ranges: DataFrame) -> DataFrame:
    epoch_days = explode(sequence(unix_date("value_date"), unix_date("_until")))
    return (
        date_ranges.withColumn("value_date", epoch_days)
        .withColumn("value_date", date_from_unix_date("value_date"))
        .drop("_until")
    )


def compute_daily_account_values(
    trades: DataFrame,
    bars: DataFrame,
    end_date: date,
    policy: SizingPolicy = DEFAULT_SIZING_POLICY,
) -> DataFrame:
    """Compute each account's end-of-day cash and value from its first trade through ``end_date``.

    Cash, positions and prices are each aggregated to daily changes first, then forward-filled
    over the days with no change.
    """
    date_col = "value_date"
    in_range = col("value_date") <= lit(end_date)
    changes = materialize(
        deduplicate_trades(trades)
        .groupBy(*HOLDING_KEY, utc_date("timestamp").alias(date_col))
        .agg(money_sum(cash_flow()).alias("flow"), last_trade().alias("last"))
        .where(in_range)
        .select(
            *HOLDING_KEY, date_col, "flow", "last.action", "last.quantity", "last.price"
        )
    )
    cumulative_flow = F.sum("flow").over(
        Window.partitionBy("session_id").orderBy(date_col)
    )
    balances = (
        changes.groupBy("session_id", date_col)
        .agg(money_sum("flow").alias("flow"))
        .withColumn("cash", (cumulative_flow + lit(policy.starting_cash)).cast(DOUBLE))
    )
    closes = aggregate_daily_bars(bars).select(
        "ticker", col("bar_date").alias(date_col), "close"
    )
    traded_closes = closes.where(in_range).join(
        changes.select("ticker").distinct(), "ticker", "left_semi"
    )
    daily_prices = _explode_date_ranges(
        _with_end_date(traded_closes, ["ticker"], end_date)
    )
    daily_positions = _explode_date_ranges(
        _with_end_date(changes, HOLDING_KEY, end_date).where("action = 'BUY'")
    )
    market_value = col("quantity") * coalesce("close", "price")
    holdings = (
        skew_aware_join(daily_positions, daily_prices, ["ticker", date_col])
        .groupBy("session_id", date_col)
        .agg(count("*").alias("open_positions"), F.sum(market_value).alias("worth"))
    )
    return (
        _explode_date_ranges(_with_end_date(balances, ["session_id"], end_date))
        .join(holdings, ["session_id", date_col], "left")
        .fillna(0, ["open_positions", "worth"])
        .selectExpr(
            "session_id",
            date_col,
            "cash",
            "open_positions",
            "cash + worth AS total_value",
        )
    )

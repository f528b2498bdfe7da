"""Trade log accounting: deduplication, portfolios, reconciliation and totals. Amounts are exact.

To limit skew, trades are always pre-aggregated by account and ticker, so the per-account
aggregation receives at most one row for each ticker the account traded.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    grouping_id,
    lit,
    sort_array,
    struct,
    try_divide,
    unix_micros,
    when,
)

from barwright.functions.times import period_start
from barwright.operators.decisions import (
    HOLDING_KEY,
    DEFAULT_SIZING_POLICY,
    SizingPolicy,
)
from barwright.operators.keyed import skew_aware_join, get_top_n_per_key
from barwright.operators.signals import BUY, SELL
from barwright.schemas import AMOUNT, MONEY, MONEY_TOTAL, PORTFOLIOS, TRADE_LOG
from barwright.sources.frames import empty

# Default and maximum page size of the trade history.
HISTORY_LENGTH, MAX_HISTORY_LENGTH = 50, 100

# Trading runs hourly, so identical trades in the same clock hour are duplicates from a retried run.
_RETRY_KEY = (*HOLDING_KEY, "action", "quantity", "price", "_hour")


def cash_flow() -> Column:
    """Return a trade's signed cash flow: positive for a sell, negative otherwise."""
    return when(col("action") == SELL, col("notional")).otherwise(-col("notional"))


def realized_pnl() -> Column:
    """Return a trade's realized PnL, which is zero unless it is a sell."""
    return when(col("action") == SELL, col("pnl")).otherwise(lit(0).cast(MONEY))


def money_sum(amount: Column | str) -> Column:
    """Sum amounts exactly, as a decimal type narrow enough to add to cash without rounding."""
    return coalesce(F.sum(amount), lit(0)).cast(MONEY_TOTAL)


def _with_hour(trades: DataFrame) -> DataFrame:
    return trades.withColumn("_hour", period_start("timestamp", timedelta(hours=1)))


def _group_retries(trades: DataFrame) -> DataFrame:
    first_trade = F.min(struct("timestamp", "trade_id", "notional", "pnl"))
    return (
        _with_hour(trades)
        .groupBy(*_RETRY_KEY)
        .agg(first_trade.alias("_first"), count("*").alias("_copies"))
        .select(*_RETRY_KEY, "_first.*", "_copies")
    )


def deduplicate_trades(trades: DataFrame) -> DataFrame:
    """Remove retries, keeping the earliest of any identical trades in the same clock hour."""
    return _group_retries(trades).drop("_hour", "_copies")


def find_retried_trades(trades: DataFrame) -> DataFrame:
    """Return the rows that ``deduplicate_trades`` drops, with the cash error each would cause."""
    originals = (
        _group_retries(trades)
        .where(col("_copies") > 1)
        .selectExpr(*_RETRY_KEY, "trade_id AS original_id", "timestamp AS _original_at")
    )
    delay_seconds = (unix_micros("timestamp") - unix_micros("_original_at")) / 1e6
    return (
        skew_aware_join(_with_hour(trades), originals, _RETRY_KEY, "inner")
        .where(col("trade_id") != col("original_id"))
        .select(
            "trade_id",
            "original_id",
            *HOLDING_KEY,
            delay_seconds.alias("delay_seconds"),
            cash_flow().alias("cash_error"),
        )
    )


def last_trade() -> Column:
    """Aggregate a group to its latest trade, which alone determines whether a position is open."""
    return F.max(struct("timestamp", "trade_id", "action", "quantity", "price"))


def _aggregate_holdings(portfolios: DataFrame, trades: DataFrame) -> DataFrame:
    """Return the ``saved`` and ``logged`` positions and the trade totals per account and ticker."""
    latest_trade = col("_last")
    position = struct(
        "ticker",
        latest_trade["quantity"].alias("qty"),
        latest_trade["price"].alias("avg_cost"),
    )
    logged_holdings = (
        trades.groupBy(*HOLDING_KEY)
        .agg(
            count("*").alias("trades"),
            F.sum(cash_flow()).alias("flow"),
            F.min("timestamp").alias("first_at"),
            last_trade().alias("_last"),
        )
        .withColumns(
            {
                "logged": when(latest_trade["action"] == BUY, position),
                "last_at": latest_trade.timestamp,
            }
        )
    )
    saved_holdings = portfolios.select(
        "session_id", explode("positions").alias("saved")
    )
    return saved_holdings.withColumn("ticker", col("saved.ticker")).join(
        logged_holdings, list(HOLDING_KEY), "full"
    )


def _apply_trades(
    portfolios: DataFrame, trades: DataFrame, policy: SizingPolicy
) -> DataFrame:
    """Apply ``trades`` to ``portfolios``, creating any missing accounts."""
    position = when(col("trades").isNull(), col("saved")).otherwise(col("logged"))
    account_changes = (
        _aggregate_holdings(portfolios, trades)
        .groupBy("session_id")
        .agg(
            sort_array(collect_list(position)).alias("held"),
            money_sum("flow").alias("flow"),
            F.sum("trades").alias("replayed"),
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
        )
    )
    cash = coalesce("cash", lit(policy.starting_cash).cast(AMOUNT)) + col("flow")
    return (
        portfolios.join(account_changes, "session_id", "full")
        .fillna(0, ["flow", "replayed", "total_trades"])
        .select(
            "session_id",
            cash.cast(AMOUNT).alias("cash"),
            coalesce("held", array()).alias("positions"),
            (col("total_trades") + col("replayed")).alias("total_trades"),
            coalesce("created_at", "first_at").alias("created_at"),
            coalesce("last_at", "updated_at").alias("updated_at"),
            "replayed",
        )
    )


def rebuild_portfolios(
    trades: DataFrame, accounts: DataFrame, policy: SizingPolicy = DEFAULT_SIZING_POLICY
) -> DataFrame:
    """Rebuild portfolios from the trade log; ``accounts`` adds unique IDs that may have no trades.

    ``created_at`` and ``updated_at`` are the timestamps of the first and last deduplicated trades.
    """
    initial_portfolios = empty(trades.sparkSession, PORTFOLIOS).unionByName(
        accounts.select("session_id"), allowMissingColumns=True
    )
    return _apply_trades(initial_portfolios, deduplicate_trades(trades), policy)


def recover_portfolios(
    backup: DataFrame, trades: DataFrame, policy: SizingPolicy = DEFAULT_SIZING_POLICY
) -> DataFrame:
    """Recover portfolios from a backup by replaying the trades logged after each was saved.

    ``updated_at`` advances to the last trade applied, which makes recovery idempotent.
    """
    snapshot_times = backup.select("session_id", "updated_at")
    trades_to_replay = skew_aware_join(
        deduplicate_trades(trades), snapshot_times, ["session_id"]
    ).where(col("updated_at").isNull() | (col("timestamp") > col("updated_at")))
    return _apply_trades(backup, trades_to_replay, policy)


def reconcile(
    portfolios: DataFrame,
    trades: DataFrame,
    policy: SizingPolicy = DEFAULT_SIZING_POLICY,
) -> DataFrame:
    """Reconcile each portfolio with the raw log up to ``updated_at``, within one cent per trade."""
    snapshot_times = portfolios.select("session_id", "updated_at")
    trades_as_of_snapshot = skew_aware_join(
        trades, snapshot_times, ["session_id"], "inner"
    ).where(col("timestamp") <= col("updated_at"))
    log_totals = (
        _aggregate_holdings(portfolios, trades_as_of_snapshot)
        .groupBy("session_id")
        .agg(
            F.sum("trades").alias("logged_trades"),
            money_sum("flow").alias("flow"),
            count_if(~col("saved").eqNullSafe(col("logged"))).alias(
                "positions_differing"
            ),
        )
    )
    cash_diff = col("cash") - lit(policy.starting_cash).cast(MONEY) - col("flow")
    counts_match = expr("trades_diff = 0 AND positions_differing = 0")
    return (
        portfolios.join(log_totals, "session_id", "left")
        .fillna(0, ["logged_trades", "flow", "positions_differing"])
        .select(
            "session_id",
            "logged_trades",
            (col("total_trades") - col("logged_trades")).alias("trades_diff"),
            cash_diff.cast(AMOUNT).alias("cash_diff"),
            "positions_differing",
        )
        .withColumn(
            "consistent", counts_match & expr("abs(cash_diff) <= 0.01 * logged_trades")
        )
    )


def compute_profit_rollup(trades: DataFrame) -> DataFrame:
    """Compute turnover, realized PnL and win rate by account, by ticker, by both and overall."""
    is_exit = col("action") == SELL
    # Pre-aggregate by account and ticker so the cube expands these rows instead of the whole log.
    holding_totals = (
        deduplicate_trades(trades)
        .groupBy(*HOLDING_KEY)
        .agg(
            count("*").alias("trades"),
            money_sum("notional").alias("turnover"),
            count_if(is_exit).alias("exits"),
            money_sum(realized_pnl()).alias("realized_pnl"),
            count_if(realized_pnl() > 0).alias("wins"),
        )
    )
    level = lit(["account_ticker", "account", "ticker", "all"])[grouping_id()]
    totals = holding_totals.cube(*HOLDING_KEY).agg(
        level.alias("level"),
        F.sum("trades").alias("trades"),
        money_sum("turnover").alias("turnover"),
        F.sum("exits").alias("exits"),
        money_sum("realized_pnl").alias("realized_pnl"),
        F.sum("wins").alias("wins"),
    )
    return totals.where(col("trades") > 0).select(
        "level", *holding_totals.columns, try_divide("wins", "exits").alias("win_rate")
    )


def compute_updated_totals(
    totals: DataFrame,
    existing_trades: DataFrame,
    new_trades: DataFrame,
    policy: SizingPolicy = DEFAULT_SIZING_POLICY,
) -> DataFrame:
    """Return the updated ``totals`` for the accounts in ``new_trades``.

    ``existing_trades`` must contain the trades already counted in the same hours. A late-arriving
    original can replace a retry among them, so they are retracted from the totals and reapplied
    together with the new trades.
    """

    def compute_deltas(trades: DataFrame, sign: int) -> DataFrame:
        return deduplicate_trades(trades).select(
            "session_id",
            (sign * cash_flow()).cast(MONEY_TOTAL).alias("cash"),
            lit(sign).cast("long").alias("total_trades"),
            (sign * realized_pnl()).cast(MONEY_TOTAL).alias("realized_pnl"),
        )

    starting_cash = lit(policy.starting_cash).cast(MONEY_TOTAL)
    deltas = (
        totals.withColumn("cash", (col("cash") - starting_cash).cast(MONEY_TOTAL))
        .unionByName(compute_deltas(existing_trades, -1))
        .unionByName(compute_deltas(existing_trades.unionByName(new_trades), 1))
    )
    updated_totals = deltas.groupBy("session_id").agg(
        (money_sum("cash") + starting_cash).cast(MONEY_TOTAL).alias("cash"),
        F.sum("total_trades").alias("total_trades"),
        money_sum("realized_pnl").alias("realized_pnl"),
    )
    return updated_totals.join(
        new_trades.select("session_id").distinct(), "session_id", "left_semi"
    )


def get_latest_trades(trades: DataFrame, limit: int) -> DataFrame:
    """Return the latest ``limit`` trades for each account, ranked from 1."""
    if limit < 1:
        raise ValueError("limit must be at least 1")
    latest_trades = get_top_n_per_key(
        trades, ["session_id"], ["timestamp", "trade_id"], limit, "trade_rank"
    )
    return latest_trades.select(
        "trade_id", "session_id", "trade_rank", *TRADE_LOG.names[2:]
    )


def get_recent_trades_page(trades: DataFrame, limit: int = HISTORY_LENGTH) -> DataFrame:
    """Return one page of ``get_latest_trades`` for display, capped at 100 trades per account."""
    return get_latest_trades(trades, min(limit, MAX_HISTORY_LENGTH))

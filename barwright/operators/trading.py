"""Build trade requests for the cash recurrence, then settle accounts and report on its fills."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    explode,
    first,
    format_string,
    greatest,
    inline,
    isnull,
    lit,
    map_from_arrays,
    map_values,
    map_zip_with,
    max_by,
    size,
    sort_array,
    struct,
    transform,
    unix_micros,
    when,
)
from pyspark.sql.types import ArrayType

from barwright.operators import decisions
from barwright.operators.decisions import (
    HOLDING_KEY,
    INSUFFICIENT_CASH,
    INVALID,
    SUPERSEDED,
    UNSTORABLE,
    DEFAULT_SIZING_POLICY,
    SizingPolicy,
    is_valid,
)
from barwright.operators.keyed import get_top_row_per_key, skew_aware_join
from barwright.operators.signals import BUY, SELL
from barwright.operators.timeline import Timeline, latest
from barwright.schemas import (
    AMOUNT,
    DOUBLE,
    LONG,
    MONEY,
    POSITION,
    TEXT,
    TIMESTAMP,
    TRADE_LOG,
    build_schema,
)
from barwright.workspace import materialize

# The portfolio schema plus the state needed to resume: unrounded amounts and high-water marks.
ACCOUNTS = build_schema(
    session_id=TEXT,
    cash=AMOUNT,
    positions=ArrayType(build_schema(POSITION, exact_cost=TEXT)),
    total_trades=LONG,
    created_at=TIMESTAMP,
    updated_at=TIMESTAMP,
    exact_cash=TEXT,
    last_seq=LONG,
    last_run_at=TIMESTAMP,
    last_run_tickers=ArrayType(TEXT),
)

# The trade log schema plus a per-account sequence number and unrounded amounts.
BOOKED_TRADES = build_schema(
    TRADE_LOG, seq=LONG, exact_price=DOUBLE, exact_pnl=DOUBLE, cash_after=DOUBLE
)

_RUN_KEY = ["session_id", "run_at"]


def _is_trade_fill() -> Column:
    return col("seq").isNotNull()


def _map_by_ticker(entries: str) -> Column:
    """Convert an array of structs to a map keyed by ticker, treating a null array as empty."""
    entries = coalesce(entries, array())
    return map_from_arrays(entries["ticker"], entries)


def initialize_accounts(portfolios: DataFrame) -> DataFrame:
    """Convert saved portfolios to accounts with no executed runs."""
    return portfolios.withColumns(
        {
            "positions": transform(
                "positions",
                lambda p: p.withField("exact_cost", p["avg_cost"].cast(TEXT)),
            ),
            "exact_cash": col("cash").cast(TEXT),
            "last_seq": lit(0).cast(LONG),
            "last_run_at": lit(None).cast(TIMESTAMP),
            "last_run_tickers": array().cast(ArrayType(TEXT)),
        }
    )


def build_pending_requests(
    feed: DataFrame,
    accounts: DataFrame,
    policy: SizingPolicy = DEFAULT_SIZING_POLICY,
    newest_run_filter: Column | None = None,
) -> DataFrame:
    """Aggregate unprocessed signals into requests and attach each account's starting state.

    If ``newest_run_filter`` is set, only matching signals from an account's newest run are to be
    executed. If any match, signals from the account's older runs count as ``SUPERSEDED``. A fully
    superseded run is collapsed to one row with a null ticker.
    """
    run_at = col("run_at")
    newest_run = col("newest_run")
    last_run_at = col("last_run_at")
    matches_filter = lit(True) if newest_run_filter is None else newest_run_filter
    is_superseded = lit(False) if newest_run_filter is None else run_at < newest_run
    signals = decisions.normalize(feed)
    account_state = (
        signals.groupBy("session_id")
        .agg(
            F.max(run_at).alias("newest_run"),
            F.max(when(matches_filter, run_at)).alias("wanted_run"),
        )
        .where(col("wanted_run") == newest_run)
        .join(accounts, "session_id", "left")
        .select("session_id", newest_run, last_run_at, "exact_cash", "last_seq")
        .fillna({"exact_cash": str(policy.starting_cash), "last_seq": 0})
    )
    candidates = skew_aware_join(signals, account_state, ["session_id"], "inner").where(
        (last_run_at.isNull() | (run_at >= last_run_at))
        & (matches_filter | is_superseded)
    )
    is_fully_superseded = is_superseded & ~run_at.eqNullSafe(last_run_at)
    candidates = candidates.withColumn(
        "ticker", when(~is_fully_superseded, col("ticker"))
    )
    state_by_ticker = map_zip_with(
        _map_by_ticker("positions"),
        map_from_arrays("last_run_tickers", "last_run_tickers"),
        lambda _, position, processed: struct(
            position.alias("held"), processed.isNotNull().alias("taken")
        ),
    )
    holdings = accounts.select(
        "session_id", explode(state_by_ticker).alias("ticker", "known")
    ).select(*HOLDING_KEY, "known.held.qty", "known.held.exact_cost", "known.taken")
    counts = {
        n: when(is_superseded, 0).otherwise(col(n)) for n in ("buys", "sells", INVALID)
    }
    return (
        decisions.aggregate_signals(candidates, *account_state.columns[1:])
        .join(holdings, list(HOLDING_KEY), "left")
        .where(~(col("taken") & (run_at == last_run_at)).eqNullSafe(True))
        .withColumns(
            counts | {SUPERSEDED: when(is_superseded, col("signals")).otherwise(0)}
        )
        .drop("taken", "last_run_at")
    )


def build_trade_log_rows(fills: DataFrame) -> DataFrame:
    """Convert the executed trades in ``fills`` to trade log rows, timestamped with ``run_at``.

    Trade IDs combine account, run and sequence number, so they are unique, stable across retries
    and sortable in trade order. Each amount is rounded once, from its exact value.
    """
    trade_id = format_string("%s-%d-%012d", "session_id", unix_micros("run_at"), "seq")
    return fills.where(_is_trade_fill()).select(
        trade_id.alias("trade_id"),
        *HOLDING_KEY,
        col("outcome").alias("action"),
        col("quantity").cast(AMOUNT),
        col("price").cast(AMOUNT),
        col("notional").cast(MONEY),
        col("outcome").alias("signal"),
        col("pnl").cast(MONEY),
        col("run_at").alias("timestamp"),
        "seq",
        col("price").alias("exact_price"),
        col("pnl").cast(DOUBLE).alias("exact_pnl"),
        col("cash_after").cast(DOUBLE),
    )


def settle_accounts(
    accounts: DataFrame,
    requests: DataFrame,
    fills: DataFrame,
    policy: SizingPolicy = DEFAULT_SIZING_POLICY,
) -> DataFrame:
    """Apply ``fills`` and return all ``accounts``, plus any new accounts found in ``requests``."""
    new_position = struct(
        "ticker",
        col("quantity").cast(AMOUNT).alias("qty"),
        col("price").cast(AMOUNT).alias("avg_cost"),
        col("price").cast(TEXT).alias("exact_cost"),
    )
    position_change = struct(
        "ticker", when(col("outcome") == BUY, new_position).alias("position")
    )
    trades = fills.where(_is_trade_fill()).withColumn("change", position_change)
    last_trades = get_top_row_per_key(
        trades, HOLDING_KEY, ("seq", "cash_after", "change")
    )
    processed_requests = requests.where(col(SUPERSEDED) == 0).select(
        *HOLDING_KEY, "run_at", "newest_run"
    )
    newest_run_ticker = when(col("run_at") == col("newest_run"), col("ticker"))
    merged_accounts = (
        processed_requests.unionByName(last_trades, allowMissingColumns=True)
        .unionByName(accounts, allowMissingColumns=True)
        .groupBy("session_id")
        .agg(
            *(first(name, ignorenulls=True).alias(name) for name in ACCOUNTS.names[1:]),
            F.min("run_at").alias("first_run"),
            F.max("run_at").alias("last_run"),
            collect_list(newest_run_ticker).alias("tickers"),
            collect_list("change").alias("changes"),
            F.max("seq").alias("seq"),
            max_by("cash_after", "seq").alias("cash_after"),
        )
    )
    positions = map_zip_with(
        _map_by_ticker("positions"),
        _map_by_ticker("changes"),
        lambda _, existing, change: when(change.isNull(), existing).otherwise(
            change["position"]
        ),
    )
    last_run = coalesce("last_run", "last_run_at")
    tickers = when(
        last_run.eqNullSafe(col("last_run_at")), concat("last_run_tickers", "tickers")
    ).otherwise(col("tickers"))
    cash = coalesce("cash_after", "exact_cash", lit(str(policy.starting_cash)))
    seq = coalesce("seq", "last_seq")
    return merged_accounts.fillna(0, ["total_trades", "last_seq"]).select(
        "session_id",
        cash.cast(AMOUNT).alias("cash"),
        sort_array(array_compact(map_values(positions))).alias("positions"),
        (col("total_trades") + seq - col("last_seq")).alias("total_trades"),
        coalesce("created_at", "first_run").alias("created_at"),
        greatest("updated_at", "last_run").alias("updated_at"),
        cash.alias("exact_cash"),
        seq.alias("last_seq"),
        last_run.alias("last_run_at"),
        sort_array(tickers).alias("last_run_tickers"),
    )


def request_totals() -> dict[str, Column]:
    """Return the aggregate expressions over requests that ``outcomes`` requires."""
    columns = "signals", "buys", "sells", INVALID, SUPERSEDED
    return {name: coalesce(F.sum(name), lit(0)) for name in columns}


def fill_totals() -> dict[str, Column]:
    """Return the aggregate expressions over fills that ``outcomes`` requires."""
    outcome = col("outcome")

    def count_rejected(condition: Column) -> Column:
        return coalesce(F.sum(when(condition, col("signals"))), lit(0))

    return {
        "bought": count_if(outcome == BUY),
        "sold": count_if(outcome == SELL),
        INSUFFICIENT_CASH: count_rejected(outcome == INSUFFICIENT_CASH),
        "unstorable_buys": count_rejected(
            (outcome == UNSTORABLE) & (col("action") == BUY)
        ),
        "unstorable_sells": count_rejected(
            (outcome == UNSTORABLE) & (col("action") == SELL)
        ),
    }


def outcomes[Count: (int, Column)](totals: Mapping[str, Count]) -> dict[str, Count]:
    """Count executed trades and skipped signals by reason, given the request and fill totals."""
    rejected_buys = totals[INSUFFICIENT_CASH] + totals["unstorable_buys"]
    return {
        "trades_executed": totals["bought"] + totals["sold"],
        INVALID: totals[INVALID],
        decisions.IS_HOLD: totals["signals"]
        - totals[SUPERSEDED]
        - totals[INVALID]
        - totals["buys"]
        - totals["sells"],
        decisions.ALREADY_HOLDING: totals["buys"] - totals["bought"] - rejected_buys,
        INSUFFICIENT_CASH: totals[INSUFFICIENT_CASH],
        decisions.NO_POSITION: totals["sells"]
        - totals["sold"]
        - totals["unstorable_sells"],
        UNSTORABLE: totals["unstorable_buys"] + totals["unstorable_sells"],
        SUPERSEDED: totals[SUPERSEDED],
    }


def _aggregate_outcomes(
    keys: list[str], requests: DataFrame, fills: DataFrame, **extra_fill_aggs: Column
) -> DataFrame:
    """Compute the ``signals`` count and ``outcomes`` per key, plus any extra aggregates over fills."""

    def aggregate_by_keys(df: DataFrame, aggregates: dict[str, Column]) -> DataFrame:
        return df.groupBy(keys).agg(
            *(expr.alias(name) for name, expr in aggregates.items())
        )

    totals = aggregate_by_keys(requests, request_totals()).join(
        aggregate_by_keys(fills, fill_totals() | extra_fill_aggs), keys, "left"
    )
    counts = outcomes({name: col(name) for name in totals.columns})
    return totals.fillna(0, list(fill_totals())).select(
        *keys,
        "signals",
        *(count.alias(name) for name, count in counts.items()),
        *extra_fill_aggs,
    )


def skipped_signals(
    feed: DataFrame, requests: DataFrame, fills: DataFrame
) -> DataFrame:
    """Count skipped ``signals`` by account, run, ticker and ``reason``."""
    keys = [*_RUN_KEY, "ticker"]
    fully_superseded_runs = (
        decisions.aggregate_signals(decisions.normalize(feed))
        .join(requests.where(isnull("ticker")), _RUN_KEY, "left_semi")
        .select(*keys, lit(SUPERSEDED).alias("reason"), "signals")
    )
    return (
        _aggregate_outcomes(keys, requests.dropna(subset="ticker"), fills)
        .drop("signals", "trades_executed")
        .unpivot(keys, None, "reason", "signals")
        .where("signals > 0")
        .unionByName(fully_superseded_runs)
    )


def summarize_runs(
    accounts: DataFrame,
    requests: DataFrame,
    fills: DataFrame,
    policy: SizingPolicy = DEFAULT_SIZING_POLICY,
) -> DataFrame:
    """Return the ``outcomes``, comma-separated trades and closing cash for each account and run.

    A trade that cannot be stored in the trade log is counted as having an invalid price.
    """
    trade_text = concat_ws(" ", "outcome", "ticker").alias("text")
    trade = when(_is_trade_fill(), struct("seq", trade_text))
    # A run trades each ticker at most twice, which bounds the size of collect_list.
    runs = _aggregate_outcomes(
        _RUN_KEY,
        requests,
        fills,
        trades=array_join(sort_array(collect_list(trade))["text"], ","),
        cash_after=max_by(col("cash_after").cast(DOUBLE), "seq"),
    )
    runs = runs.withColumn(INVALID, col(INVALID) + col(UNSTORABLE)).drop(
        UNSTORABLE, SUPERSEDED
    )
    forward_filled = Timeline.of(materialize(runs), ["session_id"], "run_at").carry(
        cash_after=latest(col("cash_after"))
    )
    opening_balances = accounts.select(
        "session_id", col("exact_cash").cast(DOUBLE).alias("_opening")
    )
    cash = coalesce("cash_after", "_opening", lit(float(policy.starting_cash)))
    return (
        skew_aware_join(forward_filled.to_frame(), opening_balances, ["session_id"])
        .withColumn("cash_after", cash)
        .fillna({"trades": ""})
        .drop("_opening")
    )


def get_last_signal_prices(signals: DataFrame) -> DataFrame:
    """Return the ``close`` of the latest valid executed signal for each account and ticker."""
    latest_signals = get_top_row_per_key(
        signals.where(is_valid()), HOLDING_KEY, ("run_at", "label", "close")
    )
    return latest_signals.select(*HOLDING_KEY, "close")


def compute_trading_results(
    accounts: DataFrame, trades: DataFrame, signals: DataFrame
) -> DataFrame:
    """Return each account's state and realized P&L, valuing positions at its latest signal prices."""
    market_values = (
        accounts.select("session_id", inline("positions"))
        .join(get_last_signal_prices(signals), list(HOLDING_KEY), "left")
        .groupBy("session_id")
        .agg(F.sum(col("qty") * coalesce("close", "avg_cost")).alias("worth"))
    )
    realized_pnl = trades.groupBy("session_id").agg(
        F.sum("exact_pnl").alias("realized_pnl")
    )
    cash = col("exact_cash").cast(DOUBLE)
    return (
        accounts.join(market_values, "session_id", "left")
        .join(realized_pnl, "session_id", "left")
        .fillna(0.0, ["worth", "realized_pnl"])
        .select(
            "session_id",
            cash.alias("cash"),
            size("positions").cast(LONG).alias("open_positions"),
            col("last_seq").alias("new_trades"),
            "total_trades",
            "realized_pnl",
            (cash + col("worth")).alias("total_value"),
        )
    )

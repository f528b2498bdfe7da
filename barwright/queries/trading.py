"""Paper trading on the accounts' signal feed."""

from pyspark.sql import DataFrame, SparkSession

from barwright.functions.tickers import Tickers
from barwright.operators import decisions, trading
from barwright.operators.fills import fill_orders
from barwright.plans import trader
from barwright.queries.dataset import NOW, load, get_table_path
from barwright.queries.snapshots import create_snapshot_file
from barwright.schemas import TRADE_LOG
from barwright.workspace import new_scratch_path, materialize


def _load_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    return decisions.normalize(load(spark, data_dir, "signal_feed"))


def create_trading_book(spark: SparkSession, data_dir: str) -> str:
    """Create a trading book from the dataset's saved portfolios and return its path."""
    book_path = new_scratch_path(spark, "book")
    trader.open_book(spark, get_table_path(data_dir, "portfolios"), book_path)
    return book_path


def read_executed_trades(spark: SparkSession, book_path: str) -> DataFrame:
    """Read a trading book's trades with unrounded prices and P&L."""
    return (
        trader.TradingBook(spark, book_path)
        .trades.read()
        .selectExpr(
            "session_id",
            "seq",
            "timestamp AS run_at",
            "ticker",
            "action",
            "double(quantity) AS quantity",
            "exact_price AS price",
            "exact_pnl AS pnl",
            "cash_after",
        )
    )


def validate_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all normalized signals, with a rejection reason for invalid ones."""
    return decisions.validate(_load_signals(spark, data_dir))


def signal_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Determine each signal's outcome for a long-only account with unlimited cash."""
    return decisions.assign_outcomes(_load_signals(spark, data_dir))


def position_sizing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size each entry at 10% of its ticker's cash pool."""
    return decisions.size_pooled_entries(_load_signals(spark, data_dir)).drop(
        "exit_at", "exit_price"
    )


def round_trip_pnl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the proceeds and P&L of each closed position."""
    return decisions.compute_round_trips(
        decisions.size_pooled_entries(_load_signals(spark, data_dir))
    )


def trader_dry_run(
    spark: SparkSession,
    data_dir: str,
    tickers: Tickers = ("qorvux", "QKeledu", "QPISIGO", "NOSUCH"),
) -> DataFrame:
    """Preview the signals a run would process for ``tickers``, without writing anything."""
    feed_path = get_table_path(data_dir, "signal_feed")
    book_path = new_scratch_path(spark, "book")
    result = trader.trade_latest(
        spark, feed_path, book_path, tickers=tickers, dry_run=True
    )
    return result.signals.select("session_id", "run_at", "ticker", "signal_composite")


def trader_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Execute each account's latest run against its saved portfolio and return the trades."""
    book_path = create_trading_book(spark, data_dir)
    trader.trade_latest(spark, get_table_path(data_dir, "signal_feed"), book_path)
    return read_executed_trades(spark, book_path)


def trade_signal_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trade each account's tickers using the published snapshot and return the trade log."""
    snapshot_path = create_snapshot_file(spark, data_dir)
    book_path = create_trading_book(spark, data_dir)
    watchlist_path = get_table_path(data_dir, "signal_feed")
    trader.trade_snapshot(
        spark, snapshot_path, book_path, run_time=NOW, watchlist_path=watchlist_path
    )
    return trader.TradingBook(spark, book_path).trades.read().select(TRADE_LOG.names)


def trader_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process all pending runs and return each account's final state and value."""
    book_path = create_trading_book(spark, data_dir)
    trader.catch_up(spark, get_table_path(data_dir, "signal_feed"), book_path)
    book = trader.TradingBook(spark, book_path)
    signals = _load_signals(spark, data_dir)
    return trading.compute_trading_results(
        book.accounts.read(), book.trades.read(), signals
    )


def execution_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each pending run's executed trades and its skipped signals by reason."""
    accounts = trading.initialize_accounts(load(spark, data_dir, "portfolios"))
    requests = materialize(
        trading.build_pending_requests(load(spark, data_dir, "signal_feed"), accounts)
    )
    return trading.summarize_runs(accounts, requests, fill_orders(requests))

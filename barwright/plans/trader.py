"""Paper trading jobs: execute signals for all accounts, log trades and persist account state."""

import logging
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import collect_set, lit

from barwright.functions.tickers import Tickers, matches_tickers_ignore_case
from barwright.functions.times import timestamp_literal, utc_date
from barwright.operators import decisions, trading
from barwright.operators.decisions import DEFAULT_SIZING_POLICY, SizingPolicy
from barwright.operators.fills import fill_orders
from barwright.operators.valuation import advise_accounts
from barwright.schemas import DATE, PORTFOLIOS, SIGNAL_FEED, build_schema
from barwright.sources.frames import read_input
from barwright.sources.snapshot import read_snapshot
from barwright.sources.staging import RUN_STAGING_DIR, Staging
from barwright.sources.tables import Table, bucketed_table
from barwright.workspace import materialize_with_metrics, materialize

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TradingRun:
    """A run's input ``signals`` and the outcomes of those not previously processed.

    ``skipped`` counts signals by reason, and ``skipped_signals`` by account, run, ticker and
    reason. A dry run populates only ``signals``.
    """

    signals: DataFrame = field(repr=False)
    trades_executed: int = 0
    skipped: dict[str, int] = field(default_factory=dict)
    skipped_signals: DataFrame | None = field(default=None, repr=False)


class TradingBook:
    """Persistent trading state: the ``accounts`` table and the ``trades`` log.

    Both are committed together, and the next run completes an interrupted commit. Each account
    tracks its last run and the tickers processed from it, so resubmitted signals are ignored and
    a run may be executed a few tickers at a time.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        policy: SizingPolicy = DEFAULT_SIZING_POLICY,
    ):
        log_schema = build_schema(trading.BOOKED_TRADES, trade_date=DATE)
        self.policy = policy
        self.accounts = bucketed_table(
            spark, f"{path}/accounts", trading.ACCOUNTS, ("session_id",)
        )
        self.trades = Table(
            spark, f"{path}/trades", log_schema, ("trade_id",), ("trade_date",)
        )
        self._staging = Staging(spark, f"{path}/{RUN_STAGING_DIR}", self._write)

    def current_accounts(self) -> DataFrame:
        """Complete any interrupted run, then read the accounts."""
        self._staging.resume()
        self.accounts.resume()
        return self.accounts.read()

    def open(self, portfolios: DataFrame) -> None:
        """Create accounts from saved portfolios, leaving existing accounts unchanged."""
        self._staging.resume()
        self.accounts.insert_missing(trading.initialize_accounts(portfolios))

    def execute(
        self, feed: DataFrame, latest_run_filter: Column | None = None
    ) -> TradingRun:
        """Execute each account's unprocessed signals from ``feed`` in order.

        If ``latest_run_filter`` is given, execute only the matching signals of each account's
        latest run, and report pending signals from its older runs as superseded.
        """
        requests, request_metrics = materialize_with_metrics(
            trading.build_pending_requests(
                feed, self.current_accounts(), self.policy, latest_run_filter
            ),
            folders=collect_set(self.accounts.folder_name()),
            **trading.request_totals(),
        )
        fills = fill_orders(
            requests, self.policy, one_run=latest_run_filter is not None
        )
        fills, fill_metrics = materialize_with_metrics(fills, **trading.fill_totals())
        if request_metrics["folders"]:
            partition_accounts = self.accounts.read_folders(request_metrics["folders"])
            self._staging.commit(
                trades=trading.build_trade_log_rows(fills).withColumn(
                    "trade_date", utc_date("timestamp")
                ),
                accounts=trading.settle_accounts(
                    partition_accounts, requests, fills, self.policy
                ),
            )
        skip_counts = trading.outcomes(request_metrics | fill_metrics)
        trade_count = skip_counts.pop("trades_executed")
        run = TradingRun(
            feed,
            trade_count,
            skip_counts,
            trading.skipped_signals(feed, requests, fills),
        )
        log.info("%s", run)
        return run

    def _write(self, trades: DataFrame, accounts: DataFrame) -> None:
        self.trades.insert_missing(trades)
        self.accounts.replace_folders(accounts)


def open_book(spark: SparkSession, portfolios_path: str, book_path: str) -> None:
    """Initialize the trading book from saved portfolios."""
    TradingBook(spark, book_path).open(
        read_input(spark, portfolios_path, PORTFOLIOS, "portfolios")
    )


def trade_latest(
    spark: SparkSession,
    signals_path: str,
    book_path: str,
    *,
    tickers: Tickers = None,
    dry_run: bool = False,
) -> TradingRun:
    """Execute each account's latest run. A dry run only lists the signals and writes nothing."""
    feed = read_input(spark, signals_path, SIGNAL_FEED, "signal feed")
    if dry_run:
        return TradingRun(
            decisions.get_latest_runs(feed).where(matches_tickers_ignore_case(tickers))
        )
    return TradingBook(spark, book_path).execute(
        feed, matches_tickers_ignore_case(tickers)
    )


def catch_up(spark: SparkSession, signals_path: str, book_path: str) -> TradingRun:
    """Execute each account's pending runs, starting from the earliest incomplete one."""
    feed = read_input(spark, signals_path, SIGNAL_FEED, "signal feed")
    return TradingBook(spark, book_path).execute(feed)


def trade_snapshot(
    spark: SparkSession,
    snapshot_path: str,
    book_path: str,
    *,
    run_time: datetime,
    watchlist_path: str | None = None,
    account: str = "default",
    tickers: Tickers = None,
    dry_run: bool = False,
) -> TradingRun:
    """Execute the signals in the published snapshot as a single run.

    With a watchlist (a table of ``session_id`` and ``ticker``), every account trades the tickers
    that it watches or holds. Without one, all tickers are traded for ``account`` only.
    """
    book = TradingBook(spark, book_path)
    snapshot = read_snapshot(spark, snapshot_path)
    if watchlist_path is None:
        signals = snapshot.withColumn("session_id", lit(account))
    else:
        watchlist = read_input(spark, watchlist_path, SIGNAL_FEED, "watchlist")
        accounts = book.accounts.read() if dry_run else book.current_accounts()
        signals = advise_accounts(accounts, watchlist, snapshot).dropna(
            subset="signal_composite"
        )
    feed = signals.withColumn("run_at", timestamp_literal(run_time)).select(
        SIGNAL_FEED.names
    )
    # Materialize so the whole run sees one snapshot, even if another is published concurrently.
    feed = materialize(feed.where(matches_tickers_ignore_case(tickers)))
    return TradingRun(feed) if dry_run else book.execute(feed)

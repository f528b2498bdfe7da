"""Compare the paper trader with a sequential exact-fraction simulation, and test crash recovery."""

from decimal import Decimal

import pytest

from barwright.errors import MissingInputError, IncompleteWriteError
from barwright.operators import ledger, valuation
from barwright.operators.decisions import SKIP_REASONS, SUPERSEDED, UNSTORABLE
from barwright.operators.fills import get_executable_orders
from barwright.operators.trading import build_pending_requests, initialize_accounts
from barwright.plans import trader
from barwright.queries import snapshots, streams, trading
from barwright.queries.dataset import NOW, load
from barwright.schemas import PORTFOLIOS, SIGNAL_FEED, SNAPSHOT, TRADE_LOG
from barwright.sources.frames import read_input
from barwright.sources.tables import Table
from tests.sequential import simulate_accounts, collect_trades
from tests.support import (
    assert_same_rows,
    list_data_files,
    frame,
    hour,
    portfolio,
    collect_records,
    save,
    stopped_at,
    read_table_rows,
    trade,
    values,
)

SIGNAL_SCENARIO = [
    ("a", hour(run), "X", close, label)
    for run, (label, close) in enumerate(
        [
            ("SELL", 100.0),
            ("BUY", 100.0),
            ("BUY", 105.0),
            ("HOLD", 108.0),
            ("SELL", 110.0),
            ("BUY", 0.0),
            ("BUY", 50.0),
        ]
    )
]


@pytest.fixture(params=["sample", "odd"])
def data_dir(request):
    if request.param == "odd":
        request.getfixturevalue("strained")
    return request.getfixturevalue(f"{request.param}_dir")


def simulate_dataset_accounts(data_dir):
    return simulate_accounts(
        read_table_rows(data_dir, "signal_feed"),
        read_table_rows(data_dir, "portfolios"),
    )


def test_latest_run_per_account_matches_simulation(spark, data_dir):
    feed = read_table_rows(data_dir, "signal_feed")
    latest_run_by_account = dict(values(feed, "session_id", "run_at"))
    latest_signals = [
        row for row in feed if row["run_at"] == latest_run_by_account[row["session_id"]]
    ]
    expected = collect_trades(
        simulate_accounts(latest_signals, read_table_rows(data_dir, "portfolios"))
    )
    assert_same_rows(trading.trader_run(spark, data_dir), expected)


def test_stream_trader_matches_simulation(spark, data_dir):
    assert_same_rows(
        streams.stream_trader(spark, data_dir),
        collect_trades(simulate_dataset_accounts(data_dir)),
    )


def test_accounts_after_catch_up_match_simulation(spark, data_dir):
    def summarize_account(session_id, account):
        market_value = sum(
            qty * account.marks.get(t, cost) for t, (qty, cost) in account.held.items()
        )
        return {
            "session_id": session_id,
            "cash": float(account.cash),
            "open_positions": len(account.held),
            "new_trades": len(account.trades),
            "total_trades": account.saved_trades + len(account.trades),
            "realized_pnl": float(sum(row["pnl"] for row in account.trades)),
            "total_value": float(account.cash + market_value),
        }

    expected = [
        summarize_account(*entry)
        for entry in simulate_dataset_accounts(data_dir).items()
    ]
    assert_same_rows(trading.trader_catch_up(spark, data_dir), expected)


def test_execution_summary_matches_simulation(spark, data_dir):
    expected = [
        {
            "session_id": session_id,
            "run_at": run_at,
            "signals": outcomes.total(),
            **{
                outcome: outcomes[outcome]
                for outcome in ("trades_executed", *SKIP_REASONS)
            },
            "trades": ",".join(
                f"{row['action']} {row['ticker']}"
                for row in account.trades
                if row["run_at"] == run_at
            ),
            "cash_after": float(account.cash_by_run[run_at]),
        }
        for session_id, account in simulate_dataset_accounts(data_dir).items()
        for run_at, outcomes in account.outcomes.items()
    ]
    assert_same_rows(trading.execution_summary(spark, data_dir), expected)


def test_snapshot_trades_match_simulation(spark, data_dir):
    snapshot = collect_records(snapshots.publish_signal_snapshot(spark, data_dir))
    signals_by_ticker = {row["ticker"]: row for row in snapshot}
    portfolios = read_table_rows(data_dir, "portfolios")
    watchlist = values(read_table_rows(data_dir, "signal_feed"), "session_id", "ticker")
    account_tickers = {
        (session_id, (ticker or "").upper()) for session_id, ticker in watchlist
    }
    account_tickers |= {
        (row["session_id"], position["ticker"])
        for row in portfolios
        for position in row["positions"]
    }
    feed = [
        {**signals_by_ticker[ticker], "session_id": session_id, "run_at": NOW}
        for session_id, ticker in account_tickers
        if ticker in signals_by_ticker
    ]
    columns = "session_id", "ticker", "action", "quantity", "price", "pnl"
    expected = values(collect_trades(simulate_accounts(feed, portfolios)), *columns)
    logged_trades = values(
        trading.trade_signal_snapshot(spark, data_dir), *columns, "notional"
    )
    assert expected
    for actual, (*keys, quantity, price, pnl) in zip(
        logged_trades, expected, strict=True
    ):
        assert [*actual[:3], float(actual[3])] == [*keys, quantity]
        assert float(actual[4]) == pytest.approx(price, abs=1e-8)
        assert list(map(float, actual[5:])) == pytest.approx(
            [pnl, quantity * price], abs=0.00501
        )


def test_trade_snapshot_sells_held_tickers_and_buys_watchlist_tickers(spark, tmp_path):
    labels = {"HELD": "SELL", "WATCHED": "BUY", "OTHER": "BUY"}
    signals = [
        {"ticker": t, "close": 12.5, "signal_composite": labels[t]} for t in labels
    ]
    snapshot_path = save(spark, SNAPSHOT, signals, tmp_path / "snapshot")
    book_path = f"{tmp_path}/book"
    watchlist_path = save(
        spark, SIGNAL_FEED, [("a", None, "watched")], tmp_path / "watchlist"
    )
    book = trader.TradingBook(spark, book_path)
    book.open(frame(spark, PORTFOLIOS, [portfolio("a", 950, [("HELD", 4, 10)])]))
    trader.trade_snapshot(
        spark, snapshot_path, book_path, run_time=NOW, watchlist_path=watchlist_path
    )
    logged_trades = values(
        book.trades.read(), "ticker", "action", "quantity", "price", "notional", "pnl"
    )
    assert logged_trades == [
        ("HELD", "SELL", 4, 12.5, 50, 10),
        ("WATCHED", "BUY", 8, 12.5, 100, 0),
    ]


def test_run_executes_incrementally_by_ticker_and_reports_skipped_signals(
    spark, tmp_path
):
    signals = [("a", hour(0), "OLD", 1.0, "BUY"), ("a", hour(1), "X", 9.0, "SELL")]
    signals += [("a", hour(1), ticker, 5.0, "BUY") for ticker in "XYZ"]
    feed_path = save(spark, SIGNAL_FEED, signals, tmp_path / "feed")
    book_path = f"{tmp_path}/book"
    first_run = trader.trade_latest(spark, feed_path, book_path, tickers="x")
    second_run = trader.trade_latest(spark, feed_path, book_path, tickers="x,y")
    catch_up_run = trader.catch_up(spark, feed_path, book_path)
    assert [run.trades_executed for run in (first_run, second_run, catch_up_run)] == [
        2,
        1,
        1,
    ]
    assert values(first_run.skipped_signals, "ticker", "reason") == [
        ("OLD", SUPERSEDED)
    ]
    assert collect_records(second_run.skipped_signals) == []
    logged_trades = values(
        trader.TradingBook(spark, book_path).trades.read(), "seq", "ticker"
    )
    assert logged_trades == list(enumerate("XXYZ", 1))


def test_cash_reconciles_at_tiny_prices_and_unstorable_trades_are_skipped(
    spark, tmp_path
):
    book = trader.TradingBook(spark, str(tmp_path))
    closes = {"A": 1.2345678e-5, "B": 4e-9, "C": 1e-17, "D": 1e25}
    buys = [("a", hour(0), ticker, close, "BUY") for ticker, close in closes.items()]
    run = book.execute(
        frame(spark, SIGNAL_FEED, [*buys, ("a", hour(1), "B", 1e9, "SELL")])
    )
    assert values(book.trades.read(), "ticker", "notional") == [
        ("A", 10_000),
        ("B", 9_000),
    ]
    assert values(book.accounts.read(), "cash") == [(81_000,)]
    assert values(run.skipped_signals, "ticker", "reason") == [
        (t, UNSTORABLE) for t in "BCD"
    ]


def test_executable_orders_exclude_no_op_signals(spark):
    saved_portfolio = portfolio("a", 50, [("H", 1, 1), ("IDLE", 1, 1)])
    accounts_df = initialize_accounts(frame(spark, PORTFOLIOS, [saved_portfolio]))
    labels = {"H": ["BUY", "HOLD", "SELL", "BUY"], "F": ["SELL", "SELL", "BUY", "SELL"]}
    feed = [
        ("a", hour(n), t, 1.0, label)
        for t in labels
        for n, label in enumerate(labels[t])
    ]
    orders_df = get_executable_orders(
        build_pending_requests(frame(spark, SIGNAL_FEED, feed), accounts_df)
    )
    assert values(orders_df, "ticker", "run_at") == [
        (t, hour(n)) for t in "FH" for n in (2, 3)
    ]


def test_run_rewrites_only_affected_account_buckets(spark, tmp_path):
    book = trader.TradingBook(spark, str(tmp_path))
    portfolios = [portfolio(f"a{n}", 100) for n in range(40)]
    book.open(frame(spark, PORTFOLIOS, portfolios))
    files_before = list_data_files(book.accounts.path)
    book.execute(frame(spark, SIGNAL_FEED, [("a0", hour(0), "X", 5.0, "BUY")]))
    assert (
        len(files_before - list_data_files(book.accounts.path)) == 1 < len(files_before)
    )
    expected = [portfolio("a0", 90, [("X", 2, 5)], trades=1), *portfolios[1:]]
    assert_same_rows(read_input(spark, book.accounts.path, PORTFOLIOS), expected)


def test_signal_scenario_produces_expected_trades_and_reconciles(spark, tmp_path):
    book = trader.TradingBook(spark, str(tmp_path))
    run = book.execute(frame(spark, SIGNAL_FEED, SIGNAL_SCENARIO))
    assert run.trades_executed == 3
    zero_counts = dict.fromkeys(["insufficient_cash", UNSTORABLE, SUPERSEDED], 0)
    assert run.skipped == dict.fromkeys(SKIP_REASONS, 1) | zero_counts
    assert values(
        run.skipped_signals, "run_at", "session_id", "ticker", "reason", "signals"
    ) == [
        (hour(0), "a", "X", "no_position_to_sell", 1),
        (hour(2), "a", "X", "already_holding", 1),
        (hour(3), "a", "X", "signal_is_hold", 1),
        (hour(5), "a", "X", "invalid_price_or_ticker", 1),
    ]

    trades_df = read_input(spark, book.trades.path, TRADE_LOG)
    sorted_trades = values(
        trades_df, "trade_id", "action", "quantity", "notional", "pnl"
    )
    assert [row[1:] for row in sorted_trades] == [
        ("BUY", 100, 10_000, 0),
        ("SELL", 100, 11_000, 1000),
        ("BUY", 202, 10_100, 0),
    ]
    portfolios_df = read_input(spark, book.accounts.path, PORTFOLIOS)
    assert collect_records(portfolios_df) == [
        portfolio("a", 90_900, [("X", 202, 50)], trades=3, saved_at=hour(6))
    ]
    assert values(ledger.reconcile(portfolios_df, trades_df), "consistent") == [(True,)]
    prices_df = frame(spark, SNAPSHOT, [{"ticker": "X", "close": 55.0}])
    assert values(
        valuation.portfolio_summaries(portfolios_df, prices_df), "total_value"
    ) == [(102_010,)]


def test_minimum_buy_notional_is_one(spark, tmp_path):
    book = trader.TradingBook(spark, str(tmp_path))
    book.open(frame(spark, PORTFOLIOS, [portfolio("a", "10")]))
    feed = [("a", hour(0), ticker, 3.0, "BUY") for ticker in "XYY"]
    run = book.execute(frame(spark, SIGNAL_FEED, feed))
    assert (run.trades_executed, run.skipped["insufficient_cash"]) == (1, 2)
    assert values(book.trades.read(), "ticker", "quantity") == [
        ("X", Decimal("0.33333333"))
    ]


def test_crash_between_log_and_state_writes_does_not_duplicate_trades(spark, tmp_path):
    feed_path = save(spark, SIGNAL_FEED, SIGNAL_SCENARIO[:3], tmp_path / "feed")
    book_path = f"{tmp_path}/book"
    with stopped_at(Table, "replace_folders"):
        trader.catch_up(spark, feed_path, book_path)
    with pytest.raises(IncompleteWriteError):
        trader.TradingBook(spark, book_path).trades.read()
    save(spark, SIGNAL_FEED, SIGNAL_SCENARIO[3:], feed_path)
    assert trader.catch_up(spark, feed_path, book_path).trades_executed == 2

    files_before = list_data_files(book_path)
    assert trader.catch_up(spark, feed_path, book_path).trades_executed == 0
    assert list_data_files(book_path) == files_before
    trades = values(
        trader.TradingBook(spark, book_path).trades.read(), "seq", "cash_after"
    )
    assert trades == [(1, 90_000), (2, 101_000), (3, 90_900)]


def test_missing_input_empty_run_and_dry_run_write_nothing(spark, tmp_path):
    feed_path = f"{tmp_path}/feed"
    book_path = tmp_path / "book"
    with pytest.raises(MissingInputError, match="signal feed"):
        trader.trade_latest(spark, feed_path, str(book_path))
    with pytest.raises(MissingInputError, match="signal snapshot"):
        trader.trade_snapshot(spark, feed_path, str(book_path), run_time=NOW)
    save(spark, SIGNAL_FEED, SIGNAL_SCENARIO, feed_path)
    assert (
        trader.trade_latest(
            spark, feed_path, str(book_path), tickers="other"
        ).trades_executed
        == 0
    )
    preview = trader.trade_latest(
        spark, feed_path, str(book_path), tickers="x", dry_run=True
    )
    assert values(preview.signals, "run_at", "signal_composite") == [(hour(6), "BUY")]
    assert not book_path.exists()


def test_portfolio_recovery_is_idempotent(spark, odd_dir):
    trades_df = load(spark, odd_dir, "trade_log")
    recovered_rows = collect_records(
        ledger.recover_portfolios(load(spark, odd_dir, "portfolios"), trades_df)
    )
    rerun_df = ledger.recover_portfolios(
        frame(spark, PORTFOLIOS, recovered_rows), trades_df
    )
    assert any(row["replayed"] for row in recovered_rows)
    assert_same_rows(rerun_df, [row | {"replayed": 0} for row in recovered_rows])


def test_trade_history_page_size_is_capped(spark):
    rows = [trade(f"t{i}", "a", "X", "BUY", 1, 1, hour(i)) for i in range(120)]
    history = values(
        ledger.get_recent_trades_page(frame(spark, TRADE_LOG, rows), limit=500),
        "timestamp",
    )
    assert history == [(hour(i),) for i in range(20, 120)]

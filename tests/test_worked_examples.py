"""Test queries on small inputs against hand-calculated results."""

from datetime import date, timedelta

import pytest
from pytest import approx

from barwright.operators import point_in_time, signals
from barwright.queries import (
    audits,
    bars,
    indicators,
    ledger,
    prices,
    strategies,
    trading,
)
from barwright.queries.dataset import NOW, TABLE_SCHEMAS
from tests.odd_dataset import write_dataset
from tests.support import (
    ago,
    bar,
    make_bars,
    day,
    make_raw_bar,
    hour,
    portfolio,
    make_prices,
    trade,
    values,
)

MINUTE = timedelta(minutes=1)


@pytest.fixture
def ask(spark, tmp_path):
    """Return a function that queries the given tables and collects the space-separated columns."""

    def run_query(query, columns, **tables):
        data_dir = write_dataset(tmp_path, **dict.fromkeys(TABLE_SCHEMAS, []) | tables)
        return values(query(spark, data_dir), *columns.split())

    return run_query


def signal(run_hour, ticker, label, close):
    return dict(
        zip(
            TABLE_SCHEMAS["signal_feed"].names,
            ("a", hour(run_hour), ticker, close, label),
        )
    )


FEED = [
    signal(0, "x", "sell", 90.0),
    signal(1, "X", "BUY", 100.0),
    signal(1, "X", "BUY", 101.0),
    signal(2, "X", "SELL", 120.0),
    signal(3, "X", "BUY", 0.0),
    signal(4, "X", "BUY", 50.0),
    signal(5, "Y", None, 1.0),
]


def test_signal_decisions(ask):
    assert ask(trading.signal_decisions, "run_at close outcome", signal_feed=FEED) == [
        (hour(0), 90, "no_position_to_sell"),
        (hour(1), 100, "entry"),
        (hour(1), 101, "already_holding"),
        (hour(2), 120, "exit"),
        (hour(3), 0, "invalid_price_or_ticker"),
        (hour(4), 50, "entry"),
        (hour(5), 1, "signal_is_hold"),
    ]


def test_position_sizing_and_round_trips(ask):
    """Two tickers get 50,000 each. A gain of 20 on 50 shares leaves 51,000 for the next entry."""
    position_sizes = ask(
        trading.position_sizing, "entry_no cash_before spend quantity", signal_feed=FEED
    )
    assert position_sizes == [
        approx((1, 50_000, 5_000, 50)),
        approx((2, 51_000, 5_100, 102)),
    ]
    round_trips = ask(
        trading.round_trip_pnl, "exit_at proceeds pnl pnl_pct", signal_feed=FEED
    )
    assert round_trips == [(hour(2), 6_000, 1_000, 20)]


def test_backtest_risk(ask):
    """Entry at 20 costs a fee of 10. Equity peaks at 14,985 and falls to 2,997; exit costs 2.997."""
    series = make_prices("A", [10.0] * 7 + [20.0, 30.0, 6.0])
    columns = "window_size tested_rows long_rows max_drawdown fees_paid"
    assert ask(strategies.backtest_risk, columns, daily_prices=series) == [
        approx((7, 4, 2, 1 - 2994.003 / 14_985, 12.997)),
        *((window_size, 0, 0, 0, 0) for window_size in (20, 50, 200)),
    ]


def test_walk_forward_backtest(ask):
    """Window 7 performs best on UP in Q1 and doubles in Q2. On DOWN, not trading did better."""
    up_prices, down_prices = (
        [10.0] * 7 + [20.0, march_close, 60.0] for march_close in (30.0, 6.0)
    )
    series = make_prices("UP", up_prices, first_day=81) + make_prices(
        "DOWN", down_prices, first_day=81
    )
    columns = "ticker quarter_start chosen_window past_balance growth"
    assert ask(strategies.walk_forward_backtest, columns, daily_prices=series) == [
        ("DOWN", date(2025, 4, 1), 20, 10_000, 1),
        ("UP", date(2025, 4, 1), 7, approx(14_985), 2),
    ]


def test_composite_signal_backtest(ask):
    """The close at 5 has an RSI of 0 and is below the lower band; these two votes trigger a BUY.

    The preceding dip already moved the short moving average below the long one, and the MACD is 0
    until bar 13, so neither indicator votes against the BUY.
    """
    history = make_bars("A", [10.0] * 5 + [9.9, 9.9, 9.9, 5.0, 6.0])
    labels = ask(
        indicators.composite_signals, "timestamp signal_composite", stored_bars=history
    )
    assert [label for _, label in labels] == ["HOLD"] * 8 + ["BUY", "HOLD"]
    columns = "ending_balance trades is_long buy_and_hold"
    assert ask(strategies.composite_signal_backtest, columns, stored_bars=history) == [
        (approx(9_990 * 6 / 5), 1, True, 6_000)
    ]


LOG = [
    trade("t1", "a", "X", "BUY", 10, 100, ago(70)),
    trade("t2", "a", "X", "BUY", 10, 100, ago(70) + 5 * MINUTE),
    trade("t3", "a", "X", "SELL", 10, 130, ago(2), pnl=300),
    trade("t4", "b", "X", "SELL", 1, 50, ago(3), pnl=-20),
]


def test_account_value_history(ask):
    """The duplicate trade is ignored. The position is valued at cost until its first bar on day 2."""
    tables = {"trade_log": LOG, "stored_bars": [bar("X", ago(30), 110.0)]}
    columns = "session_id value_date cash open_positions total_value"
    assert ask(ledger.account_value_history, columns, **tables) == [
        ("a", date(2025, 3, 30), 99_000, 1, 100_000),
        ("a", date(2025, 3, 31), 99_000, 1, 100_100),
        ("a", date(2025, 4, 1), 100_300, 0, 100_300),
        ("b", date(2025, 4, 1), 100_050, 0, 100_050),
    ]


def test_pnl_rollup_and_duplicate_trades(ask):
    columns = "level session_id ticker trades turnover realized_pnl win_rate"
    assert ask(ledger.pnl_rollup, columns, trade_log=LOG) == [
        ("account", "a", None, 2, 2_300, 300, 1),
        ("account", "b", None, 1, 50, -20, 0),
        ("account_ticker", "a", "X", 2, 2_300, 300, 1),
        ("account_ticker", "b", "X", 1, 50, -20, 0),
        ("all", None, None, 3, 2_350, 280, 0.5),
        ("ticker", None, "X", 3, 2_350, 280, 0.5),
    ]
    columns = "trade_id original_id delay_seconds cash_error"
    assert ask(ledger.duplicate_trades, columns, trade_log=LOG) == [
        ("t2", "t1", 300, -1_000)
    ]


def test_trade_price_check(ask):
    """The bar starting at the trade time is still incomplete, so the previous bar is used."""
    tables = {
        "trade_log": LOG,
        "stored_bars": [bar("X", ago(3), 100.0), bar("X", ago(2), 130.0)],
    }
    deviations = ask(ledger.trade_price_check, "trade_id deviation_pct", **tables)
    assert deviations == [("t1", None), ("t2", None), ("t3", 30), ("t4", None)]


def make_bar_version(bar_hour, close, arrival_minute):
    return make_raw_bar(
        "A", hour(bar_hour), close, (hour(0) + arrival_minute * MINUTE).isoformat()
    )


def test_bar_revisions(ask):
    """A consecutive duplicate does not create a version, but reverting to earlier values does."""
    raw_bars = [
        make_bar_version(0, close, 60 * (1 + n))
        for n, close in enumerate([10.0, 10.0, 11.0, 10.0])
    ]
    assert ask(
        bars.bar_revisions, "version close valid_from valid_to", bronze_bars=raw_bars
    ) == [
        (1, 10, hour(1), hour(3)),
        (2, 11, hour(3), hour(4)),
        (3, 10, hour(4), None),
    ]


def test_point_in_time_signals(ask):
    """A late bar fills a gap, and an invalid correction removes only the latest bar."""
    raw_bars = [
        make_bar_version(0, 10.0, 60),
        make_bar_version(2, 9.0, 121),
        make_bar_version(1, 12.0, 300),
    ]
    raw_bars += [make_bar_version(2, -1.0, 301)]
    columns = "run_at bars timestamp close rsi_14"
    assert ask(indicators.point_in_time_signals, columns, bronze_bars=raw_bars) == [
        (hour(1), 1, hour(0), 10, 100),
        (hour(3), 2, hour(2), 9, 0),
        (hour(5), 3, hour(2), 9, 40),
        (hour(6), 2, hour(1), 12, 100),
    ]


def test_append_only_hours_share_one_series(ask, monkeypatch):
    row_counts = []

    def with_signals_spy(series):
        row_counts.append(series.rows.count())
        return signals.with_signals(series)

    monkeypatch.setattr(point_in_time, "with_signals", with_signals_spy)
    raw_bars = [make_bar_version(i, 10.0 + i, 60 * i + 60) for i in range(200)]
    actual = ask(indicators.point_in_time_signals, "bars close", bronze_bars=raw_bars)
    assert actual == [(i + 1, 10 + i) for i in range(200)]
    assert row_counts[0] <= 200 + signals.SIGNAL_LOOKBACK


RELOAD = {
    "stored_bars": [
        bar("A", ago(9 - n), close) for n, close in enumerate([10.0, 11.0, 12.0])
    ]
    + [bar("OLD", ago(8))],
    "bronze_bars": [
        make_raw_bar("A", ago(8), 9.0),
        make_raw_bar("A", ago(1)),
        make_raw_bar("NEW", ago(1)),
    ],
}


def test_signal_restatements(ask):
    """Correcting 11 to 9 moves the RSI from 100 to 0 on that bar, but only to 75 on the next."""
    columns = (
        "ticker bars_before bars_added closes_changed votes_changed labels_changed"
    )
    assert ask(audits.signal_restatements, f"{columns} first_change", **RELOAD) == [
        ("A", 3, 1, 1, 1, 0, ago(8)),
        ("OLD", 1, 0, 0, 0, 0, None),
    ]


def test_audit_stored_tables(ask):
    columns = (
        "ticker last_loaded_at load_rank missing_rows stale_rows rebuild_from rsi_zone"
    )
    assert ask(audits.audit_stored_tables, columns, **RELOAD) == [
        ("A", NOW, 1, 1, 1, ago(8), "overbought"),
        ("NEW", NOW, 1, 1, 0, ago(1), None),
        ("OLD", ago(8), 3, 0, 0, None, "overbought"),
    ]


def test_portfolio_value_at_risk(ask):
    """The tail is the worst 2 of 21 daily scenarios: losses of 500 and 200 on a 1,000 position."""
    tables = {
        "portfolios": [
            portfolio("a", 5, [("X", 10, 1), ("NONE", 3, 7)]),
            portfolio("b", 5),
        ],
        "stored_bars": [bar("X", ago(1), 100.0)],
        "daily_prices": make_prices("X", [100.0, 50.0, 40.0, 36.0] + [72.0] * 18),
    }
    columns = (
        "exposure uncovered_positions scenarios var_95 expected_shortfall worst_loss"
    )
    assert ask(ledger.portfolio_value_at_risk, columns, **tables) == [
        (0, 0, 0, None, None, None),
        approx((1_021, 1, 21, 200, 350, 500)),
    ]


def test_regime_flips(ask):
    series = make_prices("A", [10.0] * 7 + [11.0, 12.0, 9.0])
    columns = "timestamp from_regime to_regime next_flip_at rows_held"
    assert ask(prices.regime_flips, columns, daily_prices=series) == [
        (day(0), "", "BEARISH", day(7), 7),
        (day(7), "BEARISH", "BULLISH", day(9), 2),
        (day(9), "BULLISH", "BEARISH", None, 1),
    ]


def test_bar_gaps(ask):
    history = [
        bar("A", hour(0), 10.0),
        bar("A", hour(1), 10.0),
        bar("A", hour(4.5), 12.0),
    ]
    gaps = ask(audits.bar_gaps, "gap_start missing_bars jump_pct", stored_bars=history)
    assert gaps == [(hour(1), 3, 20)]


def test_alarm_episodes(ask):
    """Errors in adjacent periods form one episode. A duplicate line is not a third rate-limit hit."""

    def make_log_line(minute, level="ERROR", message=None):
        fields = minute, hour(0) + minute * MINUTE, "f", level, message
        return dict(zip(TABLE_SCHEMAS["ingest_logs"].names, fields))

    log_lines = [make_log_line(minute) for minute in (0, 4, 5, 15)]
    log_lines += [
        make_log_line(minute, "WARNING", "[RATE_LIMIT]") for minute in (30, 31, 31)
    ]
    columns = "rule started_at ended_at periods hits peak_hits"
    assert ask(audits.alarm_episodes, columns, ingest_logs=log_lines) == [
        ("errors", hour(0), hour(0) + 10 * MINUTE, 2, 3, 2),
        ("errors", hour(0) + 15 * MINUTE, hour(0) + 20 * MINUTE, 1, 1, 1),
    ]

"""Naive row-by-row reference implementations of the library's batch calculations."""

import math
from collections import Counter, defaultdict
from dataclasses import dataclass, field
from fractions import Fraction


def trend_backtest(prices, window, balance=10_000.0, fee=0.001):
    """Return the ending balance, the trade count and the number of rows with a moving average."""
    windows = [prices[end - window : end] for end in range(window, len(prices) + 1)]
    sma_rows = [
        (values[-1], sum(values) / window) for values in windows if None not in values
    ]
    is_long, n_trades = False, 0
    for (prev_price, _), (price, sma) in zip(sma_rows, sma_rows[1:]):
        balance *= price / prev_price if is_long else 1
        if abs(price / sma - 1) > 1e-10 and is_long != (price > sma):
            is_long = not is_long
            n_trades = n_trades + 1
            balance = balance * (1 - fee)
    return balance, n_trades, len(sma_rows)


def exponential_average(values, span):
    alpha, averages = 2 / (span + 1), [values[0]]
    for value in values[1:]:
        averages.append(alpha * value + (1 - alpha) * averages[-1])
    return averages


def _round_half_up(amount, decimals):
    return Fraction(math.floor(amount * 10**decimals + Fraction(1, 2)), 10**decimals)


@dataclass
class Account:
    """A simulated account that processes every signal sequentially with exact rational arithmetic."""

    cash: Fraction = Fraction(100_000)
    saved_trades: int = 0
    held: dict = field(default_factory=dict)
    marks: dict = field(default_factory=dict)
    trades: list = field(default_factory=list)
    outcomes: dict = field(default_factory=lambda: defaultdict(Counter))
    cash_by_run: dict = field(default_factory=dict)

    def take(self, run_at, ticker, signal, close):
        self.outcomes[run_at][self._outcome(run_at, ticker, signal, close)] += 1
        self.cash_by_run[run_at] = self.cash

    def _outcome(self, run_at, ticker, signal, close):
        if ticker == "" or close <= 0:
            return "invalid_price_or_ticker"
        price = self.marks[ticker] = Fraction(repr(close))
        match signal, ticker in self.held:
            case "BUY", True:
                return "already_holding"
            case "BUY", False if self.cash < 10:
                return "insufficient_cash"
            case "BUY", False:
                quantity = _round_half_up(self.cash / 10 / price, 8)
                pnl = 0
                self.held[ticker], self.cash = (quantity, price), _round_half_up(
                    self.cash * 9 / 10, 2
                )
            case "SELL", True:
                quantity, avg_cost = self.held.pop(ticker)
                pnl, self.cash = (
                    quantity * (price - avg_cost),
                    self.cash + quantity * price,
                )
            case "SELL", False:
                return "no_position_to_sell"
            case _:
                return "signal_is_hold"
        self.trades.append(
            {
                "seq": len(self.trades) + 1,
                "run_at": run_at,
                "ticker": ticker,
                "action": signal,
                "quantity": float(quantity),
                "price": close,
                "pnl": float(pnl),
                "cash_after": float(self.cash),
            }
        )
        return "trades_executed"


def simulate_accounts(feed, portfolios):
    """Replay the signal feed and return each account's final state, keyed by session ID."""
    accounts = defaultdict(Account)
    for portfolio in portfolios:
        positions = {
            position["ticker"]: (
                Fraction(position["qty"]),
                Fraction(position["avg_cost"]),
            )
            for position in portfolio["positions"]
        }
        cash = Fraction(portfolio["cash"])
        accounts[portfolio["session_id"]] = Account(
            cash, portfolio["total_trades"], positions
        )

    def normalize_signal(row):
        signal = (
            "HOLD"
            if row["signal_composite"] is None
            else row["signal_composite"].upper()
        )
        ticker = (row["ticker"] or "").upper()
        return row["session_id"], row["run_at"], ticker, signal, row["close"] or 0.0

    for session_id, *signal_fields in sorted(map(normalize_signal, feed)):
        accounts[session_id].take(*signal_fields)
    return accounts


def collect_trades(accounts):
    return [
        {"session_id": session_id, **row}
        for session_id, account in accounts.items()
        for row in account.trades
    ]

"""Read-only reporting queries over the stored tables."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Row, SparkSession

from barwright.functions.tickers import Tickers, matches_tickers_ignore_case
from barwright.models.bad_ticks import detect_bad_ticks
from barwright.operators import (
    audits,
    backtest,
    ledger,
    prices,
    quotes,
    signals,
    valuation,
    views,
)
from barwright.operators.bars import (
    LOAD_LOOKBACK,
    get_latest_closes,
    parse_deliveries,
    build_revision_history,
    with_bar_metrics,
)
from barwright.operators.keyed import add_global_row_number
from barwright.operators.point_in_time import compute_point_in_time_signals
from barwright.operators.risk import compute_value_at_risk
from barwright.plans.gold import LOOKBACK_DAYS, read_latest_features
from barwright.schemas import (
    BAR_KEY,
    LIVE_QUOTES,
    OHLCV,
    PLAIN_BARS,
    PORTFOLIOS,
    SIGNAL_FEED,
    SNAPSHOT,
    TRADE_LOG,
)
from barwright.sources.bars import read_bars, read_raw_bars
from barwright.sources.frames import read_input
from barwright.sources.prices import read_prices
from barwright.sources.snapshot import read_snapshot
from barwright.workspace import materialize

PREVIEW_ROWS = 20


@dataclass(frozen=True)
class BarHistory:
    """The requested ``rows``, their total count, and a preview of the first twenty."""

    rows: DataFrame
    total_rows: int
    preview: list[Row]


@dataclass(frozen=True)
class TableAudit:
    """Audit results for all ``tickers``, the latest ``loads``, and the indicator ``zones``."""

    tickers: DataFrame
    loads: DataFrame
    zones: DataFrame


def bar_history(
    spark: SparkSession,
    bars_path: str,
    *,
    run_time: datetime,
    tickers: Tickers = None,
    lookback_days: int = LOOKBACK_DAYS,
) -> BarHistory:
    """Return recent bars for the given tickers, numbered in ticker and timestamp order."""
    recent_bars = read_bars(
        spark, bars_path, tickers, run_time - timedelta(days=lookback_days)
    )
    history = add_global_row_number(
        recent_bars.select(*BAR_KEY, *OHLCV), BAR_KEY, "position"
    )
    return BarHistory(history, history.count(), history.take(PREVIEW_ROWS))


def load_history(spark: SparkSession, silver_path: str, *, loads: int = 5) -> DataFrame:
    """List the latest silver loads, with the count of each load's rows still in the table."""
    return audits.load_history(read_bars(spark, silver_path), loads)


def indicator_zones(spark: SparkSession, gold_path: str) -> DataFrame:
    """Map each ticker's latest stored indicators to zones, directions and display strings."""
    latest_features = with_bar_metrics(read_latest_features(spark, gold_path))
    return views.indicator_zones(latest_features, "signal_composite")


def audit_tables(spark: SparkSession, silver_path: str, gold_path: str) -> TableAudit:
    """Report each ticker's latest load and signal, and how far its features lag behind its bars."""
    zones = materialize(indicator_zones(spark, gold_path))
    latest_signals = zones.selectExpr(
        "ticker", "timestamp AS signal_at", "signal_composite", "bb_zone", "rsi_zone"
    )
    lags = audits.feature_lag(
        read_bars(spark, silver_path), read_bars(spark, gold_path)
    )
    return TableAudit(
        lags.join(latest_signals, "ticker", "left"),
        load_history(spark, silver_path),
        zones,
    )


def past_signals(
    spark: SparkSession, raw_path: str, *, tickers: Tickers = None
) -> DataFrame:
    """Compute hourly point-in-time signals per ticker from the raw bars delivered by each hour."""
    deliveries = parse_deliveries(read_raw_bars(spark, raw_path, tickers))
    return compute_point_in_time_signals(build_revision_history(deliveries))


def bad_ticks(spark: SparkSession, bars_path: str) -> DataFrame:
    """List the bars whose price or volume is an outlier for their ticker."""
    return detect_bad_ticks(read_bars(spark, bars_path, schema=PLAIN_BARS))


def summarize_tickers(
    spark: SparkSession, bars_path: str, *, run_time: datetime
) -> DataFrame:
    """Report each ticker's row count, time range, freshness and average close and volume."""
    return audits.ticker_summary(read_bars(spark, bars_path), run_time - LOAD_LOOKBACK)


def count_signals(spark: SparkSession, gold_path: str) -> DataFrame:
    """Count the signals in the feature table by ticker and label."""
    return signals.compute_label_distribution(
        read_bars(spark, gold_path, schema=SNAPSHOT)
    )


def screen_signals(
    spark: SparkSession,
    snapshot_path: str,
    *,
    requests: Sequence[str] = ("all",),
    full: bool = False,
) -> DataFrame:
    """List the current signals for each requested label; empty if no snapshot exists yet."""
    return views.screen_snapshot(
        read_snapshot(spark, snapshot_path, missing_ok=True), requests, full
    )


def look_up_signals(
    spark: SparkSession, snapshot_path: str, *, tickers: Tickers
) -> DataFrame:
    """Return the current signals for the given tickers, ignoring case."""
    snapshot = read_snapshot(spark, snapshot_path, missing_ok=True)
    return snapshot.where(matches_tickers_ignore_case(tickers))


def advise_accounts(
    spark: SparkSession, snapshot_path: str, portfolios_path: str, signals_path: str
) -> DataFrame:
    """Derive recommendations from the published signals for the tickers each account follows."""
    return valuation.advise_accounts(
        read_input(spark, portfolios_path, PORTFOLIOS, "portfolios"),
        read_input(spark, signals_path, SIGNAL_FEED, "signal feed"),
        read_snapshot(spark, snapshot_path),
    )


def trend_regimes(spark: SparkSession, prices_path: str) -> DataFrame:
    """Return each ticker's regime (latest price vs. 7-row moving average) and suggested action."""
    return prices.compute_current_regimes(
        prices.build_price_series(read_prices(spark, prices_path))
    )


def quote_regimes(
    spark: SparkSession,
    prices_path: str,
    quotes_path: str,
    *,
    window: int = quotes.QUOTE_WINDOW,
) -> DataFrame:
    """Compare each ticker's live quote with its latest moving average over 5 to 200 rows."""
    live_quotes = read_input(spark, quotes_path, LIVE_QUOTES, "live quotes")
    series = prices.build_price_series(read_prices(spark, prices_path))
    return quotes.quote_regimes(series, live_quotes, window)


def sweep_windows(
    spark: SparkSession,
    prices_path: str,
    *,
    windows: Sequence[int] = backtest.SWEEP_WINDOWS,
    balance: float = backtest.DEFAULT_BACKTEST_CONFIG.balance,
    fee_rate: float = backtest.DEFAULT_BACKTEST_CONFIG.fee_rate,
) -> DataFrame:
    """Backtest the trend rule for each ticker and window size against buy-and-hold."""
    series = prices.build_price_series(read_prices(spark, prices_path))
    return backtest.window_sweep(
        series, windows, backtest.BacktestConfig(balance, fee_rate)
    )


def summarize_portfolios(
    spark: SparkSession, portfolios_path: str, bars_path: str
) -> DataFrame:
    """Value every portfolio at the latest closes in a bar table or the snapshot."""
    portfolios = read_input(spark, portfolios_path, PORTFOLIOS, "portfolios")
    return valuation.portfolio_summaries(
        portfolios, get_latest_closes(read_bars(spark, bars_path))
    )


def portfolio_risk(
    spark: SparkSession, portfolios_path: str, bars_path: str, prices_path: str
) -> DataFrame:
    """Compute one-day value at risk of each account's open positions from all past returns."""
    portfolios = read_input(spark, portfolios_path, PORTFOLIOS, "portfolios")
    positions = valuation.mark_to_market(
        portfolios, get_latest_closes(read_bars(spark, bars_path))
    )
    returns = prices.compute_daily_returns(
        prices.build_price_series(read_prices(spark, prices_path))
    )
    return compute_value_at_risk(portfolios, positions, returns)


def trade_history(
    spark: SparkSession, trades_path: str, *, limit: int = ledger.HISTORY_LENGTH
) -> DataFrame:
    """List each account's latest trades, capped at 100."""
    return ledger.get_recent_trades_page(
        read_input(spark, trades_path, TRADE_LOG, "trade log"), limit
    )

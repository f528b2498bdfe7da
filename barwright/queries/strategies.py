"""Backtests of the trend-following strategy and the composite signal."""

from pyspark.sql import DataFrame, SparkSession

from barwright.operators import backtest
from barwright.operators.window_search import find_best_windows
from barwright.plans.reports import sweep_windows
from barwright.queries.dataset import load, get_table_path
from barwright.queries.prices import load_daily_series


def window_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest SMA windows of 7, 20, 50 and 200 rows against buy-and-hold for each ticker."""
    return sweep_windows(spark, get_table_path(data_dir, "daily_prices"))


def buy_and_hold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's buy-and-hold ending balance from an initial balance of 10000."""
    return backtest.buy_and_hold_results(load_daily_series(spark, data_dir))


def equity_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily position and balance of the 20-row SMA strategy."""
    return backtest.equity_curve(load_daily_series(spark, data_dir))


def backtest_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute drawdown, time in the market and fees for the four SMA windows."""
    return backtest.sweep_risk(load_daily_series(spark, data_dir))


def best_window_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most profitable SMA window from 5 to 200 rows for each ticker."""
    return find_best_windows(load_daily_series(spark, data_dir))


def walk_forward_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each quarter using the window that performed best on all prior data."""
    return backtest.walk_forward(load_daily_series(spark, data_dir))


def composite_signal_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each ticker's BUY and SELL signals, net of fees, against buy-and-hold."""
    return backtest.signal_backtest(load(spark, data_dir, "stored_bars"))


def signal_forward_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute forward returns over 1, 6 and 24 bars for each signal type."""
    return backtest.forward_returns(load(spark, data_dir, "stored_bars"))

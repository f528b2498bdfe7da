"""Recovery, audit, valuation and reporting queries for portfolios and the trade log."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import aggregate, col, inline_outer, lit, map_values, size

from barwright.operators import ledger, valuation, views
from barwright.operators.bars import get_latest_closes
from barwright.plans import exports, portfolios, reports
from barwright.queries.dataset import NOW, load, get_table_path
from barwright.schemas import TRADE_LOG
from barwright.sources.json_lines import read_json_lines
from barwright.workspace import new_scratch_path


def recover_portfolios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the trade log onto the portfolio backup and return one row per open position."""
    path = f"{new_scratch_path(spark, 'recovery')}/portfolios"
    backup_path = get_table_path(data_dir, "portfolios")
    trades_path = get_table_path(data_dir, "trade_log")
    portfolios.recover_portfolios(spark, backup_path, trades_path, path)
    recovered_df = portfolios.portfolio_table(spark, path).read()
    return recovered_df.select(
        "session_id", inline_outer("positions"), "cash", "total_trades", "replayed"
    )


def portfolio_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild every account from the trade log alone and return one row per open position."""
    path = f"{new_scratch_path(spark, 'rebuild')}/portfolios"
    accounts_path = get_table_path(data_dir, "portfolios")
    trades_path = get_table_path(data_dir, "trade_log")
    portfolios.rebuild_portfolios(spark, accounts_path, trades_path, path)
    rebuilt_df = portfolios.portfolio_table(spark, path).read()
    return rebuilt_df.select(
        "session_id",
        inline_outer("positions"),
        "cash",
        "total_trades",
        col("created_at").alias("first_trade_at"),
        col("updated_at").alias("last_trade_at"),
    )


def export_portfolios_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export portfolios as JSON and return each document with summary values parsed from it."""
    path = new_scratch_path(spark, "portfolios-json")
    exports.export_portfolios(spark, get_table_path(data_dir, "portfolios"), path)
    cost_basis = aggregate(
        map_values("positions"),
        lit(0.0),
        lambda acc, position: acc
        + position["qty"].cast("double") * position["avg_cost"].cast("double"),
    )
    return read_json_lines(spark, path, exports.PORTFOLIO_DOCUMENT).select(
        "session_id",
        col("cash").cast("double"),
        size("positions").cast("bigint").alias("open_positions"),
        cost_basis.alias("cost_basis"),
        "total_trades",
        "created_at",
        "updated_at",
        "json",
    )


def reconcile_portfolios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each saved portfolio with the trades logged up to the time it was saved."""
    return ledger.reconcile(
        load(spark, data_dir, "portfolios"), load(spark, data_dir, "trade_log")
    )


def duplicate_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate trades logged by retried runs."""
    return ledger.find_retried_trades(load(spark, data_dir, "trade_log"))


def pnl_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up turnover, realized P&L and win rate at four aggregation levels."""
    return ledger.compute_profit_rollup(load(spark, data_dir, "trade_log"))


def recent_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 most recent trades for each account."""
    return reports.trade_history(spark, get_table_path(data_dir, "trade_log"))


def export_trades_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the full trade log as JSON Lines and return each line with its parsed values."""
    path = new_scratch_path(spark, "trades-json")
    exports.export_trades(spark, get_table_path(data_dir, "trade_log"), path)
    return read_json_lines(spark, path, TRADE_LOG)


def format_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the trade log as account statement lines."""
    return views.format_statement_lines(load(spark, data_dir, "trade_log"))


def mark_to_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value each saved position at its ticker's latest closing price."""
    latest_closes_df = get_latest_closes(load(spark, data_dir, "stored_bars"))
    return valuation.mark_to_market(
        load(spark, data_dir, "portfolios"), latest_closes_df
    )


def portfolio_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize cash, value, positions, trades and P&L for each saved portfolio."""
    paths = get_table_path(data_dir, "portfolios"), get_table_path(
        data_dir, "stored_bars"
    )
    return reports.summarize_portfolios(spark, *paths)


def portfolio_value_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute one-day value at risk of each account's open positions from all historical returns."""
    paths = (
        get_table_path(data_dir, name)
        for name in ("portfolios", "stored_bars", "daily_prices")
    )
    return reports.portfolio_risk(spark, *paths)


def account_value_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's end-of-day values through yesterday."""
    trades_df = load(spark, data_dir, "trade_log")
    bars_df = load(spark, data_dir, "stored_bars")
    return valuation.compute_daily_account_values(
        trades_df, bars_df, NOW.date() - timedelta(days=1)
    )


def trade_price_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each trade's price with the last bar completed by then to detect stale signals."""
    trades_df = load(spark, data_dir, "trade_log")
    bars_df = load(spark, data_dir, "stored_bars")
    return valuation.check_trade_prices(trades_df, bars_df)

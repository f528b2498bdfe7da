"""Jobs that restore portfolios from the trade log."""

from pyspark.sql import DataFrame, SparkSession

from barwright.operators import ledger
from barwright.schemas import LONG, PORTFOLIOS, TRADE_LOG, build_schema
from barwright.sources.frames import read_input
from barwright.sources.tables import Table


def portfolio_table(spark: SparkSession, path: str) -> Table:
    """Return the portfolio table: one row per account, with its ``replayed`` trade count."""
    return Table(spark, path, build_schema(PORTFOLIOS, replayed=LONG), ("session_id",))


def _read_trade_log(spark: SparkSession, path: str) -> DataFrame:
    return read_input(spark, path, TRADE_LOG, "trade log")


def recover_portfolios(
    spark: SparkSession, backup_path: str, trades_path: str, portfolios_path: str
) -> None:
    """Replay the trades logged since the backup and upsert the recovered portfolios."""
    backup = read_input(spark, backup_path, PORTFOLIOS, "portfolio backup")
    recovered = ledger.recover_portfolios(backup, _read_trade_log(spark, trades_path))
    portfolio_table(spark, portfolios_path).upsert(recovered)


def rebuild_portfolios(
    spark: SparkSession, accounts_path: str, trades_path: str, portfolios_path: str
) -> None:
    """Rebuild the portfolio table from the trade log, using only the IDs of the known accounts."""
    accounts = read_input(spark, accounts_path, PORTFOLIOS, "accounts")
    rebuilt = ledger.rebuild_portfolios(_read_trade_log(spark, trades_path), accounts)
    portfolio_table(spark, portfolios_path).overwrite(rebuilt)

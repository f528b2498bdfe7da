"""JSON exports of the current signals, the saved portfolios and the trade log."""

from pyspark.sql import SparkSession
from pyspark.sql.functions import map_from_arrays, transform
from pyspark.sql.types import MapType

from barwright.operators.ledger import get_latest_trades
from barwright.schemas import (
    AMOUNT,
    LONG,
    PORTFOLIOS,
    TEXT,
    TIMESTAMP,
    TRADE_LOG,
    build_schema,
)
from barwright.sources.frames import read_input
from barwright.sources.json_lines import write_json_lines
from barwright.sources.snapshot import read_snapshot

PORTFOLIO_DOCUMENT = build_schema(
    session_id=TEXT,
    cash=AMOUNT,
    positions=MapType(TEXT, build_schema(qty=AMOUNT, avg_cost=AMOUNT)),
    total_trades=LONG,
    created_at=TIMESTAMP,
    updated_at=TIMESTAMP,
)


def export_signals(spark: SparkSession, snapshot_path: str, export_path: str) -> None:
    """Write the published snapshot as one JSON object per ticker."""
    write_json_lines(read_snapshot(spark, snapshot_path), export_path)


def export_portfolios(
    spark: SparkSession, portfolios_path: str, export_path: str
) -> None:
    """Write one JSON document per account, with its positions keyed by ticker."""
    positions_by_ticker = map_from_arrays(
        "positions.ticker",
        transform("positions", lambda position: position.dropFields("ticker")),
    )
    portfolios = read_input(spark, portfolios_path, PORTFOLIOS, "portfolios")
    write_json_lines(
        portfolios.withColumn("positions", positions_by_ticker), export_path
    )


def export_trades(
    spark: SparkSession, trades_path: str, export_path: str, *, limit: int | None = None
) -> None:
    """Write one JSON object per trade, optionally only the latest ``limit`` per account."""
    trades = read_input(spark, trades_path, TRADE_LOG, "trade log")
    if limit is not None:
        trades = get_latest_trades(trades, limit).drop("trade_rank")
    write_json_lines(trades, export_path)

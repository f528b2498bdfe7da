"""Access to a dataset snapshot: a directory with one ``<name>.parquet`` per input table."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from barwright import schemas
from barwright.sources.frames import read_input

# The dataset's snapshot time, which queries use as the current time.
NOW = datetime(2025, 4, 2, tzinfo=UTC)
ONE_WEEK_AGO = NOW - timedelta(days=7)

TABLE_SCHEMAS = {
    "bronze_bars": schemas.RAW_BARS,
    "stored_bars": schemas.STORED_BARS,
    "vendor_quotes": schemas.VENDOR_QUOTES,
    "daily_prices": schemas.DAILY_PRICES,
    "live_quotes": schemas.LIVE_QUOTES,
    "signal_feed": schemas.SIGNAL_FEED,
    "portfolios": schemas.PORTFOLIOS,
    "trade_log": schemas.TRADE_LOG,
    "ingest_logs": schemas.INGEST_LOGS,
}


def get_table_path(data_dir: str, table_name: str) -> str:
    """Return the path of an input table."""
    return f"{data_dir}/{table_name}.parquet"


def load(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return read_input(
        spark,
        get_table_path(data_dir, table_name),
        TABLE_SCHEMAS[table_name],
        f"table {table_name}",
    )

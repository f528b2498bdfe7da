"""The signal snapshot, and what readers and accounts get from it."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from barwright.operators import features, views
from barwright.plans import reports
from barwright.plans.exports import export_signals
from barwright.plans.gold import publish_signals
from barwright.queries.dataset import load, get_table_path
from barwright.schemas import SNAPSHOT
from barwright.sources.json_lines import read_json_lines
from barwright.sources.snapshot import read_snapshot
from barwright.workspace import new_scratch_path


def create_snapshot_file(spark: SparkSession, data_dir: str) -> str:
    """Publish the dataset's current signals to a new file and return its path."""
    path = f"{new_scratch_path(spark, 'signals')}/snapshot.parquet"
    publish_signals(spark, get_table_path(data_dir, "stored_bars"), path)
    return path


def publish_signal_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the latest signal for each ticker and read the snapshot back."""
    return read_snapshot(spark, create_snapshot_file(spark, data_dir))


def export_signals_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the snapshot as JSON Lines and return each line with its parsed values."""
    path = new_scratch_path(spark, "signals-json")
    export_signals(spark, create_snapshot_file(spark, data_dir), path)
    return read_json_lines(spark, path, SNAPSHOT)


def signal_screen(
    spark: SparkSession, data_dir: str, requests: Sequence[str] = ("buy", "Sell", "any")
) -> DataFrame:
    """Filter the current signals by label and include matched and total counts."""
    return reports.screen_signals(
        spark, create_snapshot_file(spark, data_dir), requests=requests
    )


def lookup_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the current signal for each raw ticker string in the accounts' signal feed."""
    requests = load(spark, data_dir, "signal_feed").selectExpr("ticker AS request")
    return views.look_up_tickers(publish_signal_snapshot(spark, data_dir), requests)


def indicator_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each ticker's latest indicators as zones and display text for a signal report."""
    return views.indicator_zones(
        features.compute_latest_indicators(load(spark, data_dir, "stored_bars"))
    )


def snapshot_to_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the current signals to trading decisions for each account's held or watched tickers."""
    account_paths = get_table_path(data_dir, "portfolios"), get_table_path(
        data_dir, "signal_feed"
    )
    return reports.advise_accounts(
        spark, create_snapshot_file(spark, data_dir), *account_paths
    )

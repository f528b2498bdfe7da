"""Queries that compute and store indicators and signals for silver bars."""

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from barwright.operators import indicators, signals
from barwright.operators.exponential import compute_exponential_macd
from barwright.operators.features import FEATURE_LOOKBACK
from barwright.operators.timeline import Timeline
from barwright.plans import gold, reports, restatement
from barwright.plans.hourly import run_hourly
from barwright.queries.bars import create_silver_table
from barwright.queries.dataset import NOW, load, get_table_path
from barwright.schemas import BAR_KEY, VOTES
from barwright.sources.bars import BY_TICKER, gold_table
from barwright.sources.snapshot import read_snapshot
from barwright.workspace import new_scratch_path


def _compute_bar_indicators(
    spark: SparkSession,
    data_dir: str,
    transforms: Sequence[Callable[[Timeline], Timeline]],
    columns: Sequence[str],
) -> DataFrame:
    timeline = Timeline.of(
        load(spark, data_dir, "stored_bars"), lookback=FEATURE_LOOKBACK
    )
    return timeline.then(*transforms).to_frame().select(*BAR_KEY, *columns)


def moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the five moving averages of the closing price."""
    return _compute_bar_indicators(
        spark, data_dir, [indicators.moving_averages], [*indicators.TREND_AVERAGES]
    )


def macd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the MACD line, signal line, histogram and crossover vote."""
    transforms = [indicators.moving_averages, indicators.macd, signals.macd_vote]
    columns = ["macd_line", "macd_signal", "macd_hist", "signal_macd"]
    return _compute_bar_indicators(spark, data_dir, transforms, columns)


def rsi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 14-bar relative strength index and its vote."""
    return _compute_bar_indicators(
        spark, data_dir, [indicators.rsi, signals.rsi_vote], ["rsi_14", "signal_rsi"]
    )


def bollinger_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 20-bar Bollinger Bands, bandwidth, %B and the resulting vote."""
    transforms = [
        indicators.moving_averages,
        indicators.bollinger_bands,
        signals.band_vote,
    ]
    columns = ["bb_upper", "bb_lower", "bb_width", "bb_pct_b", "signal_bb"]
    return _compute_bar_indicators(spark, data_dir, transforms, columns)


def rolling_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 20-bar rolling standard deviation of open-to-close percent changes."""
    return _compute_bar_indicators(
        spark, data_dir, [indicators.volatility], ["close_pct_change", "volatility_20"]
    )


def cumulative_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the volume-weighted average price since each ticker's first bar."""
    return _compute_bar_indicators(spark, data_dir, [indicators.vwap], ["vwap"])


def volume_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bar's volume z-score over a 20-bar rolling window."""
    return _compute_bar_indicators(
        spark, data_dir, [indicators.volume_zscore], ["volume_avg_20", "volume_z_20"]
    )


def golden_cross(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 5-bar and 20-bar moving averages and their crossover vote."""
    transforms = [indicators.moving_averages, signals.golden_cross_vote]
    return _compute_bar_indicators(
        spark, data_dir, transforms, ["sma_5", "sma_20", "signal_golden_cross"]
    )


def composite_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the four indicator votes and the BUY, SELL or HOLD label for each bar."""
    columns = ["close", *VOTES, "vote_sum", "signal_composite"]
    return _compute_bar_indicators(spark, data_dir, [signals.with_signals], columns)


def signal_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of signal labels for each ticker."""
    return signals.compute_label_distribution(composite_signals(spark, data_dir))


def recursive_ema_macd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recursive EMAs and their MACD; the gold table uses simple moving averages instead."""
    return compute_exponential_macd(load(spark, data_dir, "stored_bars"))


def point_in_time_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's hourly signals using only the raw bars delivered as of each hour."""
    return reports.past_signals(spark, get_table_path(data_dir, "bronze_bars"))


def create_gold_table(
    spark: SparkSession, data_dir: str, layout: str | None = None
) -> str:
    """Build a new gold feature table from the dataset's stored bars and return its path."""
    path = f"{new_scratch_path(spark, 'features')}/gold"
    gold.backfill_gold(
        spark,
        get_table_path(data_dir, "stored_bars"),
        path,
        run_time=NOW,
        layout=layout,
    )
    return path


def gold_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the gold table for the full history of every ticker."""
    return gold_table(spark, create_gold_table(spark, data_dir)).read()


def _create_twice_refreshed_gold_table(spark: SparkSession, data_dir: str) -> str:
    scratch_dir = new_scratch_path(spark, "features")
    yesterday = NOW - timedelta(days=1)
    paths = (
        get_table_path(data_dir, "stored_bars"),
        f"{scratch_dir}/gold",
        f"{scratch_dir}/snapshot.parquet",
    )
    gold.refresh_gold(spark, *paths, run_time=yesterday, visible_before=yesterday)
    gold.refresh_gold(spark, *paths, run_time=NOW)
    return f"{scratch_dir}/gold"


def gold_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gold table after yesterday's initial refresh and today's incremental merge."""
    return gold_table(spark, _create_twice_refreshed_gold_table(spark, data_dir)).read()


def republish_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish the signal snapshot using only the refreshed gold table."""
    path = f"{new_scratch_path(spark, 'signals')}/snapshot.parquet"
    gold.republish_snapshot(
        spark, _create_twice_refreshed_gold_table(spark, data_dir), path
    )
    return read_snapshot(spark, path)


def restate_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restate the gold table with late and corrected historical bars, one hour after ``NOW``."""
    table_paths = create_silver_table(spark, data_dir, BY_TICKER), create_gold_table(
        spark, data_dir, BY_TICKER
    )
    scratch_dir = new_scratch_path(spark, "restatement")
    bronze_path = get_table_path(data_dir, "bronze_bars")
    output_paths = f"{scratch_dir}/snapshot.parquet", f"{scratch_dir}/quarantine"
    restatement.restate_history(
        spark,
        bronze_path,
        *table_paths,
        *output_paths,
        run_time=NOW + timedelta(hours=1),
    )
    return gold_table(spark, table_paths[1]).read()


def bronze_to_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full hourly pipeline and return the latest signal for each active ticker."""
    scratch_dir = new_scratch_path(spark, "hourly")
    bronze_path = get_table_path(data_dir, "bronze_bars")
    snapshot_path = f"{scratch_dir}/snapshot.parquet"
    run_hourly(
        spark,
        bronze_path,
        create_silver_table(spark, data_dir),
        f"{scratch_dir}/gold",
        snapshot_path,
        run_time=NOW,
    )
    return read_snapshot(spark, snapshot_path)

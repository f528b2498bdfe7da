"""Queries for vendor files, daily price series and trend regimes."""

from pyspark.sql import DataFrame, SparkSession

from barwright.operators import prices, quotes, vendor
from barwright.plans import prices as jobs
from barwright.plans import reports, watchdog
from barwright.queries.dataset import ONE_WEEK_AGO, load, get_table_path
from barwright.schemas import CLEANED_QUOTES
from barwright.sources.prices import cleaned_table, feature_table
from barwright.workspace import new_scratch_path


def load_daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the dataset's prices, deduplicated to one row per ticker and day."""
    return prices.build_price_series(load(spark, data_dir, "daily_prices"))


def vendor_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each landed vendor file's validation status and any rejection reason."""
    return vendor.file_report(load(spark, data_dir, "vendor_quotes"))


def clean_vendor_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and store all valid vendor files, then return their typed rows."""
    store = jobs.PriceStore(new_scratch_path(spark, "prices"))
    jobs.clean_files(
        load(spark, data_dir, "vendor_quotes"), store.cleaned, store.file_report
    )
    return cleaned_table(spark, store.cleaned).read().select(CLEANED_QUOTES.names)


def vendor_files_to_regime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge new vendor files into the price history and return each ticker's regime."""
    store = jobs.PriceStore(new_scratch_path(spark, "prices"))
    jobs.merge_into_history(load(spark, data_dir, "daily_prices"), store.history)
    return jobs.run_price_pipeline(load(spark, data_dir, "vendor_quotes"), store)


def price_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the feature table of prices with their strict 7-row SMA."""
    store = jobs.PriceStore(new_scratch_path(spark, "prices"))
    jobs.build_price_features(
        spark, get_table_path(data_dir, "daily_prices"), store.features
    )
    return feature_table(spark, store.features).read()


def sma_strict(
    spark: SparkSession, data_dir: str, window: int = quotes.QUOTE_WINDOW
) -> DataFrame:
    """Return each price with the SMA used to classify live quotes, for charting."""
    return prices.compute_strict_sma(load_daily_series(spark, data_dir), window)


def daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute returns between consecutive rows for each ticker."""
    return prices.compute_daily_returns(load_daily_series(spark, data_dir))


def trend_regime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's regime (latest price vs. 7-row SMA) and recommended action."""
    return reports.trend_regimes(spark, get_table_path(data_dir, "daily_prices"))


def regime_flips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every regime change with the duration of the new regime."""
    return prices.compute_regime_periods(load_daily_series(spark, data_dir))


def market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily share of tickers in an uptrend."""
    return prices.compute_market_breadth(load_daily_series(spark, data_dir))


def regime_watchdog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts from three watchdog runs: a week ago, now, and a rerun with no new data."""
    prices_path = get_table_path(data_dir, "daily_prices")
    work_dir = new_scratch_path(spark, "watchdog")
    for run, visible_before in enumerate((ONE_WEEK_AGO, None, None), start=1):
        watchdog.watch_regimes(
            spark, prices_path, work_dir, run=run, visible_before=visible_before
        )
    return watchdog.alert_log(spark, work_dir).read()


def quote_regime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each ticker's live quote against its latest 50-row SMA."""
    paths = get_table_path(data_dir, "daily_prices"), get_table_path(
        data_dir, "live_quotes"
    )
    return reports.quote_regimes(spark, *paths)

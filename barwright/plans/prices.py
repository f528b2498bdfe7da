"""Daily price pipeline: vendor file ingestion, price history, feature series and regimes."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from barwright.functions.times import utc_date
from barwright.operators import keyed, prices, quotes, vendor
from barwright.schemas import QUOTE_AVERAGES
from barwright.sources.loose_files import list_files, read_files
from barwright.sources.prices import (
    cleaned_table,
    feature_table,
    file_report_table,
    history_table,
    read_prices,
)
from barwright.sources.tables import Table
from barwright.sources.vendor_files import (
    list_cleaned_copies,
    normalize_vendor_rows,
    with_vendor_columns,
    write_cleaned_copies,
)
from barwright.workspace import materialize

log = logging.getLogger(__name__)


def _write_report(report_df: DataFrame, report_path: str) -> None:
    fetch_date = utc_date(vendor.parse_fetch_time(col("file_key")))
    table = file_report_table(report_df.sparkSession, report_path)
    table.upsert(report_df.withColumn("fetch_date", fetch_date))
    status_counts = dict(report_df.groupBy("status").count().collect())
    has_failures = status_counts.keys() - {vendor.SAVED, vendor.IGNORED}
    level = logging.WARNING if has_failures else logging.INFO
    log.log(
        level, "vendor files by outcome: %s; details in %s", status_counts, report_path
    )


def clean_files(
    rows: DataFrame,
    cleaned_path: str,
    report_path: str,
    rejected_df: DataFrame | None = None,
) -> DataFrame:
    """Upsert and return the cleaned rows of all valid files, replacing their previous output.

    Invalid files are skipped without blocking the others. The report records the status of every
    file, including those rejected at read time (``rejected_df``).
    """
    report_df = materialize(vendor.file_report(rows, rejected_df))
    cleaned_df = materialize(vendor.clean_rows(rows, report_df))
    output_df = cleaned_df.withColumn("fetch_date", utc_date("fetched_at"))
    cleaned_table(rows.sparkSession, cleaned_path).upsert(
        output_df, keyed.upsert_groups
    )
    _write_report(report_df, report_path)
    return cleaned_df


def ingest_vendor_files(
    spark: SparkSession, landing_path: str, cleaned_path: str, report_path: str
) -> DataFrame:
    """Write a cleaned copy of each valid vendor file, then write and return the file report.

    Extra vendor columns are preserved. Schemas may differ between files, so each is written to its
    own directory, which is overwritten on reprocessing. The job is safe to rerun if interrupted.
    """
    landing_files = read_files(list_files(spark, landing_path))
    report_df = materialize(
        vendor.file_report(normalize_vendor_rows(landing_files), landing_files.rejected)
    )
    existing_copies = list_cleaned_copies(spark, cleaned_path)
    for group in landing_files.groups:
        cleaned_df = vendor.clean_rows(with_vendor_columns(group), report_df, ["row"])
        write_cleaned_copies(cleaned_df, cleaned_path, existing_copies)
    _write_report(report_df, report_path)
    return report_df


def merge_into_history(fetched_df: DataFrame, history_path: str) -> None:
    """Merge fetched prices into the history, keeping the latest fetch regardless of arrival order."""
    history_table(fetched_df.sparkSession, history_path).absorb(
        fetched_df,
        choose=lambda versions_df: prices.deduplicate_prices(versions_df, ["volume"]),
    )


def build_price_features(
    spark: SparkSession, prices_path: str, features_path: str
) -> None:
    """Compute features from the given prices and overwrite the feature table."""
    series_df = prices.build_price_series(read_prices(spark, prices_path), ["volume"])
    feature_table(spark, features_path).overwrite(prices.price_features(series_df))


def build_quote_averages(
    spark: SparkSession,
    prices_path: str,
    averages_path: str,
    *,
    window: int = quotes.QUOTE_WINDOW,
) -> None:
    """Write each ticker's latest average, used as the baseline for its live quotes."""
    averages_df = quotes.quote_averages(
        prices.build_price_series(read_prices(spark, prices_path)), window
    )
    Table(spark, averages_path, QUOTE_AVERAGES, ("ticker",)).overwrite(averages_df)


@dataclass(frozen=True)
class PriceStore:
    """Table paths for the price pipeline under a common root directory."""

    root: str

    @property
    def cleaned(self) -> str:
        return f"{self.root}/cleaned"

    @property
    def file_report(self) -> str:
        return f"{self.root}/file_report"

    @property
    def history(self) -> str:
        return f"{self.root}/history"

    @property
    def features(self) -> str:
        return f"{self.root}/features"


def run_price_pipeline(
    rows: DataFrame, store: PriceStore, rejected_df: DataFrame | None = None
) -> DataFrame:
    """Clean and merge prices, update features, and return each ticker's regime and series length.

    The first run computes features for the full history; later runs recompute only the tickers in
    the input files. Every stage is idempotent, so an interrupted run can be retried with the same files.
    """
    spark = rows.sparkSession
    cleaned_df = clean_files(rows, store.cleaned, store.file_report, rejected_df)
    merge_into_history(cleaned_df, store.history)
    history = history_table(spark, store.history)
    features = feature_table(spark, store.features)
    features.resume()
    if features.exists():
        tickers_df = cleaned_df.select("ticker").distinct()
        affected_df = keyed.skew_aware_join(
            history.read_alongside(cleaned_df), tickers_df, ["ticker"], "left_semi"
        )
    else:
        affected_df = history.read()
    features.upsert(
        prices.price_features(prices.nullify_invalid_prices(affected_df)),
        outline=affected_df,
    )
    return prices.get_regimes_from_features(features.read())


def load_vendor_files(
    spark: SparkSession, landing_path: str, store_path: str
) -> DataFrame:
    """Run the price pipeline on the vendor files under a landing directory."""
    landing_files = read_files(list_files(spark, landing_path))
    return run_price_pipeline(
        normalize_vendor_rows(landing_files),
        PriceStore(store_path),
        landing_files.rejected,
    )

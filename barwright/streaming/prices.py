"""Clean vendor files as they land, and alert on regime flips as prices arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter

from barwright.functions.times import utc_quarter
from barwright.operators.keyed import skew_aware_join, get_top_n_per_key
from barwright.operators.prices import (
    TREND_WINDOW,
    build_price_series,
    build_regime_alerts,
)
from barwright.plans.prices import clean_files
from barwright.schemas import (
    BAR_KEY,
    DATE,
    DOUBLE,
    REGIME_ALERTS,
    TEXT,
    TIMESTAMP,
    build_schema,
)
from barwright.sources.loose_files import list_files, read_files
from barwright.sources.tables import Table
from barwright.sources.vendor_files import normalize_vendor_rows
from barwright.workspace import materialize

_SERIES_SCHEMA = build_schema(ticker=TEXT, timestamp=TIMESTAMP, price=DOUBLE)


def vendor_file_stream(
    listing: DataFrame, landing_path: str, cleaned_path: str, report_path: str
) -> DataStreamWriter:
    """Clean each incoming vendor file, regardless of its column types, and report invalid ones.

    A zero-byte file triggers a batch but is not included in it, so each batch lists such files
    separately.
    """

    def process_batch(batch: DataFrame, _: int) -> None:
        empty_files = list_files(batch.sparkSession, landing_path).where("length = 0")
        raw_files = read_files(batch.unionByName(empty_files))
        clean_files(
            normalize_vendor_rows(raw_files),
            cleaned_path,
            report_path,
            raw_files.rejected,
        )

    return listing.writeStream.foreachBatch(process_batch)


def vendor_stream(
    rows: DataFrame, cleaned_path: str, report_path: str
) -> DataStreamWriter:
    """Clean vendor files that arrive as text rows. A file's rows must not span batches."""

    def process_batch(batch: DataFrame, _: int) -> None:
        clean_files(batch, cleaned_path, report_path)

    return rows.writeStream.foreachBatch(process_batch)


def regime_flip_table(spark: SparkSession, path: str) -> Table:
    """Return the table of all regime flips detected by the stream."""
    return Table(
        spark, path, build_schema(REGIME_ALERTS, quarter=DATE), BAR_KEY, ("quarter",)
    )


def regime_flip_stream(
    prices: DataFrame, alerts_path: str, state_path: str
) -> DataStreamWriter:
    """Record each ticker's regime flips, ignoring prices no newer than its latest processed one.

    The state is each ticker's last seven rows, which determine its regime and seed its next moving
    average. Storing them in a table allows reuse of the batch operator, which splits long series.
    """

    def process_batch(batch: DataFrame, _: int) -> None:
        spark = batch.sparkSession
        state = Table(spark, state_path, _SERIES_SCHEMA, ("ticker",))
        state.resume()
        previous_prices = state.read()
        watermark = col("seen")
        watermarks = previous_prices.groupBy("ticker").agg(
            F.max("timestamp").alias("seen")
        )
        new_rows = skew_aware_join(batch, watermarks, ["ticker"]).where(
            watermark.isNull() | (col("timestamp") > watermark)
        )
        new_prices = build_price_series(new_rows).withColumn("is_new", lit(True))
        series = materialize(
            new_prices.unionByName(previous_prices, allowMissingColumns=True)
        )
        flips = build_regime_alerts(series).withColumn(
            "quarter", utc_quarter("timestamp")
        )
        # Write alerts first: if the job fails between the writes, the old state reproduces them.
        regime_flip_table(spark, alerts_path).insert_missing(
            materialize(flips.where("is_new"))
        )
        state.overwrite(
            get_top_n_per_key(series, ["ticker"], ["timestamp"], TREND_WINDOW, "_age")
        )

    return prices.writeStream.foreachBatch(process_batch)

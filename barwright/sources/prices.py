"""Daily price storage: cleaned vendor rows, price history and feature series."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from barwright import schemas
from barwright.errors import JobError
from barwright.functions.times import assume_utc
from barwright.operators import vendor
from barwright.schemas import BAR_KEY, DATE, LONG, TEXT, TIMESTAMP, build_schema
from barwright.sources.frames import require
from barwright.sources.tables import Table, bucketed_table


def cleaned_table(spark: SparkSession, path: str) -> Table:
    """Return the cleaned quote table, sorted by file key and partitioned by its fetch date."""
    schema = build_schema(
        schemas.CLEANED_QUOTES, file_key=TEXT, fetched_at=TIMESTAMP, fetch_date=DATE
    )
    return Table(spark, path, schema, ("cleaned_key", "file_key"), ("fetch_date",))


def file_report_table(spark: SparkSession, path: str) -> Table:
    """Return the table that records the result of each file's latest cleaning attempt."""
    schema = build_schema(
        build_schema(
            file_key=TEXT,
            status=TEXT,
            total_rows=LONG,
            bad_timestamps=LONG,
            bad_prices=LONG,
        ),
        fetch_date=DATE,
    )
    return Table(spark, path, schema, ("file_key",), ("fetch_date",))


def history_table(spark: SparkSession, path: str) -> Table:
    """Return the table of the latest fetched price per ticker and day, bucketed by ticker."""
    return bucketed_table(spark, path, schemas.DAILY_PRICES, BAR_KEY)


def feature_table(spark: SparkSession, path: str) -> Table:
    """Return the table of prices with their 7-row moving averages, bucketed by ticker."""
    return bucketed_table(spark, path, schemas.PRICE_FEATURES, BAR_KEY)


def read_prices(spark: SparkSession, path: str) -> DataFrame:
    """Read cleaned prices with an inferred schema and cast them to ``DAILY_PRICES``.

    Single-ticker files may omit ``ticker`` and ``fetched_at``; both are parsed from the file name.
    """
    require(spark, path, "price table")
    df = spark.read.parquet(path)
    if missing_columns := sorted({"timestamp", "price"} - set(df.columns)):
        raise JobError(
            f"the prices at {path} lack {missing_columns}; they have {df.columns}"
        )
    file_name = col("_metadata.file_name")
    defaults = {
        "ticker": vendor.parse_file_ticker(file_name),
        "volume": lit(None),
        "fetched_at": vendor.parse_fetch_time(file_name),
    }
    fallback_columns = {
        name: value for name, value in defaults.items() if name not in df.columns
    }
    utc_columns = {
        name: assume_utc(name) for name, dtype in df.dtypes if dtype == "timestamp_ntz"
    }
    df = df.withColumns(fallback_columns | utc_columns)
    return df.select(
        *(col(field.name).cast(field.dataType) for field in schemas.DAILY_PRICES)
    )

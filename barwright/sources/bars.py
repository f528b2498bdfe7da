"""Bar storage for the raw (bronze), clean (silver) and feature (gold) layers.

Silver and gold tables support three partition layouts, which jobs detect automatically:

* ``day``, the default, partitions by day. An hourly load rewrites only the affected days, and a
  ticker filter skips Parquet pages, since files are sorted by ticker and timestamp.
* ``ticker`` partitions by ticker. Reading or restating a ticker opens only that ticker's files,
  but a load rewrites the full history of each affected ticker.
* ``ticker-month`` partitions by ticker and month, so an hourly load rewrites only the current
  month. Use it when a ticker's monthly data fills a file; otherwise it creates many small files.
"""

import re
from collections.abc import Callable
from datetime import date, datetime
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    isnull,
    last_day,
    lit,
    make_date,
    sha2,
    substring,
    substring_index,
    when,
)
from pyspark.sql.types import StructType

from barwright import schemas
from barwright.errors import JobError
from barwright.functions.tickers import Tickers, matches_tickers, normalize_tickers
from barwright.functions.times import as_utc, timestamp_literal, utc_date
from barwright.operators.keyed import skew_aware_join
from barwright.schemas import (
    BAR_KEY,
    DATE,
    DATE_PARTS,
    RAW_BARS,
    STORED_BARS,
    TEXT,
    build_schema,
)
from barwright.session import small_file_settings
from barwright.sources import files
from barwright.sources.frames import empty, require
from barwright.sources.tables import Table, hash_bucket

BY_DAY, BY_TICKER, BY_TICKER_MONTH = LAYOUTS = ("day", "ticker", "ticker-month")

_DATE_PARTITION_COLUMNS = tuple(DATE_PARTS.names)
_SYMBOL, _GROUP = "symbol", "ticker_group"
_SAFE_TICKER_PATTERN = r"\A[A-Z][A-Z0-9]{0,15}([.-][A-Z0-9]{1,15})?\z"


def _ticker_partition_value(ticker: Column) -> Column:
    """Return the ticker as a partition value, hashed if it is null, empty or not path-safe.

    The original ticker is also stored in the data files, so any string round-trips unchanged.
    """
    digest = sha2(concat_ws("", isnull(ticker).cast(TEXT), ticker), 256)
    hashed = concat(lit("x"), substring(digest, 1, 16))
    return when(ticker.rlike(_SAFE_TICKER_PATTERN), ticker).otherwise(hashed)


def _detect_partition_column(spark: SparkSession, path: str) -> str:
    """Infer the partition column from the directory names directly under ``path``."""
    return next(files.list_children(spark, path), "").partition("=")[0]


def raw_table(spark: SparkSession, path: str, grouped: bool = False) -> Table:
    """Return the raw bar table, partitioned by date and either ticker or ticker hash bucket.

    Partitions look like ``date=2025-03-31/symbol=ABC`` or ``date=2025-03-31/ticker_group=2of4``.
    ``grouped`` is ignored if the table already has data.
    """
    first_partition = next(files.list_children(spark, path), None)
    if first_partition:
        grouped = _detect_partition_column(spark, f"{path}/{first_partition}") == _GROUP
    partition_schema = build_schema(date=DATE, **{_GROUP if grouped else _SYMBOL: TEXT})
    schema = build_schema(RAW_BARS, partition_schema)
    return Table(
        spark,
        path,
        schema,
        BAR_KEY,
        tuple(partition_schema.names),
        small_folders=not grouped,
    )


def _detect_layout(spark: SparkSession, path: str) -> str:
    first_partition = next(files.list_children(spark, path), "")
    if not first_partition.startswith(f"{_SYMBOL}="):
        return BY_DAY
    return (
        BY_TICKER_MONTH
        if _detect_partition_column(spark, f"{path}/{first_partition}") == "year"
        else BY_TICKER
    )


def _bar_table(
    spark: SparkSession, path: str, schema: StructType, layout: str | None
) -> Table:
    if layout not in (None, *LAYOUTS):
        raise ValueError(f"layout must be one of {', '.join(LAYOUTS)}")
    existing_layout = _detect_layout(spark, path)
    # A ticker-month table is already partitioned by ticker; avoid mixing partition depths.
    if layout is None or (layout, existing_layout) == (BY_TICKER, BY_TICKER_MONTH):
        layout = existing_layout
    if layout == BY_DAY:
        return Table(spark, path, schema, BAR_KEY, _DATE_PARTITION_COLUMNS)
    partition_columns = (
        (_SYMBOL,) if layout == BY_TICKER else (_SYMBOL, "year", "month")
    )
    derived_columns = {_SYMBOL: _ticker_partition_value(col("ticker"))}
    return Table(
        spark,
        path,
        schema,
        BAR_KEY,
        partition_columns,
        derived_columns,
        small_folders=True,
    )


def silver_table(spark: SparkSession, path: str, layout: str | None = None) -> Table:
    """Return the clean bar table, keyed by ticker and timestamp. Defaults to the existing layout."""
    return _bar_table(spark, path, schemas.SILVER_BARS, layout)


def gold_table(spark: SparkSession, path: str, layout: str | None = None) -> Table:
    """Return the table of bars with indicators and signals. Defaults to the existing layout."""
    return _bar_table(spark, path, schemas.GOLD_FEATURES, layout)


def write_raw_bars(bars_df: DataFrame, path: str, groups: int | None = None) -> None:
    """Append bars to the raw layer, partitioned by date and ticker.

    If most tickers have few bars per day, set ``groups`` to partition each date into that many
    ticker hash buckets instead. The bucket count may change between writes.
    """
    table = raw_table(bars_df.sparkSession, path, groups is not None)
    ticker = col("ticker")
    if groups is None:
        partition_columns = {
            "date": utc_date("timestamp"),
            _SYMBOL: _ticker_partition_value(ticker),
        }
    else:
        partition_columns = {
            "date": utc_date("timestamp"),
            _GROUP: hash_bucket(ticker, lit(groups)),
        }
    if tuple(partition_columns) != table.folders:
        raise JobError(f"{path} is in folders by {', '.join(table.folders)}")
    table.append(bars_df.withColumns(partition_columns))


def _filter_bars(
    df: DataFrame, schema: StructType, tickers: list[str], since: datetime | None
) -> DataFrame:
    """Filter by ticker and timestamp, adding matching predicates for partition pruning."""
    columns = set(df.columns)
    if since is not None:
        start_date = lit(as_utc(since).date())
        df = df.where(col("timestamp") >= timestamp_literal(since))
        if columns.issuperset((_SYMBOL, "year", "month")):
            df = df.where(last_day(make_date("year", "month", lit(1))) >= start_date)
        elif columns.issuperset(_DATE_PARTITION_COLUMNS):
            df = df.where(make_date(*_DATE_PARTITION_COLUMNS) >= start_date)
        elif "date" in columns and columns & {_SYMBOL, _GROUP}:
            df = df.where(col("date") >= start_date)
    if tickers and _SYMBOL in columns:
        df = df.where(
            col(_SYMBOL).isin(
                [_ticker_partition_value(lit(ticker)) for ticker in tickers]
            )
        )
    if tickers and _GROUP in columns:
        bucket_count = substring_index(_GROUP, "of", -1).cast("int")
        df = df.where(
            col(_GROUP).isin(
                [hash_bucket(lit(ticker), bucket_count) for ticker in tickers]
            )
        )
    return df.where(matches_tickers(tickers)).select(schema.names)


def _find_matching_partitions(
    spark: SparkSession, path: str, tickers: list[str], since: datetime | None
) -> list[str] | None:
    """Return the partition directories that may match, or None if they cannot be pruned by name."""
    partition_column = _detect_partition_column(spark, path)
    partitions = (
        (name, unquote(name).partition("=")[2])
        for name in files.list_children(spark, path)
    )
    if partition_column == "date" and since is not None:
        start, end = as_utc(since).date().isoformat(), date.max.isoformat()
        return [name for name, value in partitions if start <= value <= end]
    if partition_column == "ticker" and tickers:
        return [name for name, value in partitions if value in tickers]
    if partition_column == "year" and since is not None:
        start = as_utc(since).year, as_utc(since).month
        years = [
            name
            for name, value in partitions
            if value.isdigit() and int(value) >= start[0]
        ]
        child_paths = (
            f"{year}/{name}"
            for year in years
            for name in files.list_children(spark, f"{path}/{year}")
        )
        months = (
            (name, re.fullmatch(r"year=(\d+)/month=(\d+)", name))
            for name in child_paths
        )
        return [
            name
            for name, match in months
            if not match or (int(match[1]), int(match[2])) >= start
        ]
    return None


def _scan(
    spark: SparkSession,
    path: str,
    schema: StructType,
    tickers: list[str],
    since: datetime | None,
) -> DataFrame:
    """Read bars with their partition columns, pruning upper-level partitions before file listing."""
    reader = spark.read.schema(schema)
    partitions = _find_matching_partitions(spark, path, tickers, since)
    with small_file_settings(spark):
        if partitions is None:
            return reader.parquet(path)
        if not partitions:
            return empty(spark, schema)
        return reader.option("basePath", path).parquet(
            *(f"{path}/{name}" for name in partitions)
        )


def read_raw_bars(
    spark: SparkSession,
    path: str,
    tickers: Tickers = None,
    since: datetime | None = None,
) -> DataFrame:
    """Read raw bars for ``tickers`` at or after ``since``, always with the ``RAW_BARS`` columns.

    ``path`` may contain unpartitioned files, the partitions written by ``write_raw_bars``, or one
    ``ticker=`` partition per ticker.
    """
    require(spark, path, "raw bars")
    normalized_tickers = normalize_tickers(tickers)
    return _filter_bars(
        _scan(spark, path, RAW_BARS, normalized_tickers, since),
        RAW_BARS,
        normalized_tickers,
        since,
    )


def read_bars(
    spark: SparkSession,
    path: str,
    tickers: Tickers = None,
    since: datetime | None = None,
    schema: StructType = STORED_BARS,
    on_days: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Read bars for ``tickers`` at or after ``since`` from silver, gold or unpartitioned files.

    ``on_days`` is an additional predicate on the bars' UTC date that also prunes day partitions.
    """
    require(spark, path, "bar table")
    normalized_tickers = normalize_tickers(tickers)
    df = _scan(spark, path, schema, normalized_tickers, since)
    if on_days is not None:
        has_date_partitions = set(df.columns).issuperset(_DATE_PARTITION_COLUMNS)
        bar_date = (
            make_date(*_DATE_PARTITION_COLUMNS)
            if has_date_partitions
            else utc_date("timestamp")
        )
        df = df.where(on_days(bar_date))
    return _filter_bars(df, schema, normalized_tickers, since)


def read_histories(df: DataFrame, path: str) -> DataFrame:
    """Read all clean bars for only the tickers in ``df``. Supports any number of tickers."""
    require(df.sparkSession, path, "bar table")
    bars_df = _scan(df.sparkSession, path, STORED_BARS, [], None)
    tickers_df = df.select("ticker")
    if _SYMBOL in bars_df.columns:
        # Safe to collect: one value per ticker partition, which Spark has already had to list.
        partitions = (
            tickers_df.select(_ticker_partition_value(col("ticker")))
            .distinct()
            .collect()
        )
        # Use a SQL IN list because ``isin`` makes a JVM call per value. No escaping is needed.
        in_list = ", ".join(f"'{value}'" for (value,) in partitions)
        bars_df = bars_df.where(f"{_SYMBOL} IN ({in_list or 'NULL'})")
    return skew_aware_join(
        bars_df.select(STORED_BARS.names),
        tickers_df.distinct(),
        ["ticker"],
        "left_semi",
    )

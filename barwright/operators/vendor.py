"""Validate vendor price files at the file level and clean the rows of those that pass.

The input contains raw string rows from any number of files, identified by ``file_key``. Files with
already typed timestamps supply them in an additional ``day`` column.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    regexp_replace,
    replace,
    substring_index,
    trim,
    when,
)

from barwright.functions.numbers import parse_number
from barwright.functions.times import parse_day
from barwright.operators.keyed import skew_aware_join

# The landing prefix for price files, and the path segment replaced to build the cleaned key.
RAW_PREFIX = "raw/prices/"
RAW_SEGMENT, CLEANED_SEGMENT = "raw/", "cleaned/"

SAVED, IGNORED = "saved", "ignored"

_FETCH_TIME_PATTERN = r"(?s)\A.*_(\d{4})(\d{2})(\d{2})_(\d{2})(\d{2})(\d{2})\.parquet\z"


def parse_fetch_time(file_key: Column) -> Column:
    """Parse the UTC timestamp from a ``_yyyyMMdd_HHmmss.parquet`` suffix, or return null."""
    iso_timestamp = regexp_replace(file_key, _FETCH_TIME_PATTERN, "$1-$2-$3T$4:$5:$6Z")
    return when(
        file_key.rlike(_FETCH_TIME_PATTERN), iso_timestamp.try_cast("timestamp")
    )


def parse_file_ticker(file_key: Column) -> Column:
    """Extract the ticker, which is the part of the file name before the first underscore."""
    return substring_index(substring_index(file_key, "/", -1), "_", 1)


def file_report(
    raw_df: DataFrame, rejected_files: DataFrame | None = None, prefix: str = RAW_PREFIX
) -> DataFrame:
    """Return one row per file with its validation status and counts of unparseable values.

    ``rejected_files`` has the ``file_key`` and ``status`` of files that could not be fully read.
    """
    timestamp = col("timestamp")
    close = col("c4_close")
    has_timestamp = trim(timestamp) != ""
    has_close = trim(close) != ""
    counts = raw_df.groupBy("file_key").agg(
        count("*").alias("total_rows"),
        count_if(has_close).alias("prices"),
        count_if(has_timestamp & parse_day(timestamp).isNull()).alias("bad_timestamps"),
        count_if(has_close & parse_number(close).isNull()).alias("bad_prices"),
    )
    status = when(~col("file_key").startswith(prefix), IGNORED)
    if rejected_files is not None:
        counts = counts.join(rejected_files, "file_key", "full").fillna(0)
        status = status.when(col("status").isNotNull(), col("status"))
    status = (
        status.when(col("prices") == 0, "no_price_column")
        .when(col("bad_timestamps") > 0, "bad_timestamp")
        .when(col("bad_prices") > 0, "bad_price")
        .otherwise(SAVED)
    )
    return counts.select(
        "file_key", status.alias("status"), "total_rows", "bad_timestamps", "bad_prices"
    )


def clean_rows(
    raw_df: DataFrame,
    report: DataFrame,
    passthrough_cols: Sequence[str] = ("c1_open", "c2_high", "c3_low"),
) -> DataFrame:
    """Return typed rows, with ``file_key`` and ``fetched_at``, for files marked saved in ``report``."""
    file_key = col("file_key")
    timestamp = parse_day(col("timestamp"))
    if "day" in raw_df.columns:
        timestamp = coalesce("day", timestamp)
    valid_files = report.where(col("status") == SAVED).select(
        file_key, parse_fetch_time(file_key).alias("fetched_at")
    )
    return skew_aware_join(raw_df, valid_files, ["file_key"], "inner").select(
        replace(file_key, lit(RAW_SEGMENT), lit(CLEANED_SEGMENT)).alias("cleaned_key"),
        parse_file_ticker(file_key).alias("ticker"),
        timestamp.alias("timestamp"),
        parse_number(col("c4_close")).alias("price"),
        col("c5_volume").alias("volume"),
        *passthrough_cols,
        file_key,
        "fetched_at",
    )

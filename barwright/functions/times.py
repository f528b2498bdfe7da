"""UTC date arithmetic and timestamp parsing, independent of the session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    day,
    expr,
    floor,
    length,
    lit,
    month,
    overlay,
    substring,
    timestamp_diff,
    timestamp_micros,
    timestamp_seconds,
    trim,
    trunc,
    unix_seconds,
    when,
    year,
)

_DATE_PATTERN = r"\d\d\d\d-\d\d-\d\d"
_TIME_PATTERN = r"[T ]\d\d:\d\d(?::\d\d(?:\.\d+)?)?"
_OFFSET_PATTERN = r"(?:Z|[+-]\d\d(?::?\d\d)?)"
_SECONDS_PER_DAY = 86_400


def as_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC; a naive datetime is assumed to be UTC already."""
    return dt.astimezone(UTC) if dt.tzinfo else dt.replace(tzinfo=UTC)


def timestamp_literal(dt: datetime) -> Column:
    """Return a timestamp literal, treating a naive datetime as UTC."""
    return lit(as_utc(dt))


def assume_utc(time: Column | str) -> Column:
    """Convert a ``TIMESTAMP_NTZ`` column to a timestamp, interpreting it as UTC."""
    epoch_micros = timestamp_diff(
        "MICROSECOND", expr("TIMESTAMP_NTZ '1970-01-01'"), time
    )
    return timestamp_micros(epoch_micros)


def to_micros(duration: timedelta) -> int:
    """Convert a duration to whole microseconds, for comparison with ``unix_micros`` differences."""
    return duration // timedelta(microseconds=1)


def utc_date(time: Column | str) -> Column:
    """Return the UTC date of ``time``."""
    return date_from_unix_date(floor(unix_seconds(time) / _SECONDS_PER_DAY).cast("int"))


def utc_quarter(time: Column | str) -> Column:
    """Return the first day of the UTC calendar quarter containing ``time``."""
    return trunc(utc_date(time), "quarter")


def date_partition_columns(time: Column | str) -> dict[str, Column]:
    """Return the ``year``, ``month`` and ``day`` partition columns for the bar tables."""
    date = utc_date(time)
    return {
        "year": year(date).cast("smallint"),
        "month": month(date).cast("tinyint"),
        "day": day(date).cast("tinyint"),
    }


def period_start(time: Column | str, duration: timedelta) -> Column:
    """Floor ``time`` to the start of its epoch-aligned interval of length ``duration``."""
    seconds = int(duration.total_seconds())
    return timestamp_seconds(floor(unix_seconds(time) / seconds) * seconds)


def parse_iso_time(text: Column) -> Column:
    """Parse ISO-8601 (``T`` or space separator) as UTC unless it has an offset; null if invalid.

    The format is validated first because a plain cast also accepts a bare year or time of day.
    """
    text = trim(text)
    # The cast only accepts an offset after a seconds field, so insert one if it is missing.
    with_seconds = when(substring(text, 17, 1) == ":", text).otherwise(
        overlay(text, lit(":00"), 17, 0)
    )
    normalized = (
        when(
            text.rlike(rf"\A{_DATE_PATTERN}{_TIME_PATTERN}{_OFFSET_PATTERN}\z"),
            with_seconds,
        )
        .when(
            text.rlike(rf"\A{_DATE_PATTERN}{_TIME_PATTERN}\z"),
            concat(with_seconds, lit("Z")),
        )
        .when(text.rlike(rf"\A{_DATE_PATTERN}\z"), concat(text, lit("T00:00:00Z")))
    )
    return normalized.try_cast("timestamp")


def parse_day(text: Column) -> Column:
    """Parse exactly ``yyyy-MM-dd`` or ``yyyy-MM-dd HH:mm:ss`` as UTC; null if invalid."""
    text = trim(text)
    with_seconds = when(length(text) == 10, concat(text, lit(" 00:00:00"))).otherwise(
        text
    )
    matches_format = with_seconds.rlike(rf"\A{_DATE_PATTERN} \d\d:\d\d:\d\d\z")
    return when(matches_format, concat(with_seconds, lit("Z")).try_cast("timestamp"))

"""Normalization and row filters for ticker lists passed from the CLI or a caller."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, upper

Tickers = str | Iterable[str] | None


def normalize_tickers(tickers: Tickers) -> list[str]:
    """Trim, uppercase and deduplicate a list or comma-separated string; empty means all tickers."""
    entries = tickers.split(",") if isinstance(tickers, str) else tickers or ()
    return sorted({entry.strip().upper() for entry in entries} - {""})


def matches_tickers(tickers: Tickers) -> Column:
    """Check that ``ticker`` exactly matches a normalized ticker; always true for an empty list."""
    normalized = normalize_tickers(tickers)
    return col("ticker").isin(normalized) if normalized else lit(True)


def matches_tickers_ignore_case(tickers: Tickers) -> Column:
    """Case-insensitive ``matches_tickers``, for feeds whose tickers are not always uppercase."""
    normalized = normalize_tickers(tickers)
    return upper("ticker").isin(normalized) if normalized else lit(True)

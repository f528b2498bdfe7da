"""Parse live quotes from spot price API responses and derive regimes and bars from them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    explode,
    lit,
    nullif,
    struct,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from barwright.functions.numbers import parse_number
from barwright.operators.keyed import skew_aware_join
from barwright.operators.prices import compute_latest_sma, regime

QUOTE_KEY = ("ticker", "received_at", "amount")

# Allowed and default window sizes for the moving average.
WINDOW_CHOICES = range(5, 201)
QUOTE_WINDOW = 50


def with_amounts(answers: DataFrame) -> DataFrame:
    """Add ``amount`` from the payload's ``data.amount`` if it is a number or numeric string."""
    # The JSON parser ignores trailing content. To detect it, wrap the payload in an array with its
    # hash as a sentinel. A payload cannot contain its own hash, so it is well-formed only if the
    # sentinel is the second element.
    sentinel = xxhash64("payload")
    wrapped_json = try_parse_json(
        concat(lit("["), "payload", lit(","), sentinel, lit("]"))
    )
    is_well_formed = try_variant_get("_sealed", "$[1]", "long") == sentinel
    raw_amount = when(
        is_well_formed, try_variant_get("_sealed", "$[0].data.amount", "string")
    )
    # Use explode to stop Spark from inlining these columns into filters and re-parsing payloads.
    parsed = answers.withColumn("_sealed", explode(array(wrapped_json)))
    extracted = parsed.withColumn("amount", explode(array(raw_amount))).drop("_sealed")
    return extracted.withColumn("amount", parse_number(col("amount")))


def parse_valid_quotes(answers: DataFrame) -> DataFrame:
    """Parse responses and keep the quotes with a positive price. Supports streaming input."""
    return with_amounts(answers).where(col("amount") > 0).select(*QUOTE_KEY)


def get_latest_quotes(answers: DataFrame) -> DataFrame:
    """Return the latest ``quote`` for each ticker.

    The quote is null if the latest response failed, because older quotes are considered stale.
    """
    latest_times = answers.groupBy("ticker").agg(
        F.max("received_at").alias("received_at")
    )
    # Filter to the latest responses first to avoid parsing most payloads.
    return (
        skew_aware_join(answers, latest_times, ["ticker", "received_at"], "left_semi")
        .transform(with_amounts)
        .groupBy("ticker")
        .agg(F.max(nullif("amount", lit(0.0))).alias("quote"))
    )


def quote_averages(series: DataFrame, window: int = QUOTE_WINDOW) -> DataFrame:
    """Return each ticker's latest ``price`` and the ``sma`` to compare its quotes against."""
    if window not in WINDOW_CHOICES:
        raise ValueError(
            f"window must be from {WINDOW_CHOICES[0]} to {WINDOW_CHOICES[-1]}"
        )
    return compute_latest_sma(series, window).drop("timestamp")


def quote_regimes(
    series: DataFrame, answers: DataFrame, window: int = QUOTE_WINDOW
) -> DataFrame:
    """Compute each ticker's regime from its live quote, falling back to its latest price."""
    return (
        quote_averages(series, window)
        .join(get_latest_quotes(answers), "ticker", "left")
        .select(
            "ticker", "quote", coalesce("quote", "price").alias("live_price"), "sma"
        )
        .withColumn("regime", regime("live_price", "sma"))
    )


def label_quotes(quotes: DataFrame, averages: DataFrame) -> DataFrame:
    """Add ``sma`` and ``regime`` to each valid quote."""
    quotes_with_sma = skew_aware_join(
        quotes, averages.select("ticker", "sma"), ["ticker"]
    )
    return quotes_with_sma.withColumn("regime", regime("amount", "sma"))


def aggregate_quote_bars(
    quotes: DataFrame, window_duration: str = "1 hour"
) -> DataFrame:
    """Aggregate valid, deduplicated quotes into OHLC bars. Supports streaming input."""
    sort_key = struct("received_at", "amount")
    return (
        quotes.groupBy("ticker", F.window("received_at", window_duration))
        .agg(
            F.min(sort_key)["amount"].alias("open"),
            F.max("amount").alias("high"),
            F.min("amount").alias("low"),
            F.max(sort_key)["amount"].alias("close"),
            count("*").alias("quotes"),
        )
        .withColumn("timestamp", col("window.start"))
        .select("ticker", "timestamp", "open", "high", "low", "close", "quotes")
    )

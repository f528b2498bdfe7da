"""What readers see: screens and lookups on the signal snapshot, and report texts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count_if,
    format_string,
    inline,
    lit,
    struct,
    upper,
    when,
)

from barwright.functions import formats
from barwright.operators.signals import LABELS, OVERBOUGHT, OVERSOLD
from barwright.schemas import SNAPSHOT, VOTES

SUMMARY_COLUMNS = [name for name in SNAPSHOT.names if name != "bb_pct_b"]

# Reports use slightly looser Bollinger %B thresholds than the band vote does.
NEAR_LOWER, NEAR_UPPER = 0.1, 0.9


def matches_label(request: str) -> Column:
    """Build a case-insensitive label predicate; an unrecognized label matches all rows."""
    label = request.upper()
    return col("signal_composite") == label if label in LABELS else lit(True)


def select_summary_columns(signals: DataFrame, full: bool = False) -> DataFrame:
    """Select the summary columns present in ``signals``, or all columns if ``full`` is set."""
    return (
        signals
        if full
        else signals.select([c for c in SUMMARY_COLUMNS if c in signals.columns])
    )


def screen_snapshot(
    snapshot: DataFrame, requests: Sequence[str], full: bool = False
) -> DataFrame:
    """Return the rows matching each request, with matched and total row counts."""
    requests = list(dict.fromkeys(requests))
    if not requests:
        raise ValueError("give at least one request")
    count_exprs = [count_if(matches_label(request)) for request in requests]
    total, *match_counts = snapshot.agg(F.count("*"), *count_exprs).first()
    match_structs = [
        when(
            matches_label(request),
            struct(
                lit(request).alias("request"),
                lit(count).cast("bigint").alias("matched"),
            ),
        )
        for request, count in zip(requests, match_counts)
    ]
    output_columns = select_summary_columns(snapshot, full).columns
    return (
        snapshot.select("*", inline(array(*match_structs)))
        .where(col("request").isNotNull())
        .select(
            "request",
            *output_columns,
            "matched",
            lit(total).cast("bigint").alias("total"),
        )
    )


def look_up_tickers(snapshot: DataFrame, requests: DataFrame) -> DataFrame:
    """Left-join each distinct ``request`` to its ticker's snapshot row, ignoring case."""
    ticker_lookup = snapshot.groupBy(upper("ticker").alias("_name")).agg(
        F.min(struct(*SNAPSHOT.names)).alias("_row")
    )
    return (
        requests.select("request")
        .dropna()
        .distinct()
        .join(ticker_lookup, upper("request") == col("_name"), "left")
        .select("request", col("_row").isNotNull().alias("found"), "_row.*")
    )


def indicator_zones(indicators: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Map indicator values to the zones, directions and display strings of a signal report."""
    percent_b = col("bb_pct_b")
    rsi = col("rsi_14")
    rounded_percent = F.round(percent_b.cast("decimal(5,4)") * 100).cast("int")
    band_zone = (
        when(percent_b.isNull(), formats.NULL_PLACEHOLDER)
        .when(percent_b >= NEAR_UPPER, "Near Upper")
        .when(percent_b <= NEAR_LOWER, "Near Lower")
        .otherwise(format_string("Mid (%d%%)", rounded_percent))
    )
    rsi_zone = when(rsi < OVERSOLD, "oversold").when(rsi > OVERBOUGHT, "overbought")
    directions = [
        when(col(vote) > 0, "up").when(col(vote) < 0, "dn").otherwise("flat")
        for vote in VOTES
    ]
    return indicators.select(
        "ticker",
        "timestamp",
        band_zone.alias("bb_zone"),
        rsi_zone.when(rsi.isNotNull(), "neutral").alias("rsi_zone"),
        (col("macd_line") > col("macd_signal")).alias("macd_up"),
        concat_ws(",", *directions).alias("votes"),
        formats.percent_text(col("close_pct_change")).alias("change_text"),
        formats.number_text(col("macd_line")).alias("macd_text"),
        formats.number_text(col("volatility_20")).alias("volatility_text"),
        *passthrough_columns,
    )


def format_statement_lines(trades: DataFrame) -> DataFrame:
    """Format trade quantities and amounts as display strings."""
    return trades.select(
        "trade_id",
        "session_id",
        "ticker",
        "action",
        formats.quantity_text(col("quantity")).alias("quantity_text"),
        formats.money_text(col("price")).alias("price_text"),
        formats.money_text(col("notional")).alias("notional_text"),
        formats.profit_text(col("pnl")).alias("pnl_text"),
    )

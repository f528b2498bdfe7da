"""Compute four indicator votes (-1, 0 or 1) and combine them into a BUY, SELL or HOLD label."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, signum, when

from barwright.operators import indicators
from barwright.operators.timeline import Timeline
from barwright.schemas import VOTES

BUY, SELL, HOLD = LABELS = ("BUY", "SELL", "HOLD")

# Thresholds for RSI, Bollinger %B, and the net votes required for a BUY or SELL label.
OVERSOLD, OVERBOUGHT = 30, 70
LOWER_EDGE, UPPER_EDGE = 0.05, 0.95
VOTE_THRESHOLD = 2

# The MACD vote needs the longest lookback: the previous bar's 9-bar mean of a 26-bar mean.
SIGNAL_LOOKBACK = 1 + 8 + 25


def _vote(bullish: Column, bearish: Column) -> Column:
    return when(bullish, 1).when(bearish, -1).otherwise(0).cast("tinyint")


def _crossover_vote(line: Timeline, fast: str, slow: str) -> Column:
    """Return 1 when ``fast`` crosses above ``slow``, -1 when it crosses below, and 0 otherwise.

    Moving away from a tie also counts as a crossover.
    """
    spread_sign = signum(col(fast) - col(slow))
    return (
        when(spread_sign != line.lag(spread_sign), spread_sign)
        .otherwise(0)
        .cast("tinyint")
    )


def golden_cross_vote(line: Timeline) -> Timeline:
    """Add the vote for crossovers of the 5-bar and 20-bar moving averages."""
    line.require(lookback=indicators.CROSS_AVERAGES["sma_20"])
    return line.add(signal_golden_cross=_crossover_vote(line, "sma_5", "sma_20"))


def macd_vote(line: Timeline) -> Timeline:
    """Add the vote for crossovers of the MACD line and its signal line."""
    line.require(lookback=SIGNAL_LOOKBACK)
    return line.add(signal_macd=_crossover_vote(line, "macd_line", "macd_signal"))


def rsi_vote(line: Timeline) -> Timeline:
    """Add the RSI vote: bullish when oversold, bearish when overbought."""
    rsi = col("rsi_14")
    return line.add(signal_rsi=_vote(rsi < OVERSOLD, rsi > OVERBOUGHT))


def band_vote(line: Timeline) -> Timeline:
    """Add the Bollinger Band vote: bullish at the lower band, bearish at the upper band."""
    percent_b = col("bb_pct_b")
    return line.add(signal_bb=_vote(percent_b <= LOWER_EDGE, percent_b >= UPPER_EDGE))


def composite(line: Timeline) -> Timeline:
    """Add ``vote_sum`` and the composite label derived from it."""
    vote_sum = col("vote_sum")
    return line.add(vote_sum=sum(col(vote).cast("int") for vote in VOTES)).add(
        signal_composite=when(vote_sum >= VOTE_THRESHOLD, BUY)
        .when(vote_sum <= -VOTE_THRESHOLD, SELL)
        .otherwise(HOLD)
    )


def with_signals(line: Timeline) -> Timeline:
    """Add the composite label, the four votes and their underlying indicators."""
    line = indicators.moving_averages(
        line, indicators.CROSS_AVERAGES | indicators.MACD_AVERAGES
    )
    return line.then(
        indicators.macd,
        indicators.rsi,
        indicators.bollinger_bands,
        golden_cross_vote,
        macd_vote,
        rsi_vote,
        band_vote,
        composite,
    )


def build_signal_timeline(bars: DataFrame, lookahead: int = 0) -> Timeline:
    """Compute signals for every bar and return a timeline for further window operations."""
    return with_signals(
        Timeline.of(bars, lookback=SIGNAL_LOOKBACK, lookahead=lookahead)
    )


def compute_label_distribution(signals: DataFrame) -> DataFrame:
    """Return each label's frequency per ticker, as a count and as a share of the ticker's bars."""
    counts = signals.groupBy("ticker", "signal_composite").agg(count("*").alias("bars"))
    total_bars = F.sum("bars").over(Window.partitionBy("ticker"))
    return counts.withColumn("share", col("bars") / total_bars)

"""Technical indicators computed over a timeline of clean bars.

Window frames are row-based, not time-based, and are partial at the start of a series. Each output
value is rounded before downstream steps use it, so signals can be verified from the stored columns.
All steps share one shuffle and one sort, and Spark prunes steps whose columns are not selected.
"""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    greatest,
    least,
    lit,
    row_number,
    stddev_samp,
    try_divide,
    when,
)

from barwright.functions.numbers import round_half_up
from barwright.operators.bars import close_pct_change
from barwright.operators.timeline import Timeline, total

# Column name and window size of each moving average. In the feature table the two "ema" columns
# are also simple moving averages; see ``operators.exponential`` for the recursive EMA.
CROSS_AVERAGES = {"sma_5": 5, "sma_20": 20}
LONG_AVERAGE = {"sma_50": 50}
MACD_AVERAGES = {"ema_12": 12, "ema_26": 26}
TREND_AVERAGES = CROSS_AVERAGES | LONG_AVERAGE | MACD_AVERAGES

PRICE_PLACES = 8


def _as_non_nullable(value: Column | str) -> Column:
    """Coalesce nulls to 0 so Spark can skip the null check for each row of each window frame."""
    return coalesce(value, lit(0.0))


def rolling_stddev(line: Timeline, value: Column | str, period: int) -> Column:
    """Return the sample standard deviation over the last ``period`` rows, treating nulls as 0."""
    return stddev_samp(_as_non_nullable(value)).over(line.trailing(period))


def rolling_mean(line: Timeline, value: Column | str, period: int) -> Column:
    """Return the mean of ``value`` over the last ``period`` rows, treating nulls as 0.

    Spark re-aggregates a sliding frame for every row, and ``sum`` costs half as much as ``avg``.
    """
    row_count = least(row_number().over(line.window), lit(period))
    return F.sum(_as_non_nullable(value)).over(line.trailing(period)) / row_count


def _add_rounded(line: Timeline, places: int, **columns: Column) -> Timeline:
    """Add window expressions, then round them in a separate step so each is evaluated once."""
    return line.add(**columns).add(
        **{name: round_half_up(col(name), places) for name in columns}
    )


def moving_averages(
    line: Timeline, periods: Mapping[str, int] = TREND_AVERAGES
) -> Timeline:
    """Add a simple moving average of the close for each entry in ``periods``."""
    means = {
        name: rolling_mean(line, "close", period) for name, period in periods.items()
    }
    return _add_rounded(line, PRICE_PLACES, **means)


def macd(
    line: Timeline, fast: str = "ema_12", slow: str = "ema_26", smoothing: int = 9
) -> Timeline:
    """Add the MACD line (``fast`` minus ``slow``), its SMA signal line and the histogram."""
    line.require(lookback=TREND_AVERAGES.get(slow, 1) - 1 + smoothing - 1)
    line = line.add(macd_line=round_half_up(col(fast) - col(slow), PRICE_PLACES))
    line = _add_rounded(
        line, PRICE_PLACES, macd_signal=rolling_mean(line, "macd_line", smoothing)
    )
    return line.add(
        macd_hist=round_half_up(col("macd_line") - col("macd_signal"), PRICE_PLACES)
    )


def rsi(line: Timeline, period: int = 14) -> Timeline:
    """Add ``rsi_<period>`` from simple averages of gains and losses; 100 if there are no losses."""
    line.require(lookback=period)
    price_change, zero = col("_move"), lit(0.0)
    line = line.add(_move=col("close") - line.lag("close")).add(
        _up=rolling_mean(line, greatest(price_change, zero), period),
        _down=rolling_mean(line, greatest(-price_change, zero), period),
    )
    rsi_value = coalesce(100 - 100 / (1 + try_divide("_up", "_down")), lit(100.0))
    return line.add(**{f"rsi_{period}": round_half_up(rsi_value, 4)}).drop(
        "_move", "_up", "_down"
    )


def bollinger_bands(
    line: Timeline, period: int = 20, deviations: float = 2.0
) -> Timeline:
    """Add Bollinger Bands around the existing ``sma_<period>`` column, plus bandwidth and %B."""
    middle_band = col(f"sma_{period}")
    band_offset = col("_reach")
    band_range = col("bb_upper") - col("bb_lower")
    return (
        line.add(_reach=deviations * rolling_stddev(line, "close", period))
        .add(
            bb_upper=round_half_up(middle_band + band_offset, PRICE_PLACES),
            bb_lower=round_half_up(middle_band - band_offset, PRICE_PLACES),
        )
        .add(
            bb_width=round_half_up(try_divide(band_range, middle_band), 6),
            bb_pct_b=round_half_up(
                try_divide(col("close") - col("bb_lower"), band_range), 4
            ),
        )
        .drop("_reach")
    )


def volatility(line: Timeline, period: int = 20) -> Timeline:
    """Add ``close_pct_change`` and its rolling stddev, ``volatility_<period>`` (not annualised)."""
    stddev = rolling_stddev(line, "close_pct_change", period)
    line = line.add(close_pct_change=close_pct_change())
    return _add_rounded(line, 6, **{f"volatility_{period}": stddev})


def volume_zscore(line: Timeline, period: int = 20) -> Timeline:
    """Add the rolling mean and z-score of volume. The z-score is 0 when volume is constant."""
    frame = line.trailing(period)
    mean, stddev = col("_usual"), col("_spread")
    line = line.add(
        _usual=avg("volume").over(frame), _spread=stddev_samp("volume").over(frame)
    )
    zscore = when(stddev > 0, (col("volume") - mean) / stddev).otherwise(0.0)
    output_columns = {
        f"volume_avg_{period}": round_half_up(mean, 2),
        f"volume_z_{period}": round_half_up(zscore, 4),
    }
    return line.add(**output_columns).drop("_usual", "_spread")


def vwap(
    line: Timeline, turnover: Column | None = None, volume: Column | None = None
) -> Timeline:
    """Add the cumulative volume-weighted average price of each series. Apply this step last.

    ``turnover`` and ``volume`` override each row's contribution, so a single row can represent
    pre-aggregated history.
    """
    line = line.carry(
        _paid=total(col("close") * col("volume") if turnover is None else turnover),
        _traded=total(col("volume") if volume is None else volume),
    )
    line = line.add(vwap=round_half_up(try_divide("_paid", "_traded"), PRICE_PLACES))
    return line.drop("_paid", "_traded")

"""Grid-search hundreds of moving average window sizes for the most profitable trend rule.

One sliding frame per window would cost the sum of all window lengths for every row. Instead each
chunk of a series is pre-aggregated, for all windows at once, into *segments* that Spark combines.

This works because a balance depends only on the prices of its trades: its logarithm is the
sum of the log exit prices minus the log entry prices, plus the log last price while still long.
"""

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    exp,
    last,
    lit,
    max_by,
    nullif,
    row_number,
    unix_micros,
    when,
)

from barwright.operators.backtest import (
    DEFAULT_BACKTEST_CONFIG,
    BacktestConfig,
    buy_and_hold_results,
    select_best_window,
)
from barwright.operators.prices import TIE_TOLERANCE
from barwright.operators.quotes import WINDOW_CHOICES
from barwright.operators.timeline import Timeline
from barwright.workspace import materialize

# A segment summarizes consecutive rows for one window size. The stance columns hold the signal:
# 1 above the moving average, -1 below it, and 0 if the segment has none. ``trades`` and
# ``log_gain`` exclude the first signal, because whether it is a trade depends on earlier segments.
_SEGMENT_SCHEMA = """
    ticker string, leg_start long, window_size long, tested long, first_stance byte,
    last_stance byte, first_log_price double, last_log_price double, trades long,
    log_gain double, is_head boolean
"""

# Maximum rows per segment, which keeps the rows-by-windows arrays to a few megabytes.
_SEGMENT_ROWS = 2048


def _summarize_segment(
    valid_mask: np.ndarray, signal: np.ndarray, log_price: np.ndarray
) -> dict:
    """Reduce rows-by-windows arrays to one segment summary per window size."""
    rows = np.arange(len(log_price))[:, None]
    columns = np.arange(signal.shape[1])
    has_signal = signal != 0
    filled_signal = signal[np.maximum.accumulate(rows * has_signal), columns]
    crossovers = np.where(
        filled_signal[1:] * filled_signal[:-1] < 0, filled_signal[1:], 0
    )
    first_signal_idx = has_signal.argmax(axis=0)
    return {
        "tested": valid_mask.sum(axis=0),
        "first_stance": signal[first_signal_idx, columns],
        "last_stance": filled_signal[-1],
        "first_log_price": log_price[first_signal_idx],
        "last_log_price": log_price[
            len(log_price) - 1 - valid_mask[::-1].argmax(axis=0)
        ],
        "trades": np.count_nonzero(crossovers, axis=0),
        "log_gain": -(log_price[1:] @ crossovers),
    }


def _build_segments(chunk: pa.Table, windows: np.ndarray) -> pa.Table:
    """Aggregate one chunk of a series into segments, using lookback rows only for the averages."""
    chunk = chunk.sort_by("time")
    prices = chunk["price"].to_numpy()
    times = chunk["time"].to_numpy()
    padded = np.concatenate([np.full(windows[-1] - 1, np.nan), prices])
    lagged_prices = sliding_window_view(padded, windows[-1])[:, ::-1]
    ticker = pa.repeat(chunk["ticker"][0], len(windows))
    segments = []
    for start in range(
        int(chunk["borrowed"].to_numpy().sum()), len(prices), _SEGMENT_ROWS
    ):
        batch = slice(start, start + _SEGMENT_ROWS)
        means = lagged_prices[batch].cumsum(axis=1)[:, windows - 1] / windows
        deviation = prices[batch, None] - means
        tolerance = means * TIE_TOLERANCE
        signal = (deviation > tolerance).view(np.int8) - (-deviation > tolerance).view(
            np.int8
        )
        valid_mask = ~np.isnan(means)
        log_price = np.nan_to_num(np.log(prices[batch]))
        # The first valid row gets its own segment: it may be the series' first, which never trades.
        head_mask = np.arange(len(log_price))[:, None] == valid_mask.argmax(axis=0)
        for is_head, segment_mask in ((True, head_mask), (False, ~head_mask)):
            keys = {
                "leg_start": np.full(len(windows), times[start]),
                "window_size": windows,
            }
            summary = _summarize_segment(
                valid_mask & segment_mask, signal * segment_mask, log_price
            )
            head_flags = np.full(len(windows), is_head)
            segments.append(
                pa.table({"ticker": ticker, **keys, **summary, "is_head": head_flags})
            )
    return pa.concat_tables(segments) if segments else pa.table({})


def search_windows(
    series: DataFrame,
    windows: range = WINDOW_CHOICES,
    config: BacktestConfig = DEFAULT_BACKTEST_CONFIG,
) -> DataFrame:
    """Compute ending balance and trade count per ticker and window with at least two averages."""
    window_sizes = np.array(sorted(windows), dtype=np.int64)
    timeline = Timeline.of(series, lookback=int(window_sizes[-1]) - 1, costly=True)
    segments = (
        timeline.rows.select(
            *timeline.groups,
            unix_micros("timestamp").alias("time"),
            "price",
            timeline.borrowed.alias("borrowed"),
        )
        .groupBy(timeline.groups)
        .applyInArrow(
            lambda chunk: _build_segments(chunk, window_sizes), _SEGMENT_SCHEMA
        )
        .where(col("tested") > 0)
    )

    window_spec = Window.partitionBy("ticker", "window_size").orderBy(
        "leg_start", desc("is_head")
    )
    step = col("step")
    first_signal = col("first_stance")
    last_signal = col("last_stance")
    previous_signal = last(nullif(last_signal, lit(0)), True).over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    ends_long = max_by(last_signal, when(last_signal != 0, step)) == 1
    trades = F.sum(col("trades") + col("switched"))
    log_gain = F.sum(
        col("log_gain") - col("switched") * first_signal * col("first_log_price")
    )
    log_gain += when(ends_long, max_by("last_log_price", step)).otherwise(0.0)
    balance = config.balance * exp(log_gain + trades * np.log1p(-config.fee_rate))
    return (
        segments.withColumn("step", row_number().over(window_spec))
        .withColumn("last_stance", when(step == 1, -1).otherwise(last_signal))
        .withColumn(
            "switched", when(first_signal * previous_signal < 0, 1).otherwise(0)
        )
        .groupBy("ticker", "window_size")
        .agg(
            balance.alias("ending_balance"),
            trades.alias("trades"),
            F.sum("tested").alias("rows"),
        )
        .where(col("rows") >= 2)
        .select("ticker", col("window_size").cast("int"), "ending_balance", "trades")
    )


def find_best_windows(
    series: DataFrame,
    windows: range = WINDOW_CHOICES,
    config: BacktestConfig = DEFAULT_BACKTEST_CONFIG,
) -> DataFrame:
    """Return each ticker's most profitable window size with its buy-and-hold benchmark."""
    series = materialize(series)
    candidates = search_windows(series, windows, config).withColumn(
        "candidates", count("*").over(Window.partitionBy("ticker")).cast("int")
    )
    return (
        select_best_window(candidates, ["ticker"], "ending_balance")
        .withColumnRenamed("window_size", "best_window")
        .join(buy_and_hold_results(series, config), "ticker")
        .select(
            "ticker",
            "candidates",
            "best_window",
            "ending_balance",
            "trades",
            "buy_and_hold",
        )
    )

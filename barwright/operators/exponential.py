"""Recursive exponential moving averages (EMAs), which no built-in window function can express.

The state consists of the fast EMA, the slow EMA and the signal line. A long series is split into
slices that are processed in parallel. The recurrence is linear, so one summary per slice is enough
to derive the exact initial state of the next slice.
"""

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit, timestamp_micros, unix_micros
from pyspark.sql.types import ArrayType

from barwright.functions.numbers import round_half_up
from barwright.operators.indicators import PRICE_PLACES
from barwright.operators.slicing import SLICE
from barwright.operators.timeline import Timeline
from barwright.schemas import DOUBLE, LONG, TEXT, build_double_schema, build_schema

Spans = tuple[int, int, int]

_STATE_TYPE = ArrayType(DOUBLE)
_SLICE_KEY_SCHEMA = build_schema(ticker=TEXT, **{SLICE: LONG})


def _compute_ema(initial_value: float, values: np.ndarray, span: int) -> np.ndarray:
    return (
        pd.Series(np.append(initial_value, values))
        .ewm(span=span, adjust=False)
        .mean()
        .to_numpy()[1:]
    )


def _compute_ema_states(
    spans: Spans, closes: np.ndarray, initial_state: list[float] | None
) -> list[np.ndarray]:
    """Compute the state after each close. Without an initial state, seed from the first close."""
    fast, slow, signal = initial_state or (closes[0], closes[0], 0.0)
    fast = _compute_ema(fast, closes, spans[0])
    slow = _compute_ema(slow, closes, spans[1])
    return [fast, slow, _compute_ema(signal, fast - slow, spans[2])]


def _summarize_slice(spans: Spans, slice_table: pa.Table) -> pa.Table:
    """Return a slice's row count and its initial and final states, assuming it starts the series."""
    closes = slice_table.sort_by("timestamp")["close"].to_numpy()
    final_state = [values[-1] for values in _compute_ema_states(spans, closes, None)]
    summary = {
        "rows": [len(closes)],
        "assumed": [[closes[0], closes[0], 0.0]],
        "ending": [final_state],
    }
    return pa.table(
        {name: slice_table[name][:1] for name in _SLICE_KEY_SCHEMA.names} | summary
    )


def _propagate_initial_states(spans: Spans, summaries: pa.Table) -> pa.Table:
    """Compute each slice's exact initial state.

    The error in the assumed initial state is multiplied by a decay matrix on every bar.
    """
    fast_decay, slow_decay, signal_decay = ((span - 1) / (span + 1) for span in spans)
    decay_matrix = np.diag([fast_decay, slow_decay, signal_decay])
    decay_matrix[2, :2] = (1 - signal_decay) * fast_decay, (
        signal_decay - 1
    ) * slow_decay
    summaries = summaries.sort_by(SLICE)
    initial_states = [None]
    for summary in summaries.to_pylist():
        error = np.subtract(
            initial_states[-1] or summary["assumed"], summary["assumed"]
        )
        residual = np.linalg.matrix_power(decay_matrix, summary["rows"]) @ error
        initial_states.append((residual + summary["ending"]).tolist())
    state_array = pa.array(initial_states[:-1], pa.list_(pa.float64()))
    return summaries.select(_SLICE_KEY_SCHEMA.names).append_column(
        "opening", state_array
    )


def _with_initial_states(timeline: Timeline, spans: Spans) -> DataFrame:
    if not timeline.sliced:
        return timeline.rows.withColumn("opening", lit(None).cast(_STATE_TYPE))
    summary_schema = build_schema(
        _SLICE_KEY_SCHEMA, rows=LONG, assumed=_STATE_TYPE, ending=_STATE_TYPE
    )
    initial_states = (
        timeline.rows.where(col(SLICE).isNotNull())
        .groupBy(timeline.groups)
        .applyInArrow(
            lambda slice_table: _summarize_slice(spans, slice_table), summary_schema
        )
        .groupBy("ticker")
        .applyInArrow(
            lambda summaries: _propagate_initial_states(spans, summaries),
            build_schema(_SLICE_KEY_SCHEMA, opening=_STATE_TYPE),
        )
    )
    # Safe to broadcast: there is one row per slice, and the number of slices is bounded.
    return timeline.rows.join(broadcast(initial_states), timeline.groups, "left")


def compute_exponential_macd(
    bars: DataFrame, fast: int = 12, slow: int = 26, smoothing: int = 9
) -> DataFrame:
    """Compute recursive EMAs of the close and their MACD, starting from each ticker's first bar."""
    if not 1 < fast < slow or smoothing < 2:
        raise ValueError("spans must be at least 2, and fast must be below slow")
    spans = fast, slow, smoothing
    # Pass timestamps to Python as integers to avoid time zone conversion.
    closes = bars.select("ticker", unix_micros("timestamp").alias("timestamp"), "close")
    timeline = Timeline.of(closes)
    schema = build_schema(
        build_schema(ticker=TEXT, timestamp=LONG),
        build_double_schema("fast", "slow", "signal"),
    )

    def smooth_slice(slice_table: pa.Table) -> pa.Table:
        slice_table = slice_table.sort_by("timestamp")
        states = _compute_ema_states(
            spans, slice_table["close"].to_numpy(), slice_table["opening"][0].as_py()
        )
        return pa.table(
            [slice_table["ticker"], slice_table["timestamp"], *states], schema.names
        )

    smoothed = (
        _with_initial_states(timeline, spans)
        .groupBy(timeline.groups)
        .applyInArrow(smooth_slice, schema)
    )
    macd_line = col("fast") - col("slow")
    output_cols = {
        f"ema_{fast}": col("fast"),
        f"ema_{slow}": col("slow"),
        "macd_line": macd_line,
        "macd_signal": col("signal"),
        "macd_hist": macd_line - col("signal"),
    }
    return smoothed.select(
        "ticker",
        timestamp_micros("timestamp").alias("timestamp"),
        *(
            round_half_up(value, PRICE_PLACES).alias(name)
            for name, value in output_cols.items()
        ),
    )

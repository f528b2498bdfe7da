"""DuckDB reference SQL for the indicator queries. Assumes a UTC session time zone."""

from barwright.queries.bars_sql import (
    BACKFILLED_SILVER,
    BAR_REVISIONS,
    DATE_PARTS,
    IS_INVALID,
    NOW,
    PRICES,
    REFRESHED_SILVER,
)

VOTES = "signal_golden_cross, signal_macd, signal_rsi, signal_bb"
SNAPSHOT_COLUMNS = f"""
ticker, timestamp, close, rsi_14, macd_line, macd_signal, bb_pct_b, {VOTES}, signal_composite
"""
IS_LATEST = "row_number() OVER (PARTITION BY ticker ORDER BY timestamp DESC) = 1"

_TICKER_WINDOW = "PARTITION BY ticker ORDER BY timestamp"


def _last(window_size: int) -> str:
    return f"({_TICKER_WINDOW} ROWS {window_size - 1} PRECEDING)"


def _crossover_vote_sql(fast: str, slow: str) -> str:
    lagged = (
        f"lag({fast}) OVER ({_TICKER_WINDOW})",
        f"lag({slow}) OVER ({_TICKER_WINDOW})",
    )
    return f"""
    CASE WHEN {fast} > {slow} AND {lagged[0]} <= {lagged[1]} THEN 1
         WHEN {fast} < {slow} AND {lagged[0]} >= {lagged[1]} THEN -1 ELSE 0 END::TINYINT
    """


def indicators_sql(bars: str) -> str:
    """Build a subquery that adds every indicator and signal to the relation ``bars``."""
    return f"""(
WITH moves AS (
    SELECT ticker, timestamp, {PRICES}, silver_loaded_at,
           coalesce(close - lag(close) OVER ({_TICKER_WINDOW}), 0) AS move,
           round((close - open) / open * 100, 4) AS close_pct_change
    FROM {bars}
), frames AS (
    SELECT *,
           round(avg(close) OVER {_last(5)}, 8) AS sma_5,
           round(avg(close) OVER {_last(20)}, 8) AS sma_20,
           round(avg(close) OVER {_last(50)}, 8) AS sma_50,
           round(avg(close) OVER {_last(12)}, 8) AS ema_12,
           round(avg(close) OVER {_last(26)}, 8) AS ema_26,
           avg(greatest(move, 0)) OVER {_last(14)} AS gain,
           avg(greatest(-move, 0)) OVER {_last(14)} AS loss,
           list_stddev_samp(list(close) OVER {_last(20)}) AS close_deviation,
           round(list_stddev_samp(list(close_pct_change) OVER {_last(20)}), 6) AS volatility_20,
           avg(volume) OVER {_last(20)} AS volume_mean,
           list_stddev_samp(list(volume) OVER {_last(20)}) AS volume_deviation,
           round(sum(close * volume) OVER ({_TICKER_WINDOW})
                 / nullif(sum(volume) OVER ({_TICKER_WINDOW}), 0), 8) AS vwap
    FROM moves
), lines AS (
    SELECT *,
           round(ema_12 - ema_26, 8) + 0 AS macd_line,
           CASE WHEN loss = 0 THEN 100 ELSE round(100 - 100 / (1 + gain / loss), 4) END AS rsi_14,
           round(sma_20 + 2 * close_deviation, 8) AS bb_upper,
           round(sma_20 - 2 * close_deviation, 8) AS bb_lower,
           round(volume_mean, 2) AS volume_avg_20,
           CASE WHEN volume_deviation > 0 THEN round((volume - volume_mean) / volume_deviation, 4)
                ELSE 0 END AS volume_z_20
    FROM frames
), smoothed AS (
    SELECT *,
           round(avg(macd_line) OVER {_last(9)}, 8) AS macd_signal,
           round((bb_upper - bb_lower) / nullif(sma_20, 0), 6) AS bb_width,
           round((close - bb_lower) / nullif(bb_upper - bb_lower, 0), 4) AS bb_pct_b
    FROM lines
), votes AS (
    SELECT *,
           round(macd_line - macd_signal, 8) AS macd_hist,
           {_crossover_vote_sql("sma_5", "sma_20")} AS signal_golden_cross,
           {_crossover_vote_sql("macd_line", "macd_signal")} AS signal_macd,
           CASE WHEN rsi_14 < 30 THEN 1 WHEN rsi_14 > 70 THEN -1 ELSE 0 END::TINYINT AS signal_rsi,
           CASE WHEN bb_pct_b <= 0.05 THEN 1 WHEN bb_pct_b >= 0.95 THEN -1
                ELSE 0 END::TINYINT AS signal_bb
    FROM smoothed
)
SELECT *, (signal_golden_cross + signal_macd + signal_rsi + signal_bb)::INT AS vote_sum,
       CASE WHEN vote_sum >= 2 THEN 'BUY' WHEN vote_sum <= -2 THEN 'SELL'
            ELSE 'HOLD' END AS signal_composite
FROM votes
)"""


def _gold_sql(bars: str, loaded_at: str) -> str:
    return f"""
    SELECT ticker, timestamp, {PRICES}, sma_5, sma_20, sma_50, ema_12, ema_26, macd_line,
           macd_signal, macd_hist, rsi_14, bb_upper, bb_lower, bb_width, bb_pct_b, volatility_20,
           vwap, volume_avg_20, volume_z_20, {VOTES}, signal_composite, silver_loaded_at,
           {DATE_PARTS}, {loaded_at} AS gold_loaded_at
    FROM {indicators_sql(bars)}
    """


def _fresh_gold_sql(bars: str, run_time: str) -> str:
    history_sql = (
        f"(SELECT * FROM {bars} WHERE timestamp >= {run_time} - INTERVAL 90 DAYS)"
    )
    return f"{_gold_sql(history_sql, run_time)} WHERE timestamp >= {run_time} - INTERVAL 48 HOURS"


INDICATORS = indicators_sql("stored_bars")


def _bar_indicators_sql(columns: str) -> str:
    return f"SELECT ticker, timestamp, {columns} FROM {INDICATORS}"


MOVING_AVERAGES = _bar_indicators_sql("sma_5, sma_20, sma_50, ema_12, ema_26")
MACD = _bar_indicators_sql("macd_line, macd_signal, macd_hist, signal_macd")
RSI = _bar_indicators_sql("rsi_14, signal_rsi")
BOLLINGER_BANDS = _bar_indicators_sql(
    "bb_upper, bb_lower, bb_width, bb_pct_b, signal_bb"
)
ROLLING_VOLATILITY = _bar_indicators_sql("close_pct_change, volatility_20")
CUMULATIVE_VWAP = _bar_indicators_sql("vwap")
VOLUME_ZSCORE = _bar_indicators_sql("volume_avg_20, volume_z_20")
GOLDEN_CROSS = _bar_indicators_sql("sma_5, sma_20, signal_golden_cross")
COMPOSITE_SIGNALS = _bar_indicators_sql(f"close, {VOTES}, vote_sum, signal_composite")

SIGNAL_DISTRIBUTION = f"""
SELECT ticker, signal_composite, count(*) AS bars,
       count(*) / sum(count(*)) OVER (PARTITION BY ticker) AS share
FROM {INDICATORS}
GROUP BY ticker, signal_composite
"""

ALL_FEATURES = _gold_sql("stored_bars", NOW)
FRESH_FEATURES = _fresh_gold_sql("stored_bars", NOW)

_YESTERDAY = f"({NOW} - INTERVAL 1 DAY)"
_BARS_BEFORE_YESTERDAY = f"(SELECT * FROM stored_bars WHERE timestamp < {_YESTERDAY})"

FEATURES_AFTER_TWO_REFRESHES = f"""
SELECT * FROM ({_fresh_gold_sql(_BARS_BEFORE_YESTERDAY, _YESTERDAY)} UNION ALL {FRESH_FEATURES})
QUALIFY gold_loaded_at = max(gold_loaded_at) OVER (PARTITION BY ticker, timestamp)
"""

SIGNALS_AFTER_HOURLY_PIPELINE = f"""
SELECT {SNAPSHOT_COLUMNS} FROM ({_fresh_gold_sql(f"({REFRESHED_SILVER})", NOW)}) QUALIFY {IS_LATEST}
"""

LATEST_REFRESHED_SIGNALS = f"""
SELECT {SNAPSHOT_COLUMNS} FROM ({FEATURES_AFTER_TWO_REFRESHES}) QUALIFY {IS_LATEST}
"""

_ONE_HOUR_LATER = f"({NOW} + INTERVAL 1 HOUR)"

RESTATED_FEATURES = f"""
WITH changes AS (
    SELECT *, {_ONE_HOUR_LATER} AS silver_loaded_at FROM (
        SELECT ticker, timestamp, {PRICES} FROM ({BACKFILLED_SILVER})
        WHERE timestamp < {_ONE_HOUR_LATER} - INTERVAL 48 HOURS
        EXCEPT SELECT ticker, timestamp, {PRICES} FROM stored_bars
    )
), restated AS (
    SELECT * FROM changes
    UNION ALL BY NAME
    SELECT * FROM stored_bars ANTI JOIN changes USING (ticker, timestamp)
)
{_gold_sql("restated", f"if(ticker IN (SELECT ticker FROM changes), {_ONE_HOUR_LATER}, {NOW})")}
"""


def _ceil_hour_sql(timestamp_expr: str) -> str:
    return f"date_trunc('hour', {timestamp_expr} - INTERVAL 1 MICROSECOND) + INTERVAL 1 HOUR"


# Treat each (ticker, hour) as a separate series of up to 50 bars, the longest indicator lookback.
POINT_IN_TIME_SIGNALS = f"""
WITH versions AS (
    SELECT *, {_ceil_hour_sql("valid_from")} AS known_at,
           {_ceil_hour_sql("valid_to")} AS gone_at
    FROM ({BAR_REVISIONS})
), runs AS MATERIALIZED (
    SELECT *, row_number() OVER () AS run
    FROM (SELECT DISTINCT ticker, known_at AS run_at FROM versions)
), histories AS MATERIALIZED (
    SELECT run AS ticker, timestamp, {PRICES}, NULL AS silver_loaded_at,
           count(*) OVER (PARTITION BY run) AS bars
    FROM runs JOIN versions USING (ticker)
    WHERE known_at <= run_at AND (gone_at IS NULL OR gone_at > run_at) AND NOT {IS_INVALID}
    QUALIFY row_number() OVER (PARTITION BY run ORDER BY timestamp DESC) <= 50
)
SELECT runs.ticker, run_at, bars, timestamp, s.close, rsi_14, vote_sum, signal_composite
FROM (SELECT * FROM {indicators_sql("histories")} QUALIFY {IS_LATEST}) s
JOIN histories USING (ticker, timestamp)
JOIN runs ON run = s.ticker
"""

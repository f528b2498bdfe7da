"""DuckDB reference SQL for the backtest queries. Assumes a UTC session time zone."""

from barwright.queries.indicators_sql import INDICATORS
from barwright.queries.prices_sql import TICKER_WINDOW, SERIES, strict_mean_sql

_BACKTEST_WINDOW = "PARTITION BY ticker, window_size ORDER BY timestamp"
_SWEEP_WINDOW_SIZES = "[7, 20, 50, 200]"


def _series_per_window_sql(window_sizes: str) -> str:
    return f"(SELECT ticker, timestamp, price, unnest({window_sizes})::INT AS window_size FROM {SERIES})"


def _equity_curves_sql(window_sizes: str) -> str:
    return f"""(
WITH tested AS (
    SELECT *, {strict_mean_sql("window_size", _BACKTEST_WINDOW)} AS sma FROM {_series_per_window_sql(window_sizes)}
    QUALIFY sma IS NOT NULL
), wishes AS (
    SELECT *, CASE WHEN row_number() OVER ({_BACKTEST_WINDOW}) = 1 THEN 0
                   WHEN price > sma * (1 + 1e-10) THEN 1
                   WHEN price < sma * (1 - 1e-10) THEN 0 END AS wish
    FROM tested
), held AS (
    SELECT *, last_value(wish IGNORE NULLS) OVER ({_BACKTEST_WINDOW}) AS position FROM wishes
), steps AS (
    SELECT *, position <> lag(position, 1, 0) OVER ({_BACKTEST_WINDOW}) AS traded,
           if(lag(position) OVER ({_BACKTEST_WINDOW}) = 1, price / lag(price) OVER ({_BACKTEST_WINDOW}), 1) AS move
    FROM held
)
SELECT *, 10000 * product(move * if(traded, 0.999, 1)) OVER ({_BACKTEST_WINDOW}) AS balance FROM steps
)"""


BUY_AND_HOLD = f"""
SELECT ticker, 10000 * arg_max(price, timestamp) / arg_min(price, timestamp) AS buy_and_hold
FROM {SERIES} GROUP BY ticker
"""

_ALL_ROWS = f"""(
SELECT * FROM {_series_per_window_sql(_SWEEP_WINDOW_SIZES)}
LEFT JOIN (SELECT * EXCLUDE (price) FROM {_equity_curves_sql(_SWEEP_WINDOW_SIZES)})
USING (ticker, window_size, timestamp)
)"""

WINDOW_SWEEP = f"""
SELECT ticker, window_size, coalesce(arg_max(balance, timestamp), 10000) AS ending_balance,
       count(*) FILTER (traded) AS trades, buy_and_hold
FROM {_ALL_ROWS} JOIN ({BUY_AND_HOLD}) USING (ticker)
GROUP BY ALL
"""

EQUITY_CURVE = f"""
SELECT ticker, timestamp, price, sma, position, traded, balance FROM {_equity_curves_sql("[20]")}
"""

BACKTEST_RISK = f"""
SELECT ticker, window_size, count(sma) AS tested_rows, count(*) FILTER (position = 1) AS long_rows,
       coalesce(max(1 - balance / peak), 0) AS max_drawdown,
       coalesce(sum(balance / 0.999 * 0.001) FILTER (traded), 0) AS fees_paid
FROM (SELECT *, max(balance) OVER ({_BACKTEST_WINDOW}) AS peak FROM {_ALL_ROWS})
GROUP BY ALL
"""

BEST_WINDOWS = f"""
WITH results AS (
    SELECT ticker, window_size, arg_max(balance, timestamp) AS ending_balance,
           count(*) FILTER (traded) AS trades
    FROM {_equity_curves_sql("range(5, 201)")} GROUP BY ALL HAVING count(*) >= 2
), compared AS (
    SELECT *, (count(*) OVER (PARTITION BY ticker))::INT AS candidates FROM results
    QUALIFY ending_balance >= max(ending_balance) OVER (PARTITION BY ticker) * (1 - 1e-9)
)
SELECT ticker, candidates, window_size AS best_window, ending_balance, trades, buy_and_hold
FROM compared JOIN ({BUY_AND_HOLD}) USING (ticker)
QUALIFY window_size = min(window_size) OVER (PARTITION BY ticker)
"""

WALK_FORWARD = f"""
WITH quarters AS (
    SELECT ticker, window_size, date_trunc('quarter', timestamp)::DATE AS quarter_start,
           coalesce(arg_max(carried, timestamp), 10000) AS closing
    FROM (SELECT *, last_value(balance IGNORE NULLS) OVER ({_BACKTEST_WINDOW}) AS carried FROM {_ALL_ROWS})
    GROUP BY ALL
), opened AS (
    SELECT *, lag(closing) OVER (
        PARTITION BY ticker, window_size ORDER BY quarter_start) AS past_balance
    FROM quarters
), leaders AS (
    SELECT * FROM opened
    QUALIFY past_balance >= max(past_balance) OVER (PARTITION BY ticker, quarter_start) * (1 - 1e-9)
)
SELECT ticker, quarter_start, window_size AS chosen_window, past_balance,
       closing / past_balance AS growth
FROM leaders
QUALIFY window_size = min(window_size) OVER (PARTITION BY ticker, quarter_start)
"""

SIGNAL_BACKTEST = f"""
WITH held AS (
    SELECT ticker, timestamp, close,
           coalesce(last_value(nullif(signal_composite, 'HOLD') IGNORE NULLS) OVER ({TICKER_WINDOW})
                    = 'BUY', false) AS holds
    FROM {INDICATORS}
), steps AS (
    SELECT *, holds <> lag(holds, 1, false) OVER ({TICKER_WINDOW}) AS traded,
           if(lag(holds) OVER ({TICKER_WINDOW}), close / lag(close) OVER ({TICKER_WINDOW}), 1) AS move
    FROM held
)
SELECT ticker, 10000 * product(move * if(traded, 0.999, 1)) AS ending_balance,
       count(*) FILTER (traded) AS trades, arg_max(holds, timestamp) AS is_long,
       10000 * arg_max(close, timestamp) / arg_min(close, timestamp) AS buy_and_hold
FROM steps
GROUP BY ticker
"""

FORWARD_RETURNS = f"""
WITH ahead AS (
    SELECT *, lead(close, horizon) OVER (PARTITION BY ticker, horizon ORDER BY timestamp)
              / close - 1 AS change
    FROM (SELECT *, unnest([1, 6, 24]) AS horizon FROM {INDICATORS})
), ballots AS (
    SELECT horizon, change, unnest(['golden_cross', 'macd', 'rsi', 'bb', 'composite']) AS rule,
           unnest([signal_golden_cross, signal_macd, signal_rsi, signal_bb,
                   CASE signal_composite WHEN 'BUY' THEN 1 WHEN 'SELL' THEN -1 END])::INT AS vote
    FROM ahead WHERE change IS NOT NULL
)
SELECT rule, vote, horizon, count(*) AS signals, avg(change) AS mean_return,
       count(*) FILTER (change * vote > 0) / count(*) AS hit_rate
FROM ballots
WHERE vote <> 0
GROUP BY ALL
"""

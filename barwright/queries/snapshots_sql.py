"""DuckDB reference SQL for the snapshot queries. Assumes a UTC session time zone."""

from barwright.queries.bars_sql import PRICES, REFRESHED_SILVER
from barwright.queries.indicators_sql import (
    INDICATORS,
    IS_LATEST,
    SNAPSHOT_COLUMNS,
    VOTES,
)
from barwright.queries.ledger_sql import POSITIONS

SIGNAL_SNAPSHOT = f"SELECT {SNAPSHOT_COLUMNS} FROM {INDICATORS} QUALIFY {IS_LATEST}"

SCREENED_SIGNALS = f"""
WITH snapshot AS (SELECT * EXCLUDE (bb_pct_b) FROM ({SIGNAL_SNAPSHOT}))
SELECT *, count(*) OVER (PARTITION BY request) AS matched, (SELECT count(*) FROM snapshot) AS total
FROM (
    SELECT 'buy' AS request, * FROM snapshot WHERE signal_composite = 'BUY'
    UNION ALL SELECT 'Sell', * FROM snapshot WHERE signal_composite = 'SELL'
    UNION ALL SELECT 'any', * FROM snapshot
)
"""

TICKER_LOOKUPS = f"""
SELECT request, s.ticker IS NOT NULL AS found, s.*
FROM (SELECT DISTINCT ticker AS request FROM signal_feed WHERE ticker IS NOT NULL)
LEFT JOIN ({SIGNAL_SNAPSHOT}) s ON upper(request) = upper(s.ticker)
QUALIFY row_number() OVER (PARTITION BY request ORDER BY s.ticker) = 1
"""


def _format_two_decimals_sql(value: str) -> str:
    return f"""
    coalesce(if({value} < 0, '-', '') || round(abs({value})::DECIMAL(28, 8), 2)::VARCHAR, '—')
    """


INDICATOR_ZONES = f"""
SELECT ticker, timestamp,
       CASE WHEN bb_pct_b IS NULL THEN '—' WHEN bb_pct_b >= 0.9 THEN 'Near Upper'
            WHEN bb_pct_b <= 0.1 THEN 'Near Lower'
            ELSE 'Mid (' || round(bb_pct_b::DECIMAL(9, 4) * 100)::INT || '%)' END AS bb_zone,
       CASE WHEN rsi_14 < 30 THEN 'oversold' WHEN rsi_14 > 70 THEN 'overbought'
            ELSE 'neutral' END AS rsi_zone,
       macd_line > macd_signal AS macd_up,
       array_to_string([['dn', 'flat', 'up'][vote + 2] FOR vote IN [{VOTES}]], ',') AS votes,
       {_format_two_decimals_sql("abs(close_pct_change)")} || '%' AS change_text,
       {_format_two_decimals_sql("macd_line")} AS macd_text,
       {_format_two_decimals_sql("volatility_20")} AS volatility_text
FROM {INDICATORS}
QUALIFY {IS_LATEST}
"""

FEATURE_LAGS_AND_ZONES = f"""
WITH compared AS (
    SELECT ticker, timestamp, silver_loaded_at, used IS NULL AS missing,
           used IS NOT NULL AND used IS DISTINCT FROM [{PRICES}] AS stale,
           dense_rank() OVER (ORDER BY silver_loaded_at DESC) AS place
    FROM ({REFRESHED_SILVER})
    LEFT JOIN (SELECT ticker, timestamp, [{PRICES}] AS used FROM stored_bars)
    USING (ticker, timestamp)
), lags AS (
    SELECT ticker, max(silver_loaded_at) AS last_loaded_at, min(place)::INT AS load_rank,
           count(*) AS clean_rows, count(*) FILTER (missing) AS missing_rows,
           count(*) FILTER (stale) AS stale_rows,
           min(timestamp) FILTER (missing OR stale) AS rebuild_from
    FROM compared GROUP BY ticker
)
SELECT lags.*, s.timestamp AS signal_at, signal_composite, bb_zone, rsi_zone
FROM lags
LEFT JOIN ({SIGNAL_SNAPSHOT}) s USING (ticker)
LEFT JOIN ({INDICATOR_ZONES}) USING (ticker)
"""

ACCOUNT_ADVICE = f"""
WITH followed AS (
    SELECT session_id, ticker FROM {POSITIONS}
    UNION
    SELECT session_id, upper(ticker) FROM signal_feed WHERE ticker <> ''
)
SELECT session_id, ticker, close, signal_composite,
       CASE signal_composite
            WHEN 'BUY' THEN if(qty IS NULL, 'entry', 'already_holding')
            WHEN 'SELL' THEN if(qty IS NULL, 'no_position_to_sell', 'exit')
            WHEN 'HOLD' THEN 'signal_is_hold' ELSE 'no_signal' END AS decision,
       CASE WHEN decision = 'exit' THEN qty * (close - avg_cost::VARCHAR::DOUBLE) END AS pnl
FROM followed
LEFT JOIN {POSITIONS} USING (session_id, ticker)
LEFT JOIN ({SIGNAL_SNAPSHOT}) USING (ticker)
"""

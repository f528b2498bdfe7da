"""DuckDB reference SQL for the trading queries that do not share cash across tickers."""

_HOLDING_WINDOW = "PARTITION BY session_id, ticker ORDER BY step"

_DECISIONS = f"""(
WITH signals AS (
    SELECT *, coalesce(ticker <> '' AND close > 0, false) AS is_valid,
           row_number() OVER (PARTITION BY session_id, ticker ORDER BY run_at, label, close) AS step
    FROM (SELECT session_id, run_at, coalesce(upper(ticker), '') AS ticker,
                 coalesce(upper(signal_composite), 'HOLD') AS label, close FROM signal_feed)
), held AS (
    SELECT *, coalesce(
        last_value(CASE WHEN is_valid AND label IN ('BUY', 'SELL') THEN label END IGNORE NULLS)
        OVER ({_HOLDING_WINDOW} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) = 'BUY', false) AS holds
    FROM signals
)
SELECT *, CASE WHEN NOT is_valid THEN 'invalid_price_or_ticker'
               WHEN label = 'BUY' THEN if(holds, 'already_holding', 'entry')
               WHEN label = 'SELL' THEN if(holds, 'exit', 'no_position_to_sell')
               ELSE 'signal_is_hold' END AS outcome
FROM held
)"""

VALIDATED_SIGNALS = f"""
SELECT session_id, run_at, ticker, label, close, if(is_valid, NULL, outcome) AS reason
FROM {_DECISIONS}
"""

SIGNAL_DECISIONS = (
    f"SELECT session_id, run_at, ticker, label, close, outcome FROM {_DECISIONS}"
)

_SIZED_ENTRIES = f"""(
WITH RECURSIVE decided AS MATERIALIZED {_DECISIONS},
entries AS MATERIALIZED (
    SELECT session_id, ticker, run_at, close AS price,
           (row_number() OVER ({_HOLDING_WINDOW}) + 1) // 2 AS entry_no,
           lead(run_at) OVER ({_HOLDING_WINDOW}) AS exit_at, lead(close) OVER ({_HOLDING_WINDOW}) AS exit_price
    FROM decided WHERE outcome IN ('entry', 'exit')
    QUALIFY outcome = 'entry'
), pools AS (
    SELECT session_id, 100000 / count(DISTINCT ticker) AS pool
    FROM decided WHERE is_valid GROUP BY session_id
), sized AS (
    SELECT entries.*, pool AS cash_before FROM entries JOIN pools USING (session_id)
    WHERE entry_no = 1
    UNION ALL
    SELECT e.*, if(s.cash_before * 0.1 < 1, s.cash_before,
                   s.cash_before * 0.9 + s.cash_before * 0.1 / s.price * s.exit_price)
    FROM sized s JOIN entries e
      ON e.session_id = s.session_id AND e.ticker = s.ticker AND e.entry_no = s.entry_no + 1
)
SELECT *, if(cash_before * 0.1 < 1, 0, cash_before * 0.1) AS spend, spend / price AS quantity,
       if(spend = 0, 'insufficient_cash', 'filled') AS status
FROM sized
)"""

POSITION_SIZES = f"""
SELECT session_id, ticker, entry_no, run_at, price, cash_before, spend, quantity, status
FROM {_SIZED_ENTRIES}
"""

ROUND_TRIPS = f"""
SELECT session_id, ticker, entry_no, run_at AS entry_at, exit_at, price AS entry_price, exit_price,
       quantity, round(quantity * exit_price, 2) AS proceeds,
       round(quantity * (exit_price - price), 2) AS pnl,
       round((exit_price / price - 1) * 100, 2) AS pnl_pct
FROM {_SIZED_ENTRIES}
WHERE status = 'filled' AND exit_at IS NOT NULL
"""

PREVIEWED_SIGNALS = """
SELECT session_id, run_at, ticker, signal_composite
FROM signal_feed
QUALIFY run_at = max(run_at) OVER (PARTITION BY session_id)
    AND upper(ticker) IN ('QORVUX', 'QKELEDU', 'QPISIGO', 'NOSUCH')
"""

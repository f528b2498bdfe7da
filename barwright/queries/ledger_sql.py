"""DuckDB reference SQL for the ledger queries. Assumes a UTC session time zone."""

from barwright.queries.prices_sql import DAILY_RETURNS

POSITIONS = "(SELECT session_id, unnest(positions, recursive := true) FROM portfolios)"
CASH_FLOW = "if(action = 'SELL', notional, -notional)"

_RETRY_WINDOW = """(
PARTITION BY session_id, ticker, action, quantity, price, date_trunc('hour', timestamp)
ORDER BY timestamp, trade_id
)"""
_IS_LAST_TRADE = """
row_number() OVER (PARTITION BY session_id, ticker ORDER BY timestamp DESC, trade_id DESC) = 1
"""

DEDUPLICATED_TRADES = (
    f"(SELECT * FROM trade_log QUALIFY row_number() OVER {_RETRY_WINDOW} = 1)"
)


def _open_positions_sql(trades: str) -> str:
    return f"""(
    SELECT session_id, ticker, quantity AS qty, price AS avg_cost FROM {trades}
    QUALIFY {_IS_LAST_TRADE} AND action = 'BUY'
    )"""


def _trade_totals_sql(trades: str) -> str:
    return f"""(
    SELECT session_id, sum({CASH_FLOW})::DECIMAL(28, 8) AS flow, count(*) AS trades,
           min(timestamp) AS first_trade_at, max(timestamp) AS last_trade_at
    FROM {trades} GROUP BY session_id
    )"""


RECOVERED_PORTFOLIOS = f"""
WITH applied AS (
    SELECT t.* FROM {DEDUPLICATED_TRADES} t LEFT JOIN portfolios USING (session_id)
    WHERE updated_at IS NULL OR timestamp > updated_at
), held AS (
    SELECT * FROM {POSITIONS} ANTI JOIN applied USING (session_id, ticker)
    UNION ALL
    SELECT * FROM {_open_positions_sql("applied")}
)
SELECT session_id, ticker, qty, avg_cost,
       (coalesce(cash, 100000) + coalesce(flow, 0))::DECIMAL(28, 8) AS cash,
       coalesce(total_trades, 0) + coalesce(trades, 0) AS total_trades,
       coalesce(trades, 0) AS replayed
FROM portfolios FULL JOIN {_trade_totals_sql("applied")} USING (session_id)
LEFT JOIN held USING (session_id)
"""

REBUILT_PORTFOLIOS = f"""
SELECT session_id, ticker, qty, avg_cost, (100000 + coalesce(flow, 0))::DECIMAL(28, 8) AS cash,
       coalesce(trades, 0) AS total_trades, first_trade_at, last_trade_at
FROM (SELECT session_id FROM portfolios UNION SELECT session_id FROM trade_log)
LEFT JOIN {_trade_totals_sql(DEDUPLICATED_TRADES)} USING (session_id)
LEFT JOIN {_open_positions_sql(DEDUPLICATED_TRADES)} USING (session_id)
"""

RECONCILED_PORTFOLIOS = f"""
WITH logged AS (
    SELECT t.* FROM trade_log t JOIN portfolios USING (session_id) WHERE timestamp <= updated_at
), differing AS (
    SELECT session_id, count(*) AS tickers
    FROM {POSITIONS} s FULL JOIN {_open_positions_sql("logged")} l USING (session_id, ticker)
    WHERE s.qty IS DISTINCT FROM l.qty OR s.avg_cost IS DISTINCT FROM l.avg_cost
    GROUP BY session_id
)
SELECT session_id, coalesce(trades, 0) AS logged_trades,
       total_trades - logged_trades AS trades_diff,
       (cash - 100000 - coalesce(flow, 0))::DECIMAL(28, 8) AS cash_diff,
       coalesce(tickers, 0) AS positions_differing,
       trades_diff = 0 AND positions_differing = 0
           AND abs(cash_diff) <= 0.01 * logged_trades AS consistent
FROM portfolios
LEFT JOIN {_trade_totals_sql("logged")} USING (session_id)
LEFT JOIN differing USING (session_id)
"""

RETRIED_TRADES = f"""
SELECT trade_id, first(trade_id) OVER {_RETRY_WINDOW} AS original_id, session_id, ticker,
       (epoch_us(timestamp) - epoch_us(first(timestamp) OVER {_RETRY_WINDOW})) / 1e6 AS delay_seconds,
       {CASH_FLOW} AS cash_error
FROM trade_log
QUALIFY trade_id <> original_id
"""

PROFIT_ROLLUP = f"""
SELECT CASE grouping(session_id, ticker) WHEN 0 THEN 'account_ticker' WHEN 1 THEN 'account'
            WHEN 2 THEN 'ticker' ELSE 'all' END AS level,
       session_id, ticker, count(*) AS trades, sum(notional)::DECIMAL(30, 2) AS turnover,
       count(*) FILTER (action = 'SELL') AS exits,
       sum(if(action = 'SELL', pnl, 0))::DECIMAL(30, 2) AS realized_pnl,
       count(*) FILTER (action = 'SELL' AND pnl > 0) AS wins, wins / nullif(exits, 0) AS win_rate
FROM {DEDUPLICATED_TRADES}
GROUP BY CUBE (session_id, ticker)
HAVING count(*) > 0
"""

RECENT_TRADES = """
SELECT trade_id, session_id,
       (row_number() OVER (
           PARTITION BY session_id ORDER BY timestamp DESC, trade_id DESC))::INT AS trade_rank,
       ticker, action, quantity, price, notional, signal, pnl, timestamp
FROM trade_log
QUALIFY trade_rank <= 50
"""


def _format_money_sql(amount: str) -> str:
    abs_amount = f"round(abs({amount}), 4)::DECIMAL(28, 4)"
    return f"""
    CASE WHEN {amount} >= 1000 THEN '$' || format('{{:,}}', round({amount})::HUGEINT)
         ELSE if({amount} < 0, '-$', '$') || format('{{:,}}', trunc({abs_amount})::HUGEINT)
              || regexp_replace(right({abs_amount}::VARCHAR, 5), '00?$', '') END
    """


STATEMENT_LINES = f"""
SELECT trade_id, session_id, ticker, action,
       rtrim(rtrim(round(quantity, 4)::VARCHAR, '0'), '.') AS quantity_text,
       {_format_money_sql("price")} AS price_text, {_format_money_sql("notional")} AS notional_text,
       if(pnl = 0, '—', if(pnl > 0, '+', '') || {_format_money_sql("pnl")}) AS pnl_text
FROM trade_log
"""

# Cast decimals via VARCHAR to get the nearest double.
MARKED_POSITIONS = f"""
SELECT session_id, ticker, qty, avg_cost, coalesce(close, avg_cost) AS mark_price, priced_at,
       qty * mark_price AS market_value, qty * (mark_price - avg_cost) AS unrealized_pnl
FROM (SELECT session_id, ticker, qty::VARCHAR::DOUBLE AS qty, avg_cost::VARCHAR::DOUBLE AS avg_cost
      FROM {POSITIONS})
LEFT JOIN (SELECT ticker, max(timestamp) AS priced_at, arg_max(close, timestamp) AS close
           FROM stored_bars GROUP BY ticker) USING (ticker)
"""

PORTFOLIO_SUMMARIES = f"""
SELECT session_id, round(p.cash, 2)::DOUBLE AS cash,
       round(p.cash + coalesce(worth, 0), 2) AS total_value,
       round(p.cash + coalesce(worth, 0) - 100000, 2) AS total_pnl,
       len(positions) AS open_positions, total_trades
FROM portfolios p
LEFT JOIN (SELECT session_id, sum(market_value) AS worth FROM ({MARKED_POSITIONS}) GROUP BY ALL)
USING (session_id)
"""

ACCOUNT_VALUES = f"""
WITH days AS (
    SELECT session_id, unnest(generate_series(
        min(timestamp)::DATE, DATE '2025-04-01', INTERVAL 1 DAY))::DATE AS value_date
    FROM trade_log GROUP BY session_id
), holdings AS (
    SELECT d.session_id, value_date, ticker, sum({CASH_FLOW}) AS flow,
           arg_max(t, (timestamp, trade_id)) AS trade, (value_date + 1)::TIMESTAMPTZ AS day_end
    FROM days d JOIN {DEDUPLICATED_TRADES} t
      ON d.session_id = t.session_id AND t.timestamp::DATE <= value_date
    GROUP BY d.session_id, value_date, ticker
)
SELECT session_id, value_date, (100000 + sum(flow))::DOUBLE AS cash,
       count(*) FILTER (trade.action = 'BUY') AS open_positions,
       cash + sum(if(trade.action = 'BUY', trade.quantity * coalesce(close, trade.price), 0))
           AS total_value
FROM holdings h ASOF LEFT JOIN stored_bars b ON h.ticker = b.ticker AND day_end > b.timestamp
GROUP BY session_id, value_date
"""

TRADE_PRICE_DEVIATIONS = """
SELECT trade_id, t.ticker, b.timestamp AS bar_timestamp, close AS bar_close,
       (price::VARCHAR::DOUBLE - close) / close * 100 AS deviation_pct
FROM trade_log t
ASOF LEFT JOIN stored_bars b ON t.ticker = b.ticker AND t.timestamp - INTERVAL 1 HOUR >= b.timestamp
"""

VALUE_AT_RISK = f"""
WITH held AS ({MARKED_POSITIONS}), changes AS (
    SELECT ticker, timestamp::DATE AS day, product(1 + daily_return) - 1 AS change
    FROM ({DAILY_RETURNS}) WHERE daily_return IS NOT NULL GROUP BY ALL
), losses AS (
    SELECT session_id, list(loss ORDER BY loss DESC) AS worst_first FROM (
        SELECT session_id, day, -sum(market_value * change) AS loss
        FROM held JOIN changes USING (ticker) GROUP BY ALL
    ) GROUP BY ALL
), exposures AS (
    SELECT session_id, sum(market_value) AS exposed,
           count(*) FILTER (ticker NOT IN (SELECT ticker FROM changes)) AS uncovered
    FROM held GROUP BY session_id
)
SELECT session_id, coalesce(exposed, 0) AS exposure, coalesce(uncovered, 0) AS uncovered_positions,
       coalesce(len(worst_first), 0) AS scenarios, tail[-1] AS var_95,
       list_avg(tail) AS expected_shortfall, tail[1] AS worst_loss
FROM portfolios
LEFT JOIN exposures USING (session_id)
LEFT JOIN (SELECT *, worst_first[:(len(worst_first) + 19) // 20] AS tail FROM losses)
USING (session_id)
"""

"""DuckDB reference SQL for the final output of streaming queries with no batch equivalent."""

from barwright.queries.bars_sql import (
    DELIVERIES,
    IS_INVALID,
    IS_LATEST_VERSION,
    METRICS,
    PRICES,
)
from barwright.queries.ledger_sql import CASH_FLOW, DEDUPLICATED_TRADES
from barwright.queries.prices_sql import QUOTE_AVERAGES, QUOTED_AMOUNTS, REGIMES, regime

_QUOTES = f"(SELECT DISTINCT * FROM {QUOTED_AMOUNTS} WHERE amount > 0)"

TIMELY_CLEAN_BARS = f"""
SELECT ticker, timestamp, {PRICES}, {METRICS}, processed_at
FROM ({DELIVERIES})
WHERE coalesce(processed_at <= timestamp + INTERVAL 48 HOURS, true) AND NOT {IS_INVALID}
QUALIFY {IS_LATEST_VERSION}
"""

REGIME_ALERTS = f"""
SELECT ticker, timestamp, price, sma_7, from_regime, regime AS to_regime
FROM {REGIMES}
WHERE regime <> from_regime
"""

QUOTE_BARS = f"""
SELECT ticker, date_trunc('hour', received_at) AS timestamp,
       first(amount ORDER BY received_at, amount) AS open, max(amount) AS high, min(amount) AS low,
       last(amount ORDER BY received_at, amount) AS close, count(*) AS quotes
FROM {_QUOTES}
GROUP BY ALL
"""

LABELLED_QUOTES = f"""
SELECT ticker, received_at, amount, sma, {regime("amount", "sma")} AS regime
FROM {_QUOTES} LEFT JOIN {QUOTE_AVERAGES} USING (ticker)
"""

ACCOUNT_TOTALS = f"""
SELECT session_id, (100000 + sum({CASH_FLOW}))::DECIMAL(30, 2) AS cash, count(*) AS total_trades,
       sum(if(action = 'SELL', pnl, 0))::DECIMAL(30, 2) AS realized_pnl
FROM {DEDUPLICATED_TRADES}
GROUP BY session_id
"""

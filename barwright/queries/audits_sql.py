"""DuckDB reference SQL for the audit queries. Assumes a UTC session time zone."""

from barwright.queries.bars_sql import (
    DAILY_BARS,
    DELIVERIES,
    IS_INVALID,
    LATEST_VERSIONS,
    NOW,
    PRICES,
    REFRESHED_SILVER,
)
from barwright.queries.indicators_sql import INDICATORS, VOTES, indicators_sql
from barwright.queries.prices_sql import SERIES

DUPLICATE_COUNTS = f"""
SELECT ticker, sum(deliveries)::BIGINT AS raw_rows, count(*) AS clean_rows,
       raw_rows - clean_rows AS duplicates_removed,
       count(*) FILTER (versions > 1) AS conflicting_bars, max(deliveries) AS max_deliveries
FROM (SELECT ticker, timestamp, count(*) AS deliveries, count(DISTINCT [{PRICES}]) AS versions
      FROM bronze_bars GROUP BY ALL)
GROUP BY ticker
"""

_CHECK_COUNTS = """
count(*) FILTER (ticker IS NULL) AS null_ticker,
count(*) FILTER (timestamp IS NULL) AS null_timestamp,
count(*) FILTER (open IS NULL) AS null_open,
count(*) FILTER (high IS NULL) AS null_high,
count(*) FILTER (low IS NULL) AS null_low,
count(*) FILTER (close IS NULL) AS null_close,
count(*) FILTER (high < low) AS high_below_low,
count(*) FILTER (open <= 0 OR close <= 0) AS non_positive_price,
count(*) FILTER (volume < 0) AS negative_volume
"""

QUALITY_VIOLATIONS = f"""
SELECT check_name, violations, total_rows, violations / nullif(total_rows, 0) AS share
FROM (
    UNPIVOT (SELECT count(*) AS total_rows, {_CHECK_COUNTS} FROM ({LATEST_VERSIONS}))
    ON COLUMNS(* EXCLUDE (total_rows)) INTO NAME check_name VALUE violations
)
"""

QUALITY_VERDICTS = f"""
SELECT ticker, total_rows, bad_rows, bad_rows = 0 AS passed,
       concat_ws(',',
           'null_ticker=' || nullif(null_ticker, 0),
           'null_timestamp=' || nullif(null_timestamp, 0),
           'null_open=' || nullif(null_open, 0),
           'null_high=' || nullif(null_high, 0),
           'null_low=' || nullif(null_low, 0),
           'null_close=' || nullif(null_close, 0),
           'high_below_low=' || nullif(high_below_low, 0),
           'non_positive_price=' || nullif(non_positive_price, 0),
           'negative_volume=' || nullif(negative_volume, 0)) AS violations
FROM (SELECT ticker, count(*) AS total_rows, count(*) FILTER ({IS_INVALID}) AS bad_rows, {_CHECK_COUNTS}
      FROM ({LATEST_VERSIONS}) GROUP BY ticker)
"""

LATE_BARS = f"""
WITH delays AS (
    SELECT ticker, timestamp, (epoch_us(processed_at) - epoch_us(timestamp)) / 3600e6 AS delay,
           min(delay) OVER (PARTITION BY ticker, timestamp) AS least_delay
    FROM ({DELIVERIES})
    WHERE ticker IS NOT NULL AND timestamp IS NOT NULL
)
SELECT timestamp::DATE AS bar_date, count(*) AS deliveries,
       count(*) FILTER (delay IS NULL) AS undated, count(*) FILTER (delay > 48) AS late_deliveries,
       count(DISTINCT (ticker, timestamp)) AS bars,
       count(DISTINCT (ticker, timestamp)) FILTER (least_delay > 48) AS missed_bars,
       max(delay) AS max_delay_hours
FROM delays
GROUP BY ALL
"""

LATEST_LOADS = """
SELECT silver_loaded_at, (row_number() OVER (ORDER BY silver_loaded_at DESC))::INT AS load_rank,
       count(*) AS total_rows, count(DISTINCT ticker) AS tickers,
       min(timestamp) AS earliest, max(timestamp) AS latest
FROM stored_bars
GROUP BY silver_loaded_at
QUALIFY load_rank <= 5
"""

TICKER_SUMMARY = f"""
SELECT ticker, count(*) AS total_rows,
       count(*) FILTER (timestamp >= {NOW} - INTERVAL 48 HOURS) AS fresh_rows,
       min(timestamp) AS earliest, max(timestamp) AS latest,
       round(avg(close), 4) AS avg_close, round(avg(volume), 2) AS avg_volume
FROM stored_bars
GROUP BY ticker
"""

BAR_GAPS = """
SELECT ticker, gap_start, timestamp AS gap_end,
       ceil((epoch_us(timestamp) - epoch_us(gap_start)) / 3600e6)::BIGINT - 1 AS missing_bars,
       (open - last_close) / last_close * 100 AS jump_pct
FROM (SELECT *, lag(timestamp) OVER series AS gap_start, lag(close) OVER series AS last_close
      FROM stored_bars WINDOW series AS (PARTITION BY ticker ORDER BY timestamp))
WHERE timestamp > gap_start + INTERVAL 1 HOUR
"""

SIGNAL_RESTATEMENTS = f"""
WITH old AS (SELECT *, [{VOTES}] AS votes FROM {INDICATORS}),
     new AS (SELECT *, [{VOTES}] AS votes FROM {indicators_sql(f"({REFRESHED_SILVER})")})
SELECT ticker, count(old.close) AS bars_before, count(*) - bars_before AS bars_added,
       count(*) FILTER (old.close <> new.close) AS closes_changed,
       count(*) FILTER (old.votes <> new.votes) AS votes_changed,
       count(*) FILTER (old.signal_composite <> new.signal_composite) AS labels_changed,
       min(timestamp) FILTER (old.votes <> new.votes) AS first_change
FROM new LEFT JOIN old USING (ticker, timestamp)
GROUP BY ticker
HAVING bars_before > 0
"""

RECONCILED_CLOSES = f"""
WITH vendor AS (
    SELECT ticker, timestamp::DATE AS bar_date, last(price ORDER BY timestamp) AS vendor_price
    FROM {SERIES} GROUP BY ALL
)
SELECT ticker, bar_date, close AS bar_close, vendor_price,
       (close - vendor_price) / vendor_price * 100 AS diff_pct,
       CASE WHEN vendor_price IS NULL THEN 'no_vendor_price'
            WHEN close = vendor_price THEN 'equal' ELSE 'differs' END AS status
FROM ({DAILY_BARS}) LEFT JOIN vendor USING (ticker, bar_date)
"""

ALARM_PERIODS = """
WITH hits AS (
    SELECT *, 'rate_limit' AS rule FROM ingest_logs WHERE contains(message, '[RATE_LIMIT]')
    UNION ALL
    SELECT *, 'errors' FROM ingest_logs WHERE log_level = 'ERROR'
)
SELECT function_name, rule, period_start, period_start + INTERVAL 5 MINUTES AS period_end,
       count(DISTINCT event_id) AS hits
FROM (SELECT *, time_bucket(INTERVAL 5 MINUTES, timestamp) AS period_start FROM hits)
GROUP BY function_name, rule, period_start
HAVING count(DISTINCT event_id) >= CASE rule WHEN 'rate_limit' THEN 3 ELSE 1 END
"""

ALARM_EPISODES = f"""
SELECT function_name, rule, min(period_start) AS started_at, max(period_end) AS ended_at,
       count(*) AS periods, sum(hits)::BIGINT AS hits, max(hits) AS peak_hits
FROM (
    SELECT *, epoch(period_start) - 300 * row_number() OVER (
        PARTITION BY function_name, rule ORDER BY period_start) AS episode
    FROM ({ALARM_PERIODS})
)
GROUP BY function_name, rule, episode
"""

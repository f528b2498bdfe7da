"""DuckDB reference SQL for the bar queries. Assumes a UTC session time zone."""

NOW = "TIMESTAMPTZ '2025-04-02 00:00:00+00'"
PRICES = "open, high, low, close, volume"

DELIVERIES = rf"""
SELECT ticker, timestamp, {PRICES},
       CASE WHEN regexp_full_match(
                trim(processed_at),
                '\d{{4}}-\d\d-\d\d([T ]\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)?)?')
            THEN try_cast(trim(processed_at) AS TIMESTAMPTZ) END AS processed_at
FROM bronze_bars
"""

VALUE_TIEBREAK_ORDER = """
open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST, close DESC NULLS LAST,
volume DESC NULLS LAST
"""

IS_LATEST_VERSION = f"""
row_number() OVER (
    PARTITION BY ticker, timestamp ORDER BY processed_at DESC NULLS LAST, {VALUE_TIEBREAK_ORDER}) = 1
"""

IS_INVALID = """
coalesce(ticker IS NULL OR timestamp IS NULL OR open IS NULL OR high IS NULL OR low IS NULL
         OR close IS NULL OR high < low OR open <= 0 OR close <= 0 OR volume < 0, false)
"""

METRICS = """
round(high - low, 8) AS bar_range, round((high + low) / 2, 8) AS mid_price,
round((close - open) / nullif(open, 0) * 100, 4) AS close_pct_change
"""

DATE_PARTS = """
year(timestamp)::SMALLINT AS year, month(timestamp)::TINYINT AS month,
day(timestamp)::TINYINT AS day
"""

SILVER_COLUMNS = f"""
ticker, timestamp, {PRICES}, {METRICS}, processed_at, silver_loaded_at, {DATE_PARTS}
"""

RECENT_RAW_BARS = f"""
SELECT timestamp, {PRICES}, ticker, processed_at
FROM bronze_bars
WHERE timestamp >= {NOW} - INTERVAL 48 HOURS
"""

ENRICHED_RAW_BARS = f"""
SELECT {SILVER_COLUMNS} FROM (SELECT *, {NOW} AS silver_loaded_at FROM ({DELIVERIES}))
"""

LATEST_VERSIONS = f"SELECT * FROM ({DELIVERIES}) QUALIFY {IS_LATEST_VERSION}"

BAR_REVISIONS = f"""
WITH distinct_deliveries AS (
    SELECT * FROM ({DELIVERIES})
    WHERE ticker IS NOT NULL AND timestamp IS NOT NULL AND processed_at IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY ticker, timestamp, processed_at ORDER BY {VALUE_TIEBREAK_ORDER}) = 1
), versions AS (
    SELECT * FROM distinct_deliveries
    QUALIFY [{PRICES}] IS DISTINCT FROM
        lag([{PRICES}]) OVER (PARTITION BY ticker, timestamp ORDER BY processed_at)
)
SELECT ticker, timestamp, (row_number() OVER bar)::INT AS version, {PRICES},
       processed_at AS valid_from, lead(processed_at) OVER bar AS valid_to
FROM versions
WINDOW bar AS (PARTITION BY ticker, timestamp ORDER BY processed_at)
"""

DAILY_BARS = """
SELECT ticker, timestamp::DATE AS bar_date, arg_min(open, timestamp) AS open, max(high) AS high,
       min(low) AS low, arg_max(close, timestamp) AS close, sum(volume) AS volume, count(*) AS bars
FROM stored_bars
GROUP BY ALL
"""

REFRESHED_SILVER = f"""
WITH batch AS (
    SELECT *, {NOW} AS silver_loaded_at FROM ({LATEST_VERSIONS})
    WHERE timestamp >= {NOW} - INTERVAL 48 HOURS
), gated AS (
    SELECT * FROM batch WHERE NOT EXISTS (SELECT 1 FROM batch WHERE {IS_INVALID})
)
SELECT {SILVER_COLUMNS} FROM (
    SELECT * FROM gated
    UNION ALL BY NAME
    SELECT * FROM stored_bars ANTI JOIN gated USING (ticker, timestamp)
)
"""

BACKFILLED_SILVER = f"""
SELECT {SILVER_COLUMNS}
FROM (SELECT *, {NOW} AS silver_loaded_at FROM ({LATEST_VERSIONS}))
WHERE NOT {IS_INVALID}
"""

UPSERTED_BARS = f"""
WITH source AS (
    SELECT * FROM ({LATEST_VERSIONS}) WHERE ticker IS NOT NULL AND timestamp IS NOT NULL
)
SELECT s.*,
       CASE WHEN t.ticker IS NULL THEN 'inserted'
            WHEN [s.open, s.high, s.low, s.close, s.volume] IS NOT DISTINCT FROM
                 [t.open, t.high, t.low, t.close, t.volume] THEN 'unchanged'
            ELSE 'updated' END AS change
FROM source s LEFT JOIN stored_bars t ON s.ticker = t.ticker AND s.timestamp = t.timestamp
UNION ALL
SELECT ticker, timestamp, {PRICES}, processed_at, 'kept'
FROM stored_bars ANTI JOIN source USING (ticker, timestamp)
"""

STORED_BARS = "SELECT * FROM stored_bars"

RECENT_CLEAN_BARS = f"""
SELECT {SILVER_COLUMNS} FROM stored_bars WHERE timestamp >= {NOW} - INTERVAL 90 DAYS
"""

RETENTION_COUNTS = f"""
SELECT layer, ticker,
       count(*) FILTER (NOT expired) AS kept_rows,
       count(*) FILTER (expired) AS expired_rows,
       min(written_at) FILTER (NOT expired) AS oldest_kept
FROM (
    SELECT *, coalesce(written_at < {NOW} - INTERVAL 90 DAYS, false) AS expired FROM (
        SELECT 'bronze' AS layer, ticker, processed_at AS written_at FROM ({DELIVERIES})
        UNION ALL
        SELECT 'silver', ticker, silver_loaded_at FROM stored_bars
    )
)
GROUP BY ALL
"""

TICKER_HISTORY = f"""
SELECT row_number() OVER (ORDER BY ticker, timestamp) AS position, ticker, timestamp, {PRICES}
FROM stored_bars
WHERE ticker IN ('QORVUX', 'QKELEDU', 'QBOSEKA.B', 'NOSUCH')
  AND timestamp >= {NOW} - INTERVAL 90 DAYS
ORDER BY position
"""

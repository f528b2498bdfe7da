"""DuckDB reference SQL for the price queries. Assumes a UTC session time zone."""

from barwright.queries.indicators_sql import IS_LATEST

TICKER_WINDOW = "PARTITION BY ticker ORDER BY timestamp"


def _parse_number_sql(column: str) -> str:
    return rf"""
    CASE WHEN regexp_full_match(trim({column}), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
              AND isfinite(try_cast({column} AS DOUBLE)) THEN try_cast({column} AS DOUBLE) END
    """


def _price_series_sql(prices: str) -> str:
    return f"""(
    SELECT ticker, timestamp, CASE WHEN p.price > 0 THEN p.price END AS price, volume
    FROM {prices} p
    WHERE timestamp IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY ticker, timestamp
        ORDER BY fetched_at DESC NULLS LAST, p.price DESC NULLS LAST, volume DESC NULLS LAST) = 1
    )"""


def strict_mean_sql(window_size: int | str, window_spec: str = TICKER_WINDOW) -> str:
    """Build SQL for the mean of the last ``window_size`` prices, or NULL if any are missing."""
    frame = f"({window_spec} ROWS {window_size} - 1 PRECEDING)"
    return f"CASE WHEN count(price) OVER {frame} = {window_size} THEN avg(price) OVER {frame} END"


def regime(price: str, sma: str) -> str:
    """Build SQL that classifies a price as BULLISH or BEARISH relative to its SMA."""
    return f"CASE WHEN {price} > {sma} * (1 + 1e-10) THEN 'BULLISH' ELSE 'BEARISH' END"


def _regimes_sql(prices: str) -> str:
    return f"""(
    SELECT *, lag(regime, 1, '') OVER ({TICKER_WINDOW}) AS from_regime,
           lag(price) OVER ({TICKER_WINDOW}) AS last_price,
           CASE regime WHEN 'BULLISH' THEN 'BUY/HOLD' ELSE 'SELL/STAY OUT' END AS action,
           row_number() OVER ({TICKER_WINDOW}) AS place,
           count(*) OVER (PARTITION BY ticker) AS series_rows
    FROM (
        SELECT *, {regime("price", "sma_7")} AS regime
        FROM (SELECT *, {strict_mean_sql(7)} AS sma_7 FROM {_price_series_sql(prices)})
    ))"""


SERIES = _price_series_sql("daily_prices")
REGIMES = _regimes_sql("daily_prices")

PARSED_VENDOR_ROWS = rf"""(
SELECT *, {_parse_number_sql("c4_close")} AS price,
       CASE WHEN regexp_full_match(trim(timestamp), '\d{{4}}-\d\d-\d\d( \d\d:\d\d:\d\d)?')
            THEN try_cast(timestamp AS TIMESTAMPTZ) END AS parsed_day
FROM vendor_quotes
)"""

VENDOR_FILE_REPORT = f"""
SELECT file_key,
       CASE WHEN NOT starts_with(file_key, 'raw/prices/') THEN 'ignored'
            WHEN prices = 0 THEN 'no_price_column'
            WHEN bad_timestamps > 0 THEN 'bad_timestamp'
            WHEN bad_prices > 0 THEN 'bad_price' ELSE 'saved' END AS status,
       total_rows, bad_timestamps, bad_prices
FROM (
    SELECT file_key, count(*) AS total_rows, count(*) FILTER (trim(c4_close) <> '') AS prices,
           count(*) FILTER (trim(timestamp) <> '' AND parsed_day IS NULL) AS bad_timestamps,
           count(*) FILTER (trim(c4_close) <> '' AND price IS NULL) AS bad_prices
    FROM {PARSED_VENDOR_ROWS}
    GROUP BY file_key
)
"""

CLEANED_VENDOR_ROWS = f"""
SELECT replace(file_key, 'raw/', 'cleaned/') AS cleaned_key,
       split_part(split_part(file_key, '/', -1), '_', 1) AS ticker,
       parsed_day AS timestamp, price, c5_volume AS volume, c1_open, c2_high, c3_low
FROM {PARSED_VENDOR_ROWS}
WHERE file_key IN (SELECT file_key FROM ({VENDOR_FILE_REPORT}) WHERE status = 'saved')
"""

_MERGED_PRICES = rf"""(
SELECT ticker, timestamp, price, volume, fetched_at FROM daily_prices
UNION ALL
SELECT ticker, timestamp, price, volume,
       try_strptime(regexp_extract(cleaned_key, '_(\d{{8}}_\d{{6}})\.parquet$', 1),
                    '%Y%m%d_%H%M%S')::TIMESTAMPTZ
FROM ({CLEANED_VENDOR_ROWS})
)"""

REGIMES_AFTER_VENDOR_FILES = f"""
SELECT ticker, timestamp, price, sma_7, regime, action, series_rows
FROM {_regimes_sql(_MERGED_PRICES)}
QUALIFY {IS_LATEST}
"""

PRICE_FEATURES = (
    f"SELECT ticker, timestamp, price, volume, timestamp AS date, sma_7 FROM {REGIMES}"
)

STRICT_AVERAGES = (
    f"SELECT ticker, timestamp, price, {strict_mean_sql(50)} AS sma FROM {SERIES}"
)

DAILY_RETURNS = f"""
SELECT ticker, timestamp, price, price / last_price - 1 AS daily_return FROM {REGIMES}
"""

CURRENT_REGIMES = f"""
SELECT ticker, timestamp, price, sma_7, regime, action FROM {REGIMES} QUALIFY {IS_LATEST}
"""

REGIME_FLIPS = f"""
SELECT ticker, timestamp, from_regime, regime AS to_regime,
       lead(timestamp) OVER ({TICKER_WINDOW}) AS next_flip_at,
       coalesce(lead(place) OVER ({TICKER_WINDOW}), series_rows + 1) - place AS rows_held
FROM {REGIMES}
WHERE regime <> from_regime
"""

MARKET_BREADTH = f"""
SELECT timestamp, count(*) AS tickers, count(sma_7) AS rated,
       count(*) FILTER (regime = 'BULLISH') AS bullish, bullish / nullif(rated, 0) AS bullish_share,
       count(*) FILTER (price > last_price) AS advancing,
       count(*) FILTER (price < last_price) AS declining
FROM {REGIMES}
GROUP BY timestamp
"""

WATCHDOG_ALERTS = f"""
WITH observed AS (
    (SELECT 1 AS run, * FROM {REGIMES}
     WHERE timestamp < TIMESTAMPTZ '2025-03-26 00:00:00+00' QUALIFY {IS_LATEST})
    UNION ALL
    (SELECT 2, * FROM {REGIMES} QUALIFY {IS_LATEST})
)
SELECT run, ticker, timestamp, price, sma_7, remembered AS from_regime, regime AS to_regime
FROM (SELECT *, lag(regime, 1, '') OVER (PARTITION BY ticker ORDER BY run) AS remembered
      FROM observed)
WHERE remembered <> regime
"""

QUOTED_AMOUNTS = f"""(
SELECT ticker, received_at, {_parse_number_sql("text")} AS amount
FROM (SELECT *, CASE WHEN json_valid(payload) THEN payload ->> '$.data.amount' END AS text
      FROM live_quotes)
)"""

QUOTE_AVERAGES = f"""(
SELECT ticker, price, {strict_mean_sql(50)} AS sma FROM {SERIES} QUALIFY {IS_LATEST}
)"""

QUOTE_REGIMES = f"""
WITH newest AS (
    SELECT ticker, nullif(amount, 0) AS quote FROM {QUOTED_AMOUNTS}
    QUALIFY row_number() OVER (
        PARTITION BY ticker ORDER BY received_at DESC, nullif(amount, 0) DESC NULLS LAST) = 1
)
SELECT ticker, quote, coalesce(quote, price) AS live_price, sma,
       {regime("live_price", "sma")} AS regime
FROM {QUOTE_AVERAGES} LEFT JOIN newest USING (ticker)
"""

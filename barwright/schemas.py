"""Declared schemas of the tables that the jobs read and write, in column order."""

from pyspark.sql.types import (
    ArrayType,
    ByteType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
TIMESTAMP = TimestampType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
BYTE = ByteType()
AMOUNT = DecimalType(28, 8)
MONEY = DecimalType(20, 2)
MONEY_TOTAL = DecimalType(30, 2)


def build_schema(*base_schemas: StructType, **fields: DataType) -> StructType:
    """Concatenate ``base_schemas`` and append ``fields`` as nullable columns."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in fields.items()]
    )


def build_double_schema(*names: str) -> StructType:
    """Build a schema with a double column for each name."""
    return build_schema(**dict.fromkeys(names, DOUBLE))


BAR_KEY = ("ticker", "timestamp")
OHLCV = ("open", "high", "low", "close", "volume")
BAR_METRICS = ("bar_range", "mid_price", "close_pct_change")
VOTES = ("signal_golden_cross", "signal_macd", "signal_rsi", "signal_bb")

_KEY_FIELDS = build_schema(ticker=TEXT, timestamp=TIMESTAMP)
_SIGNAL_FIELDS = build_schema(**dict.fromkeys(VOTES, BYTE), signal_composite=TEXT)
_LOAD_TIME_FIELDS = build_schema(processed_at=TIMESTAMP, silver_loaded_at=TIMESTAMP)
DATE_PARTS = build_schema(year=ShortType(), month=BYTE, day=BYTE)

RAW_BARS = build_schema(
    build_schema(timestamp=TIMESTAMP),
    build_double_schema(*OHLCV),
    ticker=TEXT,
    processed_at=TEXT,
)
PLAIN_BARS = build_schema(_KEY_FIELDS, build_double_schema(*OHLCV))
STORED_BARS = build_schema(PLAIN_BARS, _LOAD_TIME_FIELDS)
SILVER_BARS = build_schema(
    _KEY_FIELDS,
    build_double_schema(*OHLCV, *BAR_METRICS),
    _LOAD_TIME_FIELDS,
    DATE_PARTS,
)
# Partial aggregates that summarize any number of bars for the VWAP calculation.
BAR_SUMS = build_schema(turnover_sum=DOUBLE, volume_sum=DOUBLE, bar_count=LONG)
GOLD_FEATURES = build_schema(
    _KEY_FIELDS,
    build_double_schema(*OHLCV),
    build_double_schema("sma_5", "sma_20", "sma_50", "ema_12", "ema_26"),
    build_double_schema("macd_line", "macd_signal", "macd_hist", "rsi_14"),
    build_double_schema(
        "bb_upper", "bb_lower", "bb_width", "bb_pct_b", "volatility_20"
    ),
    build_double_schema("vwap", "volume_avg_20", "volume_z_20"),
    _SIGNAL_FIELDS,
    build_schema(silver_loaded_at=TIMESTAMP),
    DATE_PARTS,
    gold_loaded_at=TIMESTAMP,
)
SNAPSHOT = build_schema(
    _KEY_FIELDS,
    build_double_schema("close", "rsi_14", "macd_line", "macd_signal", "bb_pct_b"),
    _SIGNAL_FIELDS,
)

VENDOR_QUOTES = build_schema(
    file_key=TEXT,
    timestamp=TEXT,
    c1_open=TEXT,
    c2_high=TEXT,
    c3_low=TEXT,
    c4_close=TEXT,
    c5_volume=TEXT,
)
CLEANED_QUOTES = build_schema(
    build_schema(cleaned_key=TEXT),
    _KEY_FIELDS,
    price=DOUBLE,
    volume=TEXT,
    c1_open=TEXT,
    c2_high=TEXT,
    c3_low=TEXT,
)
DAILY_PRICES = build_schema(
    _KEY_FIELDS, price=DOUBLE, volume=TEXT, fetched_at=TIMESTAMP
)
PRICE_FEATURES = build_schema(
    _KEY_FIELDS, price=DOUBLE, volume=TEXT, date=TIMESTAMP, sma_7=DOUBLE
)
REGIME_ALERTS = build_schema(
    _KEY_FIELDS, price=DOUBLE, sma_7=DOUBLE, from_regime=TEXT, to_regime=TEXT
)
LIVE_QUOTES = build_schema(ticker=TEXT, received_at=TIMESTAMP, payload=TEXT)
QUOTE_AVERAGES = build_schema(ticker=TEXT, sma=DOUBLE)
QUOTE_BARS = build_schema(
    _KEY_FIELDS, build_double_schema("open", "high", "low", "close"), quotes=LONG
)
LABELLED_QUOTES = build_schema(
    ticker=TEXT, received_at=TIMESTAMP, amount=DOUBLE, sma=DOUBLE, regime=TEXT
)

SIGNAL_FEED = build_schema(
    session_id=TEXT, run_at=TIMESTAMP, ticker=TEXT, close=DOUBLE, signal_composite=TEXT
)
POSITION = build_schema(ticker=TEXT, qty=AMOUNT, avg_cost=AMOUNT)
PORTFOLIOS = build_schema(
    session_id=TEXT,
    cash=AMOUNT,
    positions=ArrayType(POSITION),
    total_trades=LONG,
    created_at=TIMESTAMP,
    updated_at=TIMESTAMP,
)
TRADE_LOG = build_schema(
    trade_id=TEXT,
    session_id=TEXT,
    ticker=TEXT,
    action=TEXT,
    quantity=AMOUNT,
    price=AMOUNT,
    notional=MONEY,
    signal=TEXT,
    pnl=MONEY,
    timestamp=TIMESTAMP,
)

INGEST_LOGS = build_schema(
    event_id=LONG, timestamp=TIMESTAMP, function_name=TEXT, log_level=TEXT, message=TEXT
)
ALARMS = build_schema(
    function_name=TEXT,
    rule=TEXT,
    period_start=TIMESTAMP,
    period_end=TIMESTAMP,
    hits=LONG,
)

"""A small edge-case dataset. All of it, including the malformed strings, is synthetic test data."""

import random
from datetime import timedelta
from itertools import count

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from barwright.queries.dataset import NOW, TABLE_SCHEMAS, get_table_path
from tests.support import (
    ago,
    bar,
    make_bars,
    make_raw_bar,
    portfolio,
    make_prices,
    random_walk,
    trade,
)

SPECIAL_CHARS = 'Ä/b=%"\\ c\n😀'
MICROSECOND = timedelta(microseconds=1)


def stored_bars():
    null_volume_bars = [
        {**row, "volume": None}
        for row in make_bars("SILENT", random_walk(25, 3), ago(40))
    ]
    sparse_volume_bars = make_bars(
        "QKELEDU", random_walk(30, 4) + [50.0] * 40 + random_walk(9, 5), ago(100)
    )
    for row, volume in zip(sparse_volume_bars, [None, 0.0, -0.0, None, 5.0, None]):
        row["volume"] = volume
    microsecond_bars = [
        bar("QORVUX", ago(20) + (i + 1) * MICROSECOND, close)
        for i, close in enumerate(random_walk(30, 6))
    ]
    return [
        *make_bars("QORVUX", random_walk(150, 1), ago(162)),
        *microsecond_bars,
        bar("QORVUX", ago(90 * 24), 99.0),
        bar("QORVUX", ago(90 * 24) - MICROSECOND, 98.0),
        *make_bars("qorvux", [7.0, 8.0], ago(30)),
        *make_bars("FLAT", [1.1] * 60, ago(70)),
        *make_bars("STOPPED", random_walk(40, 2), ago(100 * 24)),
        *make_bars("FALLING", [100.0] * 25 + [80.0], ago(60)),
        *make_bars("RISING", [100.0] * 3 + [100.5, 100.6] * 11 + [130.0], ago(60)),
        *make_bars(
            "SLIDING", [100.0 - step**2 / 50 for step in range(45)] + [40.0], ago(60)
        ),
        *null_volume_bars,
        *sparse_volume_bars,
        bar("ONE", ago(48), processed_at=None),
        bar("", ago(13), 3.0, high=2.5, low=2.0),
        bar(SPECIAL_CHARS, ago(13), 0.00012345),
    ]


def bronze_bars():
    old_timestamp = ago(200)
    return [
        make_raw_bar("QORVUX", ago(30), 55.0, "2025-03-31T19:05:00Z"),
        make_raw_bar("QORVUX", ago(30), 140.0, " 2025-03-31T15:15:00.5-05:00 "),
        make_raw_bar("QORVUX", ago(30), 57.0, "2025-03-31 20:10:00"),
        make_raw_bar("QORVUX", ago(30), -1.0, "yesterday"),
        *[make_raw_bar("QORVUX", ago(2), 101.0)] * 25,
        *[
            make_raw_bar(
                "QORVUX",
                ago(3),
                100.0 + minute // 3 % 2,
                f"2025-04-01T22:{minute:02}:00Z",
            )
            for minute in range(40)
        ],
        make_raw_bar("QORVUX", ago(-2), 102.0),
        make_raw_bar("FLAT", ago(20), 1.1, volume=None),
        make_raw_bar("FLAT", ago(70), 1.1, high=1.1 * 1.001, low=1.1 * 0.999),
        make_raw_bar("TIE", ago(5), volume=None),
        make_raw_bar("TIE", ago(5), volume=0.0),
        make_raw_bar("EDGE", ago(48), processed_at="2025-04-02T00:00:00Z"),
        make_raw_bar(
            "EDGE", ago(48) - MICROSECOND, processed_at="2025-04-02T00:00:00Z"
        ),
        make_raw_bar("", ago(1)),
        make_raw_bar("007", ago(1), processed_at=None),
        make_raw_bar(" PAD ", ago(1), processed_at=""),
        make_raw_bar(SPECIAL_CHARS, ago(1), processed_at="2025-02-30T00:00:00"),
        make_raw_bar("BAD", old_timestamp, processed_at="2025-03-24T17:00:00Z"),
        make_raw_bar(
            "BAD", old_timestamp, processed_at="2025-03-24T18:00:00Z", close=None
        ),
        make_raw_bar("BAD", ago(201), high=1.0, low=2.0, open=0.0, volume=-1.0),
        make_raw_bar("BAD", ago(202), open=None, high=None, low=None),
        make_raw_bar("BAD", None),
        make_raw_bar(None, old_timestamp),
        make_raw_bar(None, None, processed_at="2024-01-01T00:00:00Z"),
        make_raw_bar("AGED", ago(91 * 24), processed_at="2025-01-02T00:00:00Z"),
        make_raw_bar("AGED", ago(91 * 24), processed_at="2025-01-01T23:59:59.999999Z"),
    ]


def vendor_quotes():
    files = {
        "raw/prices/QORVUX_20250401_220012.parquet": [
            ("2025-04-01", " 1.5e2 "),
            ("2025-04-01", " 1.5e2 "),
            (" 2025-03-31 00:00:00 ", ""),
            (None, "+.5"),
            ("2025-03-30", "-3."),
        ],
        "raw/prices/raw/new_20250401_010000.parquet": [
            (f"2025-03-{day}", str(day)) for day in range(10, 30)
        ],
        "raw/prices/QORVUX_20251399_000000.parquet": [
            ("2025-03-29", "1"),
            ("2020-01-01", "2"),
        ],
        "raw/prices/BARE": [("2025-03-29", "4")],
        "raw/prices/EMPTY_20250401_000000.parquet": [
            ("2025-03-29", None),
            ("soon", " "),
        ],
        "raw/prices/DAY_20250401_000000.parquet": [
            ("2025-02-30", "1"),
            ("2025-3-1", "n/a"),
        ],
        "raw/prices/PRICE_20250401_000000.parquet": [
            ("2025-03-01", text) for text in ("1", "NaN", "1e999", "1d", "0x10", "1,5")
        ],
        "raw/scratch/QORVUX_20250401_230000.parquet": [("2025-04-01", "9"), ("x", "y")],
    }
    return [
        {
            "file_key": key,
            "timestamp": date,
            "c4_close": close,
            "c5_volume": "n/a",
            "c1_open": "1",
        }
        for key, rows in files.items()
        for date, close in rows
    ]


def daily_prices():
    dirty_prices = random_walk(120, 8, 0.03)
    dirty_prices[30], dirty_prices[31], dirty_prices[80], dirty_prices[-1] = (
        None,
        0.0,
        -1.0,
        None,
    )
    long_history = make_prices("QORVUX", random_walk(260, 7, 0.03), -169)
    return [
        *long_history,
        *long_history[-20:],
        {**long_history[-3], "price": 500.0},
        {**long_history[-250], "price": None, "fetched_at": ago(100)},
        {**long_history[-5], "volume": "7"},
        {**long_history[-5], "volume": "10"},
        {**long_history[-1], "timestamp": ago(5)},
        *make_prices("HOLED", dirty_prices, -29),
        *make_prices(
            SPECIAL_CHARS, [price and price * 3 for price in dirty_prices], -29
        ),
        *make_prices("RECENT", dirty_prices[-45:], 46),
        *make_prices("FLAT", [1.1] * 60, 31),
        *make_prices("STEPS", [1.1] * 10 + [2.2] * 25 + [1.1] * 25, -200),
        *make_prices("SHORT", [3.0, 4.0], 89),
        *make_prices("UNPRICED", [None, 0.0], 10),
        {**long_history[0], "ticker": "UNDATED", "timestamp": None},
    ]


def live_quotes():
    def make_payload(amount):
        return f'{{"data": {{"base": "X", "amount": {amount}}}}}'

    invalid_payloads = [
        None,
        "",
        "<html>",
        make_payload(5)[:-1],
        make_payload(5) + " x",
        make_payload("null"),
        make_payload("true"),
    ]
    rows = [
        *[("QORVUX", ago(2), make_payload('"120.5"'))] * 12,
        ("QORVUX", ago(2), make_payload(119)),
        ("QORVUX", ago(1) - MICROSECOND, make_payload("1.21e2")),
        ("QORVUX", ago(1), make_payload(900)),
        ("QORVUX", ago(1), make_payload('"n/a"')),
        ("FLAT", ago(9), make_payload(2)),
        *[("FLAT", ago(3), payload) for payload in invalid_payloads],
        ("STEPS", ago(3), make_payload(0)),
        ("STEPS", ago(3), make_payload(-4)),
        ("SHORT", ago(3), make_payload('"Infinity"')),
        ("flat", ago(30), make_payload(1.1)),
    ]
    return [dict(zip(TABLE_SCHEMAS["live_quotes"].names, row)) for row in rows]


def signal_feed():
    rng = random.Random(9)
    labels = [
        "BUY",
        "BUY",
        "buy",
        "SELL",
        "SELL",
        "Sell",
        "HOLD",
        "BUY ",
        "WAIT",
        "",
        None,
    ]
    tickers = [
        "QORVUX",
        "qorvux",
        "QORVUX",
        "FALLING",
        "RISING",
        "Sliding",
        "ärger",
        "",
        None,
    ]
    closes = [None, 0.0, -2.0, 0.1 + 0.2, 1 / 3, 0.25, 0.35, 0.4, 0.275, 0.3125]
    rows = [
        (
            account,
            ago(rng.randrange(n_runs)),
            *map(rng.choice, (tickers, closes, labels)),
        )
        for account, n_runs, n_rows in [
            ("house", 30, 400),
            ("poor", 4, 60),
            ("new", 3, 30),
        ]
        for _ in range(n_rows)
    ]
    rows += [("house", ago(0), "COPY", 2.0, "BUY")] * 20
    rows += [("ruined", ago(run), "DOWN", 1000.0, "BUY") for run in range(95)]
    rows += [
        ("ruined", ago(run), "DOWN", 1.0 if run > 3 else 9e5, "SELL")
        for run in range(95)
    ]
    rows += [("idle", ago(1), None, 1.0, "BUY")]
    return [dict(zip(TABLE_SCHEMAS["signal_feed"].names, row)) for row in rows]


def portfolios():
    positions = [
        ("QORVUX", "2", "90"),
        ("RISING", "1.23456789", "100.5"),
        ("NOBARS", "3", "7"),
    ]
    return [
        portfolio("house", "99820.005", positions, trades=1, saved_at=ago(100)),
        portfolio("poor", "10.55", [("FALLING", "1", "2")], saved_at=ago(100)),
        portfolio("quiet", "100000"),
        portfolio(
            "tidy", "99980.01", [("FLAT", "10", "2")], trades=1, saved_at=ago(60)
        ),
    ]


def trade_log():
    retry_delay = timedelta(minutes=3, microseconds=7)
    return [
        trade("h1", "house", "QORVUX", "BUY", "2", "90", ago(100)),
        trade("h0", "house", "QORVUX", "BUY", "2", "90", ago(100) + retry_delay),
        trade("h2", "house", "QORVUX", "BUY", "2", "90", ago(99)),
        *[
            trade(f"r{i}", "house", "QORVUX", "SELL", "2", "1234.5", ago(19), pnl=i - 1)
            for i in range(15)
        ],
        trade("t1", "tidy", "FLAT", "BUY", "10", "2", ago(60)),
        trade(
            "y2", "young", "NOBARS", "SELL", "1200", "0.12345", ago(50), pnl="-1234.5"
        ),
        trade("y3", "young", "NOBARS", "BUY", "0.00004", "999.99995", ago(50)),
        trade("y1", "young", "STOPPED", "BUY", "2.50005", "12.5", ago(75)),
        trade("y4", "young", "ONE", "BUY", "1", "9", ago(47) - MICROSECOND),
        trade("f1", "future", "QORVUX", "BUY", "1", "1000", NOW),
    ]


def ingest_logs():
    ids = count(1)

    def make_log(minute, level="INFO", message=None, function="main"):
        timestamp = ago(10) + timedelta(minutes=minute)
        return dict(
            zip(
                TABLE_SCHEMAS["ingest_logs"].names,
                (next(ids), timestamp, function, level, message),
            )
        )

    rate_limit_message = "[RATE_LIMIT] slow down [RATE_LIMIT]"
    return [
        *[
            make_log(minute, None, rate_limit_message)
            for minute in (0, 1, 4.999, 5, 6, 7, 8, 15, 16)
        ],
        *[
            make_log(17, "error", "[rate_limit] RATE_LIMIT"),
            make_log(20, "ERROR", rate_limit_message),
        ]
        * 3,
        make_log(25, "ERROR"),
        make_log(35, "ERROR"),
        make_log(25, "ERROR", "ü\nmany lines", "other"),
    ]


ROWS = {
    builder.__name__: builder
    for builder in (
        bronze_bars,
        stored_bars,
        vendor_quotes,
        daily_prices,
        live_quotes,
        signal_feed,
        portfolios,
        trade_log,
        ingest_logs,
    )
}


def write_dataset(folder, **overrides):
    """Write every table with its rows in random order; ``overrides`` replaces rows by table name."""
    for name, schema in TABLE_SCHEMAS.items():
        rows = overrides[name] if name in overrides else ROWS[name]()
        shuffled = random.Random(0).sample(rows, len(rows))
        table = pa.Table.from_pylist(shuffled, to_arrow_schema(schema))
        pq.write_table(table, get_table_path(folder, name))
    return str(folder)

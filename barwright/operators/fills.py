"""Fill orders against a running cash balance, the only part of trading that must run sequentially.

Every buy spends a fraction of the cash left by all earlier trades, rounded to cents, so there is no
closed form. Only orders that can change the balance are processed: at most one buy and one sell per
ticker and run, each with its opening position. Spark sorts them and streams them to Python in
batches. Amounts are exchanged as decimal strings, so no precision is lost between runs.
"""

from collections.abc import Iterator
from decimal import MAX_PREC, ROUND_HALF_UP, Decimal, localcontext

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    inline,
    isnotnull,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from barwright.operators.decisions import (
    HOLDING_KEY,
    INSUFFICIENT_CASH,
    UNSTORABLE,
    DEFAULT_SIZING_POLICY,
    SizingPolicy,
)
from barwright.operators.signals import BUY, SELL
from barwright.schemas import DOUBLE, LONG, MONEY, TEXT, build_schema

_CENT, _LOT = Decimal("0.01"), Decimal("1e-8")
# Upper bound on amounts, set by the narrowest decimal column in the trade log.
_MAX_STORABLE_AMOUNT = Decimal(10) ** (MONEY.precision - MONEY.scale) - 1

_ORDER_SCHEMA = build_schema(
    session_id=TEXT, run_at=LONG, ticker=TEXT, action=TEXT, price=DOUBLE, signals=LONG
)
_RESULT_SCHEMA = build_schema(
    outcome=TEXT, seq=TEXT, quantity=TEXT, notional=TEXT, pnl=TEXT, cash_after=TEXT
)


def get_executable_orders(requests: DataFrame, one_run: bool = False) -> DataFrame:
    """Return one row for each buy or sell in ``requests`` that can execute.

    A ticker held from the start cannot be bought before its first sell, and one that is not held
    cannot be sold before its first buy. If each account has orders in only one run, set
    ``one_run`` to avoid a shuffle.
    """
    holding_window = Window.partitionBy(*HOLDING_KEY)
    run_at = col("run_at")
    is_held = isnotnull("qty")

    def get_first_request_time(count_col: str) -> Column:
        requested_at = when(col(count_col) > 0, run_at)
        return requested_at if one_run else F.min(requested_at).over(holding_window)

    sides = [
        when(
            is_executable & (col(count_col) > 0),
            struct(
                lit(action).alias("action"),
                col(price_col).alias("price"),
                col(count_col).alias("signals"),
            ),
        )
        for action, price_col, count_col, is_executable in (
            (BUY, "buy_at", "buys", ~is_held | (run_at > col("_first_sell"))),
            (SELL, "sell_at", "sells", is_held | (run_at >= col("_first_buy"))),
        )
    ]
    opening_state_cols = "exact_cash", "last_seq", col("qty").cast(TEXT), "exact_cost"
    return (
        requests.where("buys + sells > 0")
        .withColumns(
            {
                "_first_buy": get_first_request_time("buys"),
                "_first_sell": get_first_request_time("sells"),
            }
        )
        .select(*HOLDING_KEY, "run_at", *opening_state_cols, inline(array(*sides)))
        .where(col("action").isNotNull())
    )


def fill_orders(
    requests: DataFrame,
    policy: SizingPolicy = DEFAULT_SIZING_POLICY,
    one_run: bool = False,
) -> DataFrame:
    """Fill each account's orders by run and then ticker, returning a row per trade or rejection.

    ``outcome`` is the action, or the reason all ``signals`` behind the order were rejected:
    insufficient cash, or an amount too large for the trade log. A trade's ``seq`` continues from
    the account's ``last_seq``. See ``get_executable_orders`` for ``one_run``.
    """
    return (
        get_executable_orders(requests, one_run)
        .withColumn("run_at", unix_micros("run_at"))
        .repartition("session_id")
        .sortWithinPartitions("session_id", "run_at", "ticker", "action")
        .mapInArrow(
            lambda batches: _fill_order_batches(batches, policy),
            build_schema(_ORDER_SCHEMA, _RESULT_SCHEMA),
        )
        .withColumns(
            {"run_at": timestamp_micros("run_at"), "seq": col("seq").cast(LONG)}
        )
    )


def _fill_order_batches(
    batches: Iterator[pa.RecordBatch], policy: SizingPolicy
) -> Iterator[pa.RecordBatch]:
    input_cols = (
        "session_id exact_cash last_seq ticker qty exact_cost action price".split()
    )
    current_account = None
    for batch in batches:
        results = {}
        orders = zip(
            *(
                batch[name].to_numpy(zero_copy_only=False).tolist()
                for name in input_cols
            )
        )
        with localcontext(prec=MAX_PREC):
            for row_idx, order in enumerate(orders):
                (
                    account,
                    opening_cash,
                    last_seq,
                    ticker,
                    opening_qty,
                    opening_cost,
                    action,
                    close,
                ) = order
                if account != current_account:
                    current_account, cash, seq, positions = (
                        account,
                        Decimal(opening_cash),
                        last_seq,
                        {},
                    )
                position = positions.get(
                    ticker,
                    opening_qty and (Decimal(opening_qty), Decimal(opening_cost)),
                )
                price, spend = Decimal(repr(close)), cash * policy.stake
                if action == BUY and not position:
                    # Round half up to whole lots; unlike true division, integer division is exact.
                    quantity, entry_price = (2 * spend + price * _LOT) // (
                        2 * price * _LOT
                    ) * _LOT, price
                    cash_after = (cash - spend).quantize(_CENT, ROUND_HALF_UP)
                elif action == SELL and position:
                    (quantity, entry_price), cash_after = (
                        position,
                        cash + position[0] * price,
                    )
                else:
                    continue
                amounts = (
                    quantity,
                    quantity * price,
                    quantity * (price - entry_price),
                    cash_after,
                )
                if action == BUY and spend < policy.min_spend:
                    results[row_idx] = INSUFFICIENT_CASH, *[None] * 5
                elif max(price, *map(abs, amounts)) > _MAX_STORABLE_AMOUNT:
                    results[row_idx] = UNSTORABLE, *[None] * 5
                else:
                    cash, seq, positions[ticker] = (
                        cash_after,
                        seq + 1,
                        action == BUY and (quantity, entry_price),
                    )
                    results[row_idx] = action, *map(str, (seq, *amounts))
        if results:
            result_cols = [
                pa.array(column, batch["ticker"].type)
                for column in zip(*results.values())
            ]
            processed_orders = batch.select(_ORDER_SCHEMA.names).take(list(results))
            yield pa.record_batch(
                processed_orders.columns + result_cols,
                _ORDER_SCHEMA.names + _RESULT_SCHEMA.names,
            )

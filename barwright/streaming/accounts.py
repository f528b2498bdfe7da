"""Execute trades from streaming signals, and update account totals from streaming trades."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from barwright.functions.times import utc_date
from barwright.operators.decisions import DEFAULT_SIZING_POLICY, SizingPolicy
from barwright.operators.ledger import compute_updated_totals
from barwright.plans.trader import TradingBook
from barwright.schemas import DATE, LONG, MONEY_TOTAL, TEXT, TRADE_LOG, build_schema
from barwright.sources.staging import RUN_STAGING_DIR, Staging
from barwright.sources.tables import Table, bucketed_table

_TOTALS_SCHEMA = build_schema(
    session_id=TEXT, cash=MONEY_TOTAL, total_trades=LONG, realized_pnl=MONEY_TOTAL
)
_SEEN_TRADES_SCHEMA = build_schema(TRADE_LOG, date=DATE)


def trader_stream(
    feed: DataFrame, book_path: str, policy: SizingPolicy = DEFAULT_SIZING_POLICY
) -> DataStreamWriter:
    """Execute incoming trading runs. Runs must arrive in order and must not span batches."""

    def process_batch(batch: DataFrame, _: int) -> None:
        TradingBook(batch.sparkSession, book_path, policy).execute(batch)

    return feed.writeStream.foreachBatch(process_batch)


def totals_table(spark: SparkSession, path: str) -> Table:
    """Return the table of each account's current cash, trade count and realized P&L."""
    return bucketed_table(spark, path, _TOTALS_SCHEMA, ("session_id",))


def account_totals_stream(
    trades: DataFrame,
    totals_path: str,
    state_path: str,
    policy: SizingPolicy = DEFAULT_SIZING_POLICY,
) -> DataStreamWriter:
    """Maintain one row of totals per account, however late a trade or its retry arrives.

    A batch reads only the date partitions of its trades, and rewrites only its accounts' buckets.
    Its trades and totals are committed together. Replaying a batch is idempotent because its
    trades are deduplicated like any other retry.
    """

    def process_batch(batch: DataFrame, _: int) -> None:
        spark = batch.sparkSession
        seen = Table(
            spark, f"{state_path}/seen", _SEEN_TRADES_SCHEMA, ("trade_id",), ("date",)
        )
        table = totals_table(spark, totals_path)

        def publish(trades: DataFrame, totals: DataFrame) -> None:
            seen.insert_missing(trades)
            table.upsert(totals)

        staging = Staging(spark, f"{state_path}/{RUN_STAGING_DIR}", publish)
        staging.resume()
        batch = batch.withColumn("date", utc_date("timestamp"))
        old_totals = table.read_alongside(batch)
        seen_trades = seen.read_alongside(batch)
        staging.commit(
            trades=batch,
            totals=compute_updated_totals(old_totals, seen_trades, batch, policy),
        )

    return trades.writeStream.foreachBatch(process_batch)

"""Build bars from live quotes, and label each quote against its ticker's average."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from barwright.functions.times import utc_date
from barwright.operators.quotes import (
    QUOTE_KEY,
    label_quotes,
    parse_valid_quotes,
    aggregate_quote_bars,
)
from barwright.schemas import (
    BAR_KEY,
    DATE,
    LABELLED_QUOTES,
    QUOTE_AVERAGES,
    QUOTE_BARS,
    build_schema,
)
from barwright.sources.frames import read_input
from barwright.sources.tables import Table
from barwright.streaming.seen import upsert_and_read_periods
from barwright.workspace import materialize


def quote_bar_table(spark: SparkSession, path: str) -> Table:
    """Return the table of hourly bars aggregated from quotes."""
    return Table(spark, path, build_schema(QUOTE_BARS, date=DATE), BAR_KEY, ("date",))


def labelled_quote_table(spark: SparkSession, path: str) -> Table:
    """Return the table of quotes labelled with their regime."""
    return Table(
        spark, path, build_schema(LABELLED_QUOTES, date=DATE), QUOTE_KEY, ("date",)
    )


def quote_bar_stream(answers: DataFrame, bars_path: str) -> DataStreamWriter:
    """Maintain a table of hourly bars. Late quotes update their bar and duplicates are ignored.

    Processed quotes are stored in ``<bars_path>.seen``, so the query is stateless.
    """

    def process_batch(batch: DataFrame, _: int) -> None:
        seen_path = f"{bars_path.rstrip('/')}.seen"
        quotes = upsert_and_read_periods(
            batch, "received_at", timedelta(hours=1), seen_path
        )
        bars = materialize(
            aggregate_quote_bars(quotes).withColumn("date", utc_date("timestamp"))
        )
        quote_bar_table(batch.sparkSession, bars_path).upsert(bars)

    return parse_valid_quotes(answers).writeStream.foreachBatch(process_batch)


def quote_regime_stream(
    answers: DataFrame, averages_path: str, labelled_path: str
) -> DataStreamWriter:
    """Append each quote once, labelled against its ticker's stored average.

    Each batch is deduplicated against the date partitions it affects, so the query is stateless.
    """

    def process_batch(batch: DataFrame, _: int) -> None:
        averages = read_input(
            batch.sparkSession, averages_path, QUOTE_AVERAGES, "quote averages"
        )
        labelled = label_quotes(parse_valid_quotes(batch).distinct(), averages)
        quotes_with_date = materialize(
            labelled.withColumn("date", utc_date("received_at"))
        )
        labelled_quote_table(batch.sparkSession, labelled_path).insert_missing(
            quotes_with_date
        )

    return answers.writeStream.foreachBatch(process_batch)

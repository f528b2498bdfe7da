"""Raise alarms from the stream of ingestion log lines."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from barwright.functions.times import utc_date
from barwright.operators.alarms import (
    INGESTION_RULES,
    PERIOD,
    AlarmRule,
    find_alarm_periods,
    match_alarm_rules,
)
from barwright.schemas import ALARMS, DATE, build_schema
from barwright.sources.tables import Table
from barwright.streaming.seen import upsert_and_read_periods
from barwright.workspace import materialize


def alarm_table(spark: SparkSession, path: str) -> Table:
    """Return the table of periods in which a function's alarm was active."""
    keys = ("function_name", "rule", "period_start")
    return Table(spark, path, build_schema(ALARMS, date=DATE), keys, ("date",))


def alarm_stream(
    lines: DataFrame, alarms_path: str, rules: Sequence[AlarmRule] = INGESTION_RULES
) -> DataStreamWriter:
    """Upsert an alarm as soon as its period reaches the threshold, and keep its count updated.

    The ids of matching lines are stored in ``<alarms_path>.seen``, so the query is stateless.
    """

    def process_batch(batch: DataFrame, _: int) -> None:
        matches = upsert_and_read_periods(
            batch, "timestamp", PERIOD, f"{alarms_path.rstrip('/')}.seen"
        )
        alarms = materialize(
            find_alarm_periods(matches).withColumn("date", utc_date("period_start"))
        )
        alarm_table(batch.sparkSession, alarms_path).upsert(alarms)

    return match_alarm_rules(lines, rules).writeStream.foreachBatch(process_batch)

"""Alarms on ingestion logs: count rule matches per period and merge periods into incidents."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    inline,
    lag,
    lit,
    struct,
    when,
    window,
)


@dataclass(frozen=True)
class AlarmRule:
    """Triggers when at least ``threshold`` log lines in a period match the SQL ``condition``."""

    name: str
    condition: str
    threshold: int


INGESTION_RULES = (
    AlarmRule("rate_limit", "contains(message, '[RATE_LIMIT]')", 3),
    AlarmRule("errors", "log_level = 'ERROR'", 1),
)
PERIOD = timedelta(minutes=5)


def match_alarm_rules(
    logs: DataFrame, rules: Sequence[AlarmRule] = INGESTION_RULES
) -> DataFrame:
    """Return one row per log line and matching rule, dropping the message before any shuffle."""
    matches = [
        when(
            expr(rule.condition),
            struct(
                lit(rule.name).alias("rule"), lit(rule.threshold).alias("threshold")
            ),
        )
        for rule in rules
    ]
    hits = logs.select(
        "event_id", "timestamp", "function_name", inline(array(*matches))
    )
    return hits.where(col("rule").isNotNull())


def find_alarm_periods(hits: DataFrame, period: timedelta = PERIOD) -> DataFrame:
    """Return the periods in which a function reached a rule's threshold. Supports streaming input.

    Redelivered log lines are deduplicated before counting.
    """
    window_duration = f"{period.total_seconds():.0f} seconds"
    return (
        hits.distinct()
        .groupBy(
            "function_name", "rule", "threshold", window("timestamp", window_duration)
        )
        .agg(count("*").alias("hits"))
        .where(col("hits") >= col("threshold"))
        .selectExpr(
            "function_name",
            "rule",
            "window.start AS period_start",
            "window.end AS period_end",
            "hits",
        )
    )


def merge_alarm_periods(periods: DataFrame) -> DataFrame:
    """Merge adjacent alarm periods into incidents.

    Each window partition has at most one row per period, regardless of log volume.
    """
    window_spec = Window.partitionBy("function_name", "rule").orderBy("period_start")
    is_contiguous = col("period_start").eqNullSafe(lag("period_end").over(window_spec))
    return (
        periods.withColumn("_opening", when(~is_contiguous, col("period_start")))
        .withColumn("started_at", F.max("_opening").over(window_spec))
        .groupBy("function_name", "rule", "started_at")
        .agg(
            F.max("period_end").alias("ended_at"),
            count("*").alias("periods"),
            F.sum("hits").alias("hits"),
            F.max("hits").alias("peak_hits"),
        )
    )

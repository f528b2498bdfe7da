"""Deduplication for streams that must count arbitrarily late rows, and so cannot expire state."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, timestamp_seconds, unix_seconds

from barwright.functions.times import period_start, utc_date
from barwright.schemas import DATE, build_schema
from barwright.sources.tables import Table
from barwright.workspace import materialize_with_metrics


def upsert_and_read_periods(
    batch: DataFrame, time_col: str, period: timedelta, seen_path: str
) -> DataFrame:
    """Store a batch, and return all distinct rows seen so far in the periods that it spans.

    Rows are stored in a date-partitioned table instead of the state store. A batch reads only its
    own partitions and skips files outside its time range, so its cost does not grow with history.
    Replaying a batch appends its rows again, but they are deduplicated on read.
    """
    seen = Table(
        batch.sparkSession,
        seen_path,
        build_schema(batch.schema, date=DATE),
        (time_col,),
        ("date",),
    )
    period_start_seconds = unix_seconds(period_start(time_col, period))
    rows, metrics = materialize_with_metrics(
        batch.dropna(subset=time_col).distinct().withColumn("date", utc_date(time_col)),
        days=collect_set(seen.folder_name()),
        first=F.min(period_start_seconds),
        last=F.max(period_start_seconds),
    )
    if not metrics["days"]:
        return rows.drop("date")
    seen.append(rows)
    start = metrics["first"]
    end = metrics["last"] + int(period.total_seconds())
    in_range = (col(time_col) >= timestamp_seconds(lit(start))) & (
        col(time_col) < timestamp_seconds(lit(end))
    )
    return seen.read_folders(metrics["days"]).where(in_range).drop("date").distinct()

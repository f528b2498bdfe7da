"""As-of joins: look up the last known value of a time series at a given time."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct, unix_micros

from barwright.operators.keyed import skew_aware_join
from barwright.operators.timeline import Timeline, latest


def as_of_join(
    df: DataFrame,
    series: DataFrame,
    as_of_time: Column,
    values: dict[str, Column],
    keys: Sequence[str] = ("ticker",),
) -> DataFrame:
    """Add ``values`` from the latest series row whose ``timestamp`` is at or before ``as_of_time``.

    Distinct lookups are unioned with the series in time order and forward-filled from the
    preceding observation, which avoids a range join.
    """
    left_df = df.withColumn("_at", as_of_time)
    # Observations get even sort keys and lookups odd ones, so equal timestamps also match.
    observations = series.select(
        *keys,
        (unix_micros("timestamp") * 2).alias("_place"),
        struct(*(value.alias(name) for name, value in values.items())).alias("_fact"),
    )
    lookups = (
        left_df.select(*keys, "_at")
        .dropna()
        .distinct()
        .withColumn("_place", unix_micros("_at") * 2 + 1)
    )
    timeline = Timeline.of(
        observations.unionByName(lookups, allowMissingColumns=True), keys, "_place"
    )
    lookup_results = (
        timeline.carry(_answer=latest(col("_fact")))
        .to_frame()
        .where(col("_at").isNotNull())
        .select(*keys, "_at", "_answer.*")
    )
    return skew_aware_join(left_df, lookup_results, [*keys, "_at"]).select(
        *df.columns, *values
    )

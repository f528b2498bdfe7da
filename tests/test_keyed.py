"""Tests that skew-aware operators return the same results as their standard equivalents."""

import random

import pytest
from pyspark.sql.functions import col, expr, greatest, lit, spark_partition_id, xxhash64

from barwright.operators import keyed
from barwright.operators.asof import as_of_join
from barwright.session import BROADCAST_BYTES_KEY, BROADCAST_ROWS_KEY, GROUP_ROWS_KEY
from tests.support import (
    assert_same_rows,
    frame,
    hour,
    get_physical_plan,
    collect_records,
    settings,
    values,
)

NO_BROADCAST_OR_COALESCE = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
}


def max_partition_rows(df):
    return max(
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_skew_aware_join_matches_standard_join(spark, any_session, how):
    keys = ["hot"] * 60 + ["absent"] * 20 + ["cold", None]
    df = frame(
        spark, "key string, number int", [(key, n) for n, key in enumerate(keys)]
    )
    lookup_df = frame(
        spark, "key string, value int", [("hot", 1), ("cold", 2), ("unused", 3)]
    )
    assert_same_rows(
        keyed.skew_aware_join(df, lookup_df, ["key"], how),
        df.join(lookup_df, "key", how),
    )


def test_skew_aware_join_broadcasts_small_table_and_otherwise_salts_hot_key(spark):
    skewed_key = greatest(col("id") - 6000, lit(0))
    df = spark.range(9000, numPartitions=90).select(skewed_key.alias("key"))
    lookup_df = spark.range(3000).toDF("key").withColumn("value", col("key") + 1)
    with settings(spark, NO_BROADCAST_OR_COALESCE):
        assert "SortMergeJoin" not in get_physical_plan(
            keyed.skew_aware_join(df, lookup_df, ["key"])
        )
    with settings(
        spark,
        {**NO_BROADCAST_OR_COALESCE, BROADCAST_ROWS_KEY: 2999, GROUP_ROWS_KEY: 100},
    ):
        joined_df = keyed.skew_aware_join(df, lookup_df, ["key"], "inner")
        assert "SortMergeJoin" in get_physical_plan(joined_df)
        assert max_partition_rows(joined_df) < 2500


@pytest.mark.parametrize(
    "wide", ["repeat('x', 3000)", "array_repeat(struct(key, 'x'), 200)"]
)
def test_wide_rows_exceeding_byte_limit_are_not_broadcast(spark, wide):
    df = spark.range(10).toDF("key")
    with settings(spark, {BROADCAST_BYTES_KEY: 20_000}):
        assert keyed.pin_and_check_broadcastable(df)[1]
        assert not keyed.pin_and_check_broadcastable(
            df.withColumn("value", expr(wide))
        )[1]


def test_upsert_replaces_whole_rows_and_is_idempotent(spark):
    target_df = frame(spark, "key string, value int", [("k1", 1), ("k2", 2)])
    source_df = frame(spark, "key string, value int", [("k2", None), ("k3", 3)])
    upserted_df = keyed.upsert(target_df, source_df, ["key"])
    assert values(upserted_df, "key", "value") == [("k1", 1), ("k2", None), ("k3", 3)]
    assert_same_rows(keyed.upsert(upserted_df, source_df, ["key"]), upserted_df)


def test_duplicates_are_numbered_and_distributed_across_partitions(spark):
    df = frame(spark, "name string", [("a",)] * 1000 + [(None,)] * 2 + [("b",)])
    with settings(spark, {**NO_BROADCAST_OR_COALESCE, GROUP_ROWS_KEY: 30}):
        numbered_df = keyed.number_duplicates(df, "copy")
        assert max_partition_rows(numbered_df) < 400
    expected = [(None, 1), (None, 2), *(("a", n) for n in range(1, 1001)), ("b", 1)]
    assert values(numbered_df, "name", "copy") == expected


def test_rows_are_numbered_and_returned_in_order_across_partitions(spark):
    df = spark.range(500).select(xxhash64("id").alias("key"))
    with settings(spark, NO_BROADCAST_OR_COALESCE):
        numbered_rows = collect_records(
            keyed.add_global_row_number(df, ["key"], "place")
        )
    assert [row["place"] for row in numbered_rows] == list(range(1, 501))
    assert [(row["key"],) for row in numbered_rows] == values(df, "key")


def test_as_of_join_returns_latest_value_at_or_before_lookup_time(spark, any_session):
    rng = random.Random(2)
    history = [
        (ticker, hour(n), n) for ticker in "AB" for n in rng.sample(range(5, 90), 20)
    ]
    lookups = [(n, rng.choice("AAABC"), hour(rng.randrange(100))) for n in range(150)]
    history_df = frame(spark, "ticker string, timestamp timestamp, value int", history)
    lookups_df = frame(
        spark, "id int, ticker string, at timestamp", [*lookups, (150, "A", None)]
    )
    joined_df = as_of_join(lookups_df, history_df, col("at"), {"found": col("value")})
    expected = [
        (
            row_id,
            max(
                (v for t, ts, v in history if t == ticker and ts <= as_of), default=None
            ),
        )
        for row_id, ticker, as_of in lookups
    ]
    assert values(joined_df, "id", "found") == [*expected, (150, None)]

"""Historical value at risk (VaR): the loss on current positions under each past day's returns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    desc_nulls_last,
    expr,
    get,
    isnull,
    lit,
    posexplode,
    product,
    row_number,
    size,
    struct,
    when,
)

from barwright.functions.times import utc_date
from barwright.operators.decisions import HOLDING_KEY
from barwright.operators.keyed import skew_aware_join
from barwright.session import estimate_task_count
from barwright.workspace import materialize_with_metrics

# The tail is the worst 1/20 of scenarios, which gives a 95% confidence level.
VAR_TAIL_DENOMINATOR = 20
# Accounts with more positions than this are split across partitions to limit skew.
LARGE_ACCOUNT_THRESHOLD = 200


def compute_value_at_risk(
    accounts: DataFrame, positions: DataFrame, returns: DataFrame
) -> DataFrame:
    """Compute each account's exposure and one-day 95% historical VaR.

    ``positions`` must have ``market_value`` and ``returns`` must have ``daily_return``. An account's
    scenarios are the dates on which any of its tickers has a return. Returns are joined to positions
    as arrays and exploded only after repartitioning by account, with the partition count sized for
    the exploded rows. Large accounts are partially aggregated across several partitions. The number
    of calendar days bounds the size of each array and each account's window.
    """
    return_histories, history_metrics = materialize_with_metrics(
        returns.dropna(subset="daily_return")
        .groupBy("ticker", utc_date("timestamp").alias("date"))
        .agg((product(1 + col("daily_return")) - 1).alias("change"))
        .groupBy("ticker")
        .agg(collect_list(struct("date", "change")).alias("days"))
        .select("ticker", "days.date", "days.change"),
        days=coalesce(F.max(size("date")), lit(0)),
    )
    positions, position_metrics = materialize_with_metrics(
        positions.select(*HOLDING_KEY, "market_value"), count=count("*")
    )
    large_accounts, large_account_metrics = materialize_with_metrics(
        positions.groupBy("session_id")
        .count()
        .where(col("count") > LARGE_ACCOUNT_THRESHOLD),
        count=coalesce(F.sum("count"), lit(0)),
    )

    def compute_subset_risks(
        join_type: str, num_positions: int, keys: Sequence[str]
    ) -> DataFrame:
        num_tasks = estimate_task_count(
            positions.sparkSession, num_positions * (history_metrics["days"] + 1)
        )
        subset = skew_aware_join(
            positions, large_accounts, ["session_id"], join_type
        ).repartition(num_tasks, *keys)
        # Spark eliminates the second shuffle when the return histories are broadcast.
        return _compute_risk_metrics(
            skew_aware_join(subset, return_histories, ["ticker"]).repartition(
                num_tasks, *keys
            )
        )

    risks = compute_subset_risks(
        "left_anti",
        position_metrics["count"] - large_account_metrics["count"],
        ["session_id"],
    )
    if large_account_metrics["count"]:
        risks = risks.union(
            compute_subset_risks(
                "left_semi", large_account_metrics["count"], HOLDING_KEY
            )
        )
    account_risks = accounts.select("session_id").join(risks, "session_id", "left")
    return account_risks.fillna(0, ["exposure", "uncovered_positions", "scenarios"])


def _compute_risk_metrics(positions: DataFrame) -> DataFrame:
    """Compute per-account risk metrics from positions with ``date`` and ``change`` array columns."""
    # Append a null-date sentinel to each position to carry its market value and coverage flag.
    sentinel_array = expr("array(CAST(NULL AS date))")
    dates = posexplode(coalesce(concat("date", sentinel_array), sentinel_array)).alias(
        "place", "date"
    )
    is_uncovered = isnull("change").alias("uncovered")
    losses = (
        positions.select("session_id", "market_value", "change", is_uncovered, dates)
        .withColumn("change", get("change", "place"))
        .groupBy("session_id", "date")
        .agg(
            (0.0 - F.sum(col("market_value") * col("change"))).alias("loss"),
            F.sum("market_value").alias("value"),
            count_if("uncovered").alias("uncovered"),
        )
    )
    account_window = Window.partitionBy("session_id")
    is_sentinel = isnull("date")
    loss_rank = row_number().over(account_window.orderBy(desc_nulls_last("loss")))
    in_tail = loss_rank <= ceil(
        count("date").over(account_window) / VAR_TAIL_DENOMINATOR
    )
    return (
        losses.withColumn("tail", when(in_tail, col("loss")))
        .groupBy("session_id")
        .agg(
            F.sum(when(is_sentinel, col("value"))).alias("exposure"),
            F.sum(when(is_sentinel, col("uncovered"))).alias("uncovered_positions"),
            count("date").alias("scenarios"),
            F.min("tail").alias("var_95"),
            avg("tail").alias("expected_shortfall"),
            F.max("tail").alias("worst_loss"),
        )
    )

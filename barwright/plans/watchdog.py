"""Scheduled job that alerts when a ticker's trend regime has changed since the previous run."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from barwright.functions.times import timestamp_literal
from barwright.operators import prices
from barwright.schemas import INT, REGIME_ALERTS, TEXT, build_schema
from barwright.sources.prices import read_prices
from barwright.sources.staging import Staging
from barwright.sources.tables import Table
from barwright.workspace import materialize

log = logging.getLogger(__name__)

_ALERTS_SCHEMA = build_schema(build_schema(run=INT), REGIME_ALERTS)
_REGIMES_SCHEMA = build_schema(ticker=TEXT, regime=TEXT)


def alert_log(spark: SparkSession, watchdog_path: str) -> Table:
    """Return the table of alerts from all runs."""
    return Table(
        spark, f"{watchdog_path}/alerts", _ALERTS_SCHEMA, ("run", "ticker"), ("run",)
    )


def watch_regimes(
    spark: SparkSession,
    prices_path: str,
    watchdog_path: str,
    *,
    run: int,
    visible_before: datetime | None = None,
) -> int:
    """Log an alert for each ticker whose regime changed since the last run; return the count.

    ``run`` must be unique per run. ``visible_before`` is an exclusive cutoff on price timestamps,
    for reproducing a past run.
    """
    regime_table = Table(
        spark, f"{watchdog_path}/regimes", _REGIMES_SCHEMA, ("ticker",)
    )

    def write_alerts_and_regimes(alerts: DataFrame) -> None:
        alert_log(spark, watchdog_path).insert_missing(alerts)
        regime_table.upsert(alerts.withColumnRenamed("to_regime", "regime"))

    staging = Staging(spark, f"{watchdog_path}/run.staged", write_alerts_and_regimes)
    staging.resume()
    fetched_prices = read_prices(spark, prices_path)
    if visible_before is not None:
        fetched_prices = fetched_prices.where(
            col("timestamp") < timestamp_literal(visible_before)
        )
    current_regimes = prices.compute_current_regimes(
        prices.build_price_series(fetched_prices)
    )
    alerts = materialize(
        prices.detect_regime_changes(current_regimes, regime_table.read()).withColumn(
            "run", lit(run)
        )
    )
    if alert_count := alerts.count():
        staging.commit(alerts=alerts)
    log.info("watchdog run %d raised %d alerts", run, alert_count)
    return alert_count

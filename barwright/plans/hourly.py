"""The whole hourly chain: raw deliveries, clean table, feature table, signal snapshot."""

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import SparkSession

from barwright.errors import QualityGateError
from barwright.functions.tickers import Tickers, normalize_tickers
from barwright.plans.gold import GoldLoadResult, refresh_gold
from barwright.plans.silver import SilverLoad, refresh_silver
from barwright.sources.bars import silver_table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class HourlyRunResult:
    """Results of both stages; ``silver`` is None if the quality gate reported ``problems``."""

    silver: SilverLoad | None
    problems: list[str]
    gold: GoldLoadResult


def run_hourly(
    spark: SparkSession,
    raw_path: str,
    silver_path: str,
    gold_path: str,
    snapshot_path: str,
    *,
    run_time: datetime,
    tickers: Tickers = None,
) -> HourlyRunResult:
    """Refresh the silver table, then the gold table and the snapshot, using the same run time.

    A batch that fails the quality gate is skipped, and signals are published from the existing
    bars. Every stage is idempotent, so an interrupted pipeline can be rerun.
    """
    common_kwargs = {"run_time": run_time, "tickers": normalize_tickers(tickers)}
    silver_table(spark, silver_path).resume()
    silver_result, problems = None, []
    try:
        silver_result = refresh_silver(spark, raw_path, silver_path, **common_kwargs)
    except QualityGateError as error:
        log.error("no new bars were loaded: %s", error)
        problems = error.problems
    gold_result = refresh_gold(
        spark, silver_path, gold_path, snapshot_path, **common_kwargs
    )
    return HourlyRunResult(silver_result, problems, gold_result)

"""Forecast a ticker's volatility over its next 20 bars.

Volatility clusters and reverts to a ticker's long-run mean. The model therefore regresses the
future change on the differences between current volatility and that of shorter and longer horizons,
pooled over tickers. It follows the heterogeneous autoregressive (HAR) model of Corsi (2009).
"""

import logging
from datetime import datetime

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, coalesce, col, count, greatest, lit, sqrt

from barwright.models.holdout import HoldoutResult, split_at_cutoff
from barwright.operators import indicators
from barwright.operators.timeline import Timeline, total
from barwright.schemas import BAR_KEY

log = logging.getLogger(__name__)

HORIZON = 20
FEATURES = ("recent_gap", "earlier_gap", "usual_gap", "range_20", "volatility_20")

_RECENT_BARS = 5


def build_volatility_examples(bars: DataFrame) -> DataFrame:
    """Build features and the ``actual`` target for bars with full trailing and forward windows."""
    timeline = indicators.volatility(
        Timeline.of(bars, lookback=2 * HORIZON, lookahead=HORIZON)
    )
    current_vol = col("volatility_20")
    change = col("close_pct_change")
    bar_range = (col("high") - col("low")) / col("open") * 100
    return (
        timeline.add(
            actual=timeline.lead(current_vol, HORIZON),
            known_at=timeline.lead("timestamp", HORIZON),
            recent_gap=sqrt(
                indicators.rolling_mean(timeline, change * change, _RECENT_BARS)
            )
            - current_vol,
            earlier_gap=coalesce(timeline.lag(current_vol, HORIZON), current_vol)
            - current_vol,
            range_20=indicators.rolling_mean(timeline, bar_range, HORIZON),
        )
        .carry(_bars=total(lit(1)), _squares=total(change * change))
        .add(usual_gap=sqrt(col("_squares") / col("_bars")) - current_vol)
        .where((col("_bars") >= HORIZON) & col("known_at").isNotNull())
        .to_frame()
        .select(*BAR_KEY, *FEATURES, "actual", "known_at")
    )


def forecast_volatility(bars: DataFrame, cutoff: datetime) -> HoldoutResult:
    """Train on data before ``cutoff`` and evaluate from it onward against a no-change baseline."""
    train_df, test_df = split_at_cutoff(build_volatility_examples(bars), cutoff)
    current_vol = col("volatility_20")
    actual = col("actual")
    if train_df.isEmpty():
        predictions = test_df.withColumn("prediction", lit(0.0))
    else:
        assemble = VectorAssembler(
            inputCols=list(FEATURES), outputCol="features"
        ).transform
        # The normal equation solver needs only one pass over the training data.
        regression = LinearRegression(solver="normal", regParam=1e-4)
        model = regression.fit(
            assemble(train_df).withColumn("label", actual - current_vol)
        )
        predictions = model.transform(assemble(test_df))
    forecast = greatest(current_vol + col("prediction"), lit(0.0))
    scored = predictions.select(
        *BAR_KEY, current_vol, actual, forecast.alias("forecast")
    )
    mse_exprs = [
        avg((estimate - actual) ** 2) for estimate in (col("forecast"), current_vol)
    ]
    result = HoldoutResult(scored, *scored.agg(count("*"), *mse_exprs).first())
    log.info("mean squared error of the volatility forecast: %s", result)
    return result

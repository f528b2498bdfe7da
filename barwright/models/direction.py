"""Predict the probability of a higher next close with logistic regression pooled over tickers.

Features are independent of the price scale and quantized to a coarse grid. A single pass aggregates
any number of bars into a bounded table of weighted grid points, which is all the solver reads.
"""

import logging
from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    expr,
    greatest,
    least,
    lit,
    rint,
    sqrt,
    try_divide,
    when,
)

from barwright.models.holdout import HoldoutResult, split_at_cutoff
from barwright.operators.indicators import rolling_mean
from barwright.operators.timeline import Timeline
from barwright.schemas import BAR_KEY
from barwright.workspace import materialize

log = logging.getLogger(__name__)

FEATURES = (
    "last_move",
    "move_before",
    "drift",
    "place_in_range",
    "is_stalled",
    "was_stalled",
)

_LOOKBACK_BARS = 20
_MIN_PROBABILITY = 1e-6


def _clip_and_quantize(value: Column, limit: float, step: float) -> Column:
    clipped = greatest(least(coalesce(value, lit(0.0)), lit(limit)), lit(-limit))
    return rint(clipped / step) * step


def build_direction_examples(bars: DataFrame) -> DataFrame:
    """Build backward-looking features and the ``went_up`` label for each bar with a successor."""
    timeline = Timeline.of(bars, lookback=_LOOKBACK_BARS, lookahead=1)
    close = col("close")
    log_return = col("_move")
    rms_return = col("_typical")
    range_pos = try_divide(
        2 * close - col("high") - col("low"), col("high") - col("low")
    )
    return (
        timeline.add(
            _move=F.log(close / timeline.lag(close)),
            went_up=timeline.lead(close) > close,
            known_at=timeline.lead("timestamp"),
        )
        .add(
            _before=timeline.lag(log_return),
            _typical=sqrt(
                rolling_mean(timeline, log_return * log_return, _LOOKBACK_BARS)
            ),
            _drift=rolling_mean(timeline, log_return, _LOOKBACK_BARS),
        )
        .add(
            last_move=_clip_and_quantize(try_divide(log_return, rms_return), 3, 0.25),
            move_before=_clip_and_quantize(try_divide("_before", rms_return), 2, 1),
            drift=_clip_and_quantize(try_divide("_drift", rms_return), 0.6, 0.2),
            place_in_range=_clip_and_quantize(range_pos, 1, 0.5),
            is_stalled=log_return.eqNullSafe(0).cast("double"),
            was_stalled=(log_return.eqNullSafe(0) & col("_before").eqNullSafe(0)).cast(
                "double"
            ),
        )
        .where(col("known_at").isNotNull())
        .to_frame()
        .select(*BAR_KEY, *FEATURES, "went_up", "known_at")
    )


def train_direction(examples: DataFrame, model_path: str) -> float:
    """Fit and save the model, and return the base rate of positive (``went_up``) examples."""
    grid = examples.groupBy(
        *FEATURES, col("went_up").cast("double").alias("label")
    ).count()
    # Add one neutral example per class so the fit is defined on empty or single-class data.
    prior = examples.sparkSession.range(2).selectExpr(
        "double(id) AS label", "1L AS count"
    )
    points = grid.unionByName(prior, allowMissingColumns=True).fillna(0.0)
    # The grid has under 30,000 points. Sort them in one partition to make the fit deterministic.
    points = materialize(points.repartition(1).sortWithinPartitions(points.columns))
    stages = [
        VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
        LogisticRegression(weightCol="count", regParam=1e-3, maxIter=50),
    ]
    Pipeline(stages=stages).fit(points).write().overwrite().save(model_path)
    return points.agg(expr("sum(label * count) / sum(count)")).first()[0]


def score_direction(examples: DataFrame, model_path: str) -> DataFrame:
    """Predict ``p_up`` with the saved model, clipped to exclude 0 and 1."""
    p_up = vector_to_array(col("probability"))[1]
    clipped = greatest(least(p_up, lit(1 - _MIN_PROBABILITY)), lit(_MIN_PROBABILITY))
    scored = PipelineModel.load(model_path).transform(examples)
    return scored.select(*BAR_KEY, "went_up", clipped.alias("p_up"))


def _log_loss(p_up: Column) -> Column:
    return avg(-F.log(when(col("went_up"), p_up).otherwise(1 - p_up)))


def predict_direction(
    bars: DataFrame, cutoff: datetime, model_path: str
) -> HoldoutResult:
    """Train on data before ``cutoff`` and evaluate from it onward against a base-rate baseline."""
    train_df, test_df = split_at_cutoff(build_direction_examples(bars), cutoff)
    base_rate = train_direction(train_df, model_path)
    scored = score_direction(test_df, model_path)
    losses = scored.agg(count("*"), _log_loss(col("p_up")), _log_loss(lit(base_rate)))
    result = HoldoutResult(scored, *losses.first())
    log.info("log loss of the direction model: %s", result)
    return result

"""Flag bars that pass the data quality checks but are outliers for their ticker.

Each bar gets several anomaly measures. A ticker's baseline for each is its median and spread (the
90th percentile minus the median). Both are robust to bad ticks and come from sketches that are
merged before the shuffle. The fewer bars a ticker has, the more its baseline is shrunk toward the
market-wide baseline, so even a new ticker is checked.
"""

import math
from itertools import starmap

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    exp,
    greatest,
    least,
    lit,
    log,
    percentile_approx,
    struct,
    try_divide,
    when,
)

from barwright.operators.keyed import skew_aware_join
from barwright.operators.signals import build_signal_timeline
from barwright.schemas import BAR_KEY, OHLCV
from barwright.workspace import materialize

# Measure -> (threshold in spreads above the median, minimum spread). The minimum keeps an almost
# flat ticker's first small move from being flagged. All measures are on a log scale.
MEASURES = {
    "open_spike": (12.0, 5e-3),
    "close_spike": (12.0, 1e-3),
    "wide_wick": (12.0, 1e-3),
    "volume_spike": (5.0, 0.25),
}
# Prior strength: an estimate from this many bars has the same weight as its prior.
PRIOR_BARS = 20
# The market-level prior has a median of 0 and a spread of this multiple of the minimum spread.
PRIOR_SPREADS = 3.0


def _spike_size(prev_col: str, price_col: str, next_col: str) -> Column:
    """Measure a price jump that immediately reverts; a sustained jump is not treated as an error.

    The latest price has no successor to confirm it. It is compared with the nearer of the previous
    two closes, so that the reversal of a bad tick is not flagged as well.
    """
    return_in = log(price_col) - log(prev_col)
    return_out = log(next_col) - log(price_col)
    two_bar_return = log(price_col) - log("_earlier_close")
    return (
        when(return_out.isNull(), least(F.abs(return_in), F.abs(two_bar_return)))
        .when(return_in * return_out < 0, least(F.abs(return_in), F.abs(return_out)))
        .otherwise(0.0)
    )


def _with_anomaly_measures(bars: DataFrame) -> DataFrame:
    timeline = build_signal_timeline(bars, lookahead=1)
    timeline = timeline.add(_earlier_close=timeline.lag("close", 2))
    body_top = greatest("open", "close")
    body_bottom = least("open", "close")
    lower_wick = log(body_bottom / greatest("low", body_bottom * 1e-6))
    return (
        timeline.add(
            _last_close=timeline.lag("close"), _next_close=timeline.lead("close")
        )
        .add(
            open_spike=_spike_size("_last_close", "open", "close"),
            close_spike=_spike_size("_last_close", "close", "_next_close"),
            wide_wick=greatest(log(col("high") / body_top), lower_wick),
            volume_spike=log("volume"),
            outside_range=(body_top > col("high")) | (body_bottom < col("low")),
        )
        .to_frame()
        .select(
            *BAR_KEY, *OHLCV, "vote_sum", "signal_composite", *MEASURES, "outside_range"
        )
    )


def _shrink_to_prior(count: Column, estimate: Column, prior: Column) -> Column:
    weight = count / (count + PRIOR_BARS)
    return coalesce(weight * estimate + (1 - weight) * prior, prior)


def _compute_baselines(measures: DataFrame) -> DataFrame:
    """Compute each measure's ``median`` and ``spread`` per ticker, as a ``_<measure>`` struct.

    Spreads are shrunk on a log scale so that one bad tick cannot dominate a small sample.
    """

    def aggregate_ticker_stats(name: str, min_spread: float) -> Column:
        quantiles = percentile_approx(name, [0.5, 0.9], 1000)
        log_spread = log(greatest(quantiles[1] - quantiles[0], lit(min_spread)))
        fields = {
            "count": F.count(name),
            "median": quantiles[0],
            "log_spread": log_spread,
        }
        return struct(*(value.alias(field) for field, value in fields.items())).alias(
            name
        )

    def aggregate_market_stats(name: str, min_spread: float) -> Column:
        count = col(name)["count"]
        priors = (0.0, math.log(PRIOR_SPREADS * min_spread))
        means = (
            try_divide(F.sum(count * col(name)[field]), F.sum(count))
            for field in ("median", "log_spread")
        )
        return array(
            *(_shrink_to_prior(F.sum(count), m, lit(p)) for m, p in zip(means, priors))
        )

    def shrink_to_market(
        name: str, market_median: float, market_log_spread: float
    ) -> Column:
        count, median, log_spread = (
            col(name)[f] for f in ("count", "median", "log_spread")
        )
        # Volume varies by orders of magnitude across tickers, so the market median is a poor prior.
        if name != "volume_spike":
            median = _shrink_to_prior(count, median, lit(market_median))
        spread = exp(_shrink_to_prior(count, log_spread, lit(market_log_spread)))
        return struct(median.alias("median"), spread.alias("spread")).alias(f"_{name}")

    min_spreads = [(name, min_spread) for name, (_, min_spread) in MEASURES.items()]
    ticker_stats = materialize(
        measures.groupBy("ticker").agg(*starmap(aggregate_ticker_stats, min_spreads))
    )
    market_stats = ticker_stats.agg(
        *starmap(aggregate_market_stats, min_spreads)
    ).first()
    return ticker_stats.select(
        "ticker",
        *(
            shrink_to_market(name, *stats)
            for name, stats in zip(MEASURES, market_stats)
        ),
    )


def detect_bad_ticks(bars: DataFrame) -> DataFrame:
    """Return anomalous bars with their ``reasons`` and the signal label that each produced.

    Bars with a ``score`` of at least 1 are flagged. An open or close outside the bar's high-low
    range always scores at least 1, regardless of the ticker's baseline.
    """
    measures = materialize(_with_anomaly_measures(bars))
    scores = {"outside_range": col("outside_range").cast("double")}
    for name, (threshold, _) in MEASURES.items():
        baseline = col(f"_{name}")
        scores[name] = (col(name) - baseline["median"]) / baseline["spread"] / threshold
    reasons = concat_ws(
        ",", *(when(score >= 1, name) for name, score in scores.items())
    )
    return (
        skew_aware_join(measures, _compute_baselines(measures), ["ticker"])
        .withColumns({"score": greatest(*scores.values()), "reasons": reasons})
        .where(col("score") >= 1)
        .select(*BAR_KEY, *OHLCV, "score", "reasons", "vote_sum", "signal_composite")
    )

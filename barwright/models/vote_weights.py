"""Estimate the weight of each of the four votes in predicting the next bar's return."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count

from barwright.operators.signals import build_signal_timeline
from barwright.schemas import VOTES

TERMS = ("intercept", *VOTES)


def fit_vote_weights(bars: DataFrame) -> DataFrame:
    """Regress the next bar's percent return on the votes by least squares, pooled over tickers.

    The four votes have only 81 combinations, whose counts and mean returns determine the fit
    exactly. If votes are collinear, the minimum-norm solution is returned.
    """
    timeline = build_signal_timeline(bars, lookahead=1)
    combinations = (
        timeline.add(target=(timeline.lead("close") / col("close") - 1) * 100)
        .where(col("target").isNotNull())
        .to_frame()
        .groupBy(*VOTES)
        .agg(count("*"), avg("target"))
        .collect()
    )
    stats = np.array(sorted(combinations), dtype=float).reshape(-1, len(VOTES) + 2)
    votes = stats[:, :-2]
    counts = stats[:, -2]
    means = stats[:, -1]
    sqrt_counts = np.sqrt(counts)
    design_matrix = np.column_stack([np.ones(len(stats)), votes]) * sqrt_counts[:, None]
    weights, *_ = np.linalg.lstsq(design_matrix, means * sqrt_counts, rcond=1e-10)
    result = {
        "term": TERMS,
        "weight": weights,
        "training_rows": [int(counts.sum())] * len(TERMS),
    }
    return bars.sparkSession.createDataFrame(pa.table(result))

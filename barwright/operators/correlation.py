"""Find strongly correlated tickers with locality-sensitive hashing (LSH), avoiding a cross join.

Once centred and scaled to unit length, two return vectors have a correlation equal to their cosine
similarity. A random hyperplane separates them with probability angle / pi (Charikar, 2002), so
similar tickers tend to share a *signature*: one bit per hyperplane for the side they fall on.
Tickers are bucketed by one signature per band, and exact correlations are computed only within
buckets.

An oversized bucket is split into blocks, and each pair of blocks (a *tile*) is a task of bounded
size. A task emits only pairs that meet the threshold, and only in the first band where they match.
"""

import math
from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    date_diff,
    explode,
    greatest,
    least,
    lit,
    map_from_entries,
    pmod,
    posexplode,
    sequence,
    size,
    struct,
    transform,
    try_element_at,
    xxhash64,
)

from barwright.functions.times import utc_date
from barwright.operators.keyed import skew_aware_join
from barwright.workspace import materialize

_BUCKET_ROWS = 128
_MIN_PLANES = 4
_PAIRS_SCHEMA = "ticker_a string, ticker_b string, correlation double"


def build_return_vectors(
    returns: DataFrame, through: date, days: int, min_days: int
) -> DataFrame:
    """Build each ticker's vector of summed returns for the last ``days`` dates, filling gaps with 0.

    Tickers with returns on fewer than ``min_days`` dates, or with zero variance, are excluded.
    """
    age = date_diff(lit(through), utc_date("timestamp"))
    returns_by_age = map_from_entries(collect_list(struct("age", "value")))
    vector = transform(
        sequence(lit(0), lit(days - 1)),
        lambda day: coalesce(try_element_at("by_age", day), lit(0.0)),
    )
    return (
        returns.where(col("daily_return").isNotNull() & age.between(0, days - 1))
        .groupBy("ticker", age.alias("age"))
        .agg(F.sum("daily_return").alias("value"))
        .groupBy("ticker")
        .agg(returns_by_age.alias("by_age"))
        .where(size("by_age") >= min_days)
        .select("ticker", vector.alias("vector"))
        .where(array_min("vector") < array_max("vector"))
    )


def _to_matrix(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.stack(list_array.to_numpy(zero_copy_only=False))


def _normalize_rows(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    values = _to_matrix(vectors)
    centred = values - values.mean(axis=1, keepdims=True)
    return centred / np.linalg.norm(centred, axis=1, keepdims=True)


def _choose_lsh_params(
    num_tickers: int, threshold: float, recall: float
) -> tuple[int, int]:
    """Choose the number of bands and planes per band that keep buckets small and meet ``recall``."""
    num_planes = max(
        _MIN_PLANES, math.ceil(math.log2(max(num_tickers, 1) / _BUCKET_ROWS))
    )
    collision_prob = (1 - math.acos(threshold) / math.pi) ** num_planes
    return math.ceil(math.log1p(-recall) / math.log1p(-collision_prob)), num_planes


def _correlate_tile(
    key: tuple[pa.Scalar, ...], tile: pa.Table, threshold: float
) -> pa.Table:
    band, _, low_block, high_block = (part.as_py() for part in key)
    tile = tile.sort_by("ticker")
    unit_vectors = _normalize_rows(tile["vector"])
    signatures = _to_matrix(tile["signatures"])
    blocks = tile["block"].to_numpy()
    left = np.flatnonzero(blocks == low_block)
    right = np.flatnonzero(blocks == high_block)
    correlations = unit_vectors[left] @ unit_vectors[right].T
    is_match = correlations >= threshold
    left_idx, right_idx = np.nonzero(
        np.triu(is_match, 1) if low_block == high_block else is_match
    )
    for prior_band in range(band):
        is_new_pair = (
            signatures[left[left_idx], prior_band]
            != signatures[right[right_idx], prior_band]
        )
        left_idx = left_idx[is_new_pair]
        right_idx = right_idx[is_new_pair]
    return pa.table(
        {
            "ticker_a": tile["ticker"].take(
                np.minimum(left[left_idx], right[right_idx])
            ),
            "ticker_b": tile["ticker"].take(
                np.maximum(left[left_idx], right[right_idx])
            ),
            "correlation": np.minimum(correlations[left_idx, right_idx], 1.0),
        }
    )


def find_correlated_pairs(
    vectors: DataFrame,
    threshold: float = 0.85,
    recall: float = 0.995,
    block_rows: int = 1024,
    seed: int = 0,
) -> DataFrame:
    """Find ticker pairs whose correlation is at least ``threshold``, and report its exact value.

    A pair exactly at the threshold is found with probability ``recall``; more strongly correlated
    pairs are found with higher probability.
    """
    if not (0 < threshold < 1 and 0 < recall < 1):
        raise ValueError("threshold and recall must lie between 0 and 1")
    vectors = materialize(vectors)
    num_bands, num_planes = _choose_lsh_params(vectors.count(), threshold, recall)

    @arrow_udf("array<long>")
    def compute_signatures(vector_batch: pa.Array) -> pa.Array:
        unit_vectors = _normalize_rows(vector_batch)
        normals = np.random.default_rng(seed).standard_normal(
            (unit_vectors.shape[1], num_bands * num_planes)
        )
        sign_bits = (unit_vectors @ normals > 0).reshape(
            len(unit_vectors), num_bands, num_planes
        )
        return pa.array(list(sign_bits @ (1 << np.arange(num_planes))))

    bucket_key = ["band", "signature"]
    block = col("block")
    paired_block = col("partner")
    bucketed_vectors = materialize(
        vectors.withColumn("signatures", compute_signatures("vector"))
    ).select("*", posexplode("signatures").alias(*bucket_key))
    oversized_buckets = (
        bucketed_vectors.groupBy(bucket_key)
        .agg(ceil(count("*") / block_rows).alias("blocks"))
        .where(col("blocks") > 1)
    )
    return (
        skew_aware_join(bucketed_vectors, oversized_buckets, bucket_key)
        .fillna(1, ["blocks"])
        .withColumn("block", pmod(xxhash64("ticker"), col("blocks")))
        .withColumn("partner", explode(sequence(lit(0), col("blocks") - 1)))
        .withColumns(
            {"low": least(block, paired_block), "high": greatest(block, paired_block)}
        )
        .groupBy(*bucket_key, "low", "high")
        .applyInArrow(
            lambda key, tile: _correlate_tile(key, tile, threshold), _PAIRS_SCHEMA
        )
    )

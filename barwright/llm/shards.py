"""Sharded word lookups against a table that is too large to broadcast.

Words are hash-partitioned by CRC-32. Each slice (a batch of texts) sends one request row to each
shard it needs and gets one response row back, so Spark avoids sorting or joining a row for every
word of every slice.
"""

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    crc32,
    explode,
    flatten,
    inline,
    lit,
    octet_length,
    pmod,
    sequence,
    sort_array,
    struct,
)

from barwright.llm.frames import to_list_array
from barwright.llm.words import sizes_to_offsets

LOOKUP_REQUEST_SCHEMA = "asked array<struct<shard: long, words: string>>"
# A task holds about this many bytes of the lookup table at a time, plus as many of requested words.
SHARD_BYTES = 8 << 20


def shard_count(n_bytes: int) -> int:
    """Return the number of shards needed for ``n_bytes`` of words."""
    return 1 + n_bytes // SHARD_BYTES


def build_lookup_requests(
    vocabulary: pa.Array, wanted: np.ndarray, n_shards: int
) -> tuple[np.ndarray, pa.Array]:
    """Return the ``wanted`` indices in response order and the per-shard requests for ``asked``.

    Each request stores its words as a space-delimited string, so words must not contain spaces.
    """
    word_bytes = (
        vocabulary.take(wanted).cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    )
    shard_ids = np.fromiter(map(zlib.crc32, word_bytes), np.int64) % n_shards
    wanted = wanted[np.argsort(shard_ids, kind="stable")]
    shards, sizes = np.unique(shard_ids, return_counts=True)
    words = pc.binary_join(
        to_list_array(
            sizes_to_offsets(sizes), vocabulary.take(wanted).cast(pa.string())
        ),
        " ",
    )
    return wanted, pa.StructArray.from_arrays([shards, words], ["shard", "words"])


def resolve_lookup_requests(
    slices: DataFrame, table: DataFrame, n_shards: int
) -> DataFrame:
    """Look up the words in ``asked`` and return their values as ``found`` per requesting ``slice``.

    ``table`` maps ``word`` to ``value`` and must be unique on ``word``. Missing words default to 0.
    If the requests per shard exceed the task size budget, slices are salted with a ``lane`` key
    and the table is replicated for each salt value.
    """
    requests_df = slices.select("slice", inline("asked"))
    n_bytes = requests_df.agg(F.sum(octet_length("words"))).first()[0] or 0
    n_salts = shard_count(n_bytes // n_shards)
    entries_df = table.select(
        (crc32("word") % n_shards).alias("shard"),
        explode(sequence(lit(0), lit(n_salts - 1))).alias("lane"),
        "word",
        col("value").cast("long"),
    )
    sorted_responses = sort_array(collect_list(struct("shard", "found")))
    return (
        requests_df.withColumn("lane", pmod(F.hash("slice"), lit(n_salts)))
        .groupBy("shard", "lane")
        .cogroup(entries_df.groupBy("shard", "lane"))
        .applyInArrow(_look_up_in_shard, "slice long, shard long, found array<long>")
        .repartition("slice")
        .groupBy("slice")
        .agg(flatten(sorted_responses["found"]).alias("found"))
    )


def _look_up_in_shard(asked: pa.Table, entries: pa.Table) -> pa.Table:
    words = pc.split_pattern(asked["words"].combine_chunks(), " ")
    indices = pc.index_in(words.flatten(), value_set=entries["word"].combine_chunks())
    values = entries["value"].combine_chunks().take(indices).fill_null(0)
    return asked.select(["slice", "shard"]).append_column(
        "found", to_list_array(words.offsets, values)
    )

"""Near-duplicate detection using MinHash signatures, LSH banding, verification and union-find.

1. Documents with identical shingle sets are deduplicated, keeping the smallest id.
2. Sets whose signatures agree in a band share a bucket. A bucket's leader is its member with the
   most bucket collisions overall, so the buckets of a cluster of duplicates have the same leader.
   Together they form that leader's *candidate group*. Every candidate pair is in some such group.
3. Each member is compared with its leader. This linear step resolves nearly all of them.
4. Unmatched members are compared with the rest of their candidate group, so no pair is missed.
   Large groups are first pruned using prefix filtering and the links found so far.
5. The verified links are merged into connected components.

Comparisons use full sets, in tiles of bounded size that emit only a spanning forest of their links.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    first,
    greatest,
    inline,
    least,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from barwright.llm.components import find_connected_components
from barwright.llm.frames import (
    with_arrow_columns,
    to_list_array,
    named,
    others,
    iter_slices,
    unused_column_name,
    stored,
    materialize_with_cleanup,
    sanitize_text,
)
from barwright.llm.superminhash import band_keys, shingle_sets, signatures
from barwright.llm.words import offsets_to_segment_ids
from barwright.operators.keyed import skew_aware_join

# Fixed weight added to each set's shingle count, which also bounds the number of sets per block.
SET_WEIGHT = 512
# Number of shingles compared per matrix multiplication.
PRODUCT_COLUMNS = 4096


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    With 32 bands of 5 slots, the false negative rate is about 3 in a million at 80% similarity and
    about 7 in a billion at 85%. ``block_weight`` controls tile size and does not affect results.
    """

    percent: int = 80
    shingle_words: int = 5
    bands: int = 32
    band_slots: int = 5
    block_weight: int = 1 << 18


def group_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` (the component's smallest id) per row.

    Text is split on ASCII whitespace, with A-Z lowercased. Documents are linked when the Jaccard
    similarity of their full shingle sets is at least ``similarity.percent``, and are grouped by
    connected component. Shingles are compared by 64-bit hash.

    Null text and text with no words have no shingles or links. Rows that share an id count as one
    document, linked through any of their texts. A row with a null id has no links and a null
    ``component_id``. Empty input gives empty output, and other columns are ignored.
    """
    return materialize_with_cleanup(
        docs.sparkSession, "groups", lambda: _assign_components(docs, similarity)
    )


def _assign_components(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    sketches = with_arrow_columns(
        docs.select("doc_id", "text"),
        sanitize_text("text"),
        "n_shingles long, digest binary, buckets array<long>",
        lambda texts: _compute_sketches(similarity, texts),
    )
    sketches = stored(sketches.drop("text"), "signatures")
    valid_sketches = sketches.where(col("doc_id").isNotNull() & (col("n_shingles") > 0))
    canonical_docs = valid_sketches.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"),
        count("*").alias("copies"),
        *(first(name).alias(name) for name in ("n_shingles", "buckets")),
    )
    canonical_docs = stored(canonical_docs, "originals")
    duplicate_digests = canonical_docs.where("copies > 1").select(
        "digest", col("doc_id").alias("original")
    )
    exact_links = valid_sketches.join(duplicate_digests, "digest").select(
        "doc_id", "original"
    )
    candidate_groups = stored(_build_candidate_groups(canonical_docs), "circles")
    links = _verify_candidate_pairs(
        candidate_groups, _get_candidate_texts(candidate_groups, docs), similarity
    ).union(exact_links)
    roots = find_connected_components(links).toDF("doc_id", "root")
    return sketches.join(roots, "doc_id", "left").select(
        "doc_id", "n_shingles", coalesce("root", "doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one unmodified row per component, choosing the smallest id and then the smallest text.

    Rows with a null id belong to no component and are all kept.
    """
    components = group_near_duplicates(docs, similarity)
    duplicate_ids = components.where("doc_id <> component_id").select("doc_id")
    row_number_col = unused_column_name(docs, "turn")
    doc_window = Window.partitionBy("doc_id").orderBy(named("text").asc_nulls_last())
    return (
        docs.where(named("doc_id").isNotNull())
        .join(duplicate_ids, "doc_id", "left_anti")
        .withColumn(row_number_col, row_number().over(doc_window))
        .where(col(row_number_col) == 1)
        .select(others(docs, []))
        .union(docs.where(named("doc_id").isNull()))
    )


def _compute_sketches(similarity: SimilarityConfig, texts: pa.Array) -> tuple:
    shingles, offsets = shingle_sets(texts, similarity.shingle_words)
    digests = [
        xxhash.xxh3_128_digest(shingles[start:end]) for start, end in pairwise(offsets)
    ]
    minhashes = signatures(shingles, offsets, similarity.bands * similarity.band_slots)
    keys = band_keys(minhashes, similarity.bands).ravel()
    return (
        np.diff(offsets),
        digests,
        to_list_array(np.arange(len(offsets)) * similarity.bands, keys),
    )


def _build_candidate_groups(canonical_docs: DataFrame) -> DataFrame:
    """Return ``leader``, ``doc_id`` and ``n_shingles`` for each group member, including leaders.

    Aggregates are materialized before they are joined back, because Spark splits a skewed join only
    if the join reads directly from its shuffles.
    """
    doc_buckets = canonical_docs.select(
        "doc_id", "n_shingles", explode("buckets").alias("bucket")
    )
    shared_buckets = stored(
        doc_buckets.groupBy("bucket").count().where("count > 1"), "buckets"
    )
    collision_count = F.sum("count").over(Window.partitionBy("doc_id"))
    members = stored(
        doc_buckets.join(shared_buckets, "bucket").withColumn("mates", collision_count),
        "members",
    )
    leaders = members.groupBy("bucket").agg(
        min_by("doc_id", struct(-col("mates"), "doc_id")).alias("leader")
    )
    return (
        members.join(stored(leaders, "leaders"), "bucket")
        .select("leader", "doc_id", "n_shingles")
        .distinct()
    )


def _get_candidate_texts(candidate_groups: DataFrame, docs: DataFrame) -> DataFrame:
    """Return the candidates' texts, which are half the size of their shingle hashes."""
    candidate_ids = candidate_groups.select("doc_id").distinct()
    texts = docs.select("doc_id", sanitize_text("text").alias("text"))
    return stored(
        skew_aware_join(texts, candidate_ids, ["doc_id"], "left_semi").distinct(),
        "candidate-texts",
    )


def _verify_candidate_pairs(
    candidate_groups: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    is_leader = col("doc_id") == col("leader")
    leader_links = stored(
        _compare(candidate_groups.withColumn("probe", is_leader), texts, similarity),
        "led-links",
    )
    matched = leader_links.select(
        "leader", explode(array("a", "b")).alias("doc_id"), lit(False).alias("probe")
    )
    non_leaders = (
        candidate_groups.where(~is_leader)
        .join(matched.distinct(), ["leader", "doc_id"], "left")
        .fillna({"probe": True})
    )
    non_leaders = _prune_candidates(
        stored(non_leaders, "followers"), leader_links, texts, similarity
    )
    return leader_links.union(_compare(non_leaders, texts, similarity)).select("a", "b")


def _shingle_hash_lists(texts: pa.Array, similarity: SimilarityConfig) -> pa.ListArray:
    batches = (
        shingle_sets(batch, similarity.shingle_words) for batch in iter_slices(texts)
    )
    return pa.concat_arrays(
        [to_list_array(offsets, hashes.view(np.int64)) for hashes, offsets in batches]
    )


def _block_counts(members: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return block counts, member count and minimum set size per group with pairs to compare."""
    weight = (col("n_shingles") + SET_WEIGHT) / similarity.block_weight

    def count_blocks(condition: Column) -> Column:
        return least(ceil(F.sum(when(condition, weight))), count_if(condition))

    counts = members.groupBy("leader").agg(
        count_blocks(col("probe")).alias("probe_blocks"),
        count_blocks(lit(True)).alias("member_blocks"),
        count("*").alias("size"),
        F.min("n_shingles").alias("smallest"),
    )
    return stored(counts.where("probe_blocks > 0 AND size > 1"), "blocks")


def _prune_candidates(
    members: DataFrame, links: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Prefix-filter large candidate groups to avoid quadratic work without losing any links.

    Boilerplate or templates can fill a group with documents that are not similar enough. However,
    two similar sets always share one of their rarest shingles, and documents in the same component
    of ``links`` (``family``) need no comparison. Members that share no such shingle with another
    component are dropped. A probe that shares them with few documents is compared with only those,
    in a small group per shingle.
    """
    large_groups = _block_counts(members, similarity).where("member_blocks > 1")
    if large_groups.isEmpty():
        return members
    large_group_members = members.join(large_groups, "leader")
    doc_stats = (
        large_group_members.groupBy("doc_id")
        .agg(
            F.min("smallest").alias("smallest"),
            F.sum("size").alias("comparisons"),
            bool_or("probe").alias("probe"),
        )
        .join(
            find_connected_components(links).toDF("doc_id", "family"), "doc_id", "left"
        )
        .withColumn("family", coalesce("family", "doc_id"))
    )
    prefix_shingles = stored(
        _rarest_shingles(texts.join(doc_stats, "doc_id"), similarity), "rarest"
    )
    is_probe = col("probe")
    cost = F.sum(when(is_probe, col("size")).otherwise(0)).over(
        Window.partitionBy("doc_id")
    )
    shingle_groups = stored(
        prefix_shingles.join(_find_shared_shingles(prefix_shingles), "shingle")
        .withColumn("probe", coalesce(col("family") != col("excused"), is_probe))
        .select(*members.columns, "size", "comparisons")
        .distinct()
        .withColumn("stays", cost >= col("comparisons"))
        .withColumn("probe", is_probe & ~col("stays")),
        "small-circles",
    )
    candidates = shingle_groups.select("doc_id", "stays").distinct()
    retained_members = large_group_members.join(candidates, "doc_id").withColumn(
        "probe", col("stays")
    )
    other_members = members.join(large_groups, "leader", "left_anti")
    pruned_groups = other_members.unionByName(retained_members.select(members.columns))
    rekeyed_groups = pruned_groups.withColumn("leader", xxhash64("leader"))
    return stored(
        rekeyed_groups.unionByName(shingle_groups.select(members.columns)), "rivals"
    )


def _find_shared_shingles(prefix_shingles: DataFrame) -> DataFrame:
    """Return the group key and size for shingles found in multiple components and in some probe.

    Every unresolved pair includes a probe, and also a member outside the shingle's largest
    component. If there are fewer such members than probes, they become the probes instead, and the
    largest component is recorded in ``excused``.
    """
    # Key groups by a hash of their members, so the shingles of one edited word form a single group.
    component_stats = prefix_shingles.groupBy("shingle", "family").agg(
        bit_xor(xxhash64("doc_id")).alias("name"),
        count("*").alias("size"),
        count_if("probe").alias("probes"),
    )
    shingle_stats = component_stats.groupBy("shingle").agg(
        bit_xor("name").alias("leader"),
        F.sum("size").alias("size"),
        F.sum("probes").alias("probes"),
        (F.sum("size") - F.max("size")).alias("outsiders"),
        max_by("family", struct("size", "family")).alias("largest"),
    )
    non_probe_component = when(col("outsiders") < col("probes"), col("largest")).alias(
        "excused"
    )
    shared_shingles = shingle_stats.where("outsiders > 0 AND probes > 0")
    return stored(
        shared_shingles.select("shingle", "leader", "size", non_probe_component),
        "contested",
    )


def _rarest_shingles(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each text's rarest shingles for prefix filtering.

    The prefix is one shingle longer than the number a match of size ``smallest`` or more can lack.
    """
    size = col("n_shingles")
    percent = similarity.percent
    overlap_with_smallest = percent * (size + col("smallest")) / (100 + percent)
    min_overlap = ceil(greatest(percent * size / 100, overlap_with_smallest))

    def compute_shingles(batch: pa.Array) -> tuple:
        hashes, offsets = shingle_sets(batch, similarity.shingle_words)
        return np.diff(offsets), to_list_array(offsets, hashes.view(np.int64))

    sets = with_arrow_columns(
        texts, col("text"), "n_shingles long, shingles array<long>", compute_shingles
    )
    sets = stored(
        sets.drop("text").withColumn("set", monotonically_increasing_id()), "shingles"
    )
    exploded = sets.select("set", explode("shingles").alias("shingle"))
    shingle_counts = stored(
        exploded.groupBy("shingle").count().where("count > 1"), "holders"
    )
    shared_shingles = (
        exploded.join(shingle_counts, "shingle")
        .groupBy("set")
        .agg(
            sort_array(collect_list(struct("count", "shingle")))["shingle"].alias(
                "shared"
            )
        )
    )
    # Shingles unique to one set come first in the prefix, but are omitted as they cannot match.
    prefix_length = greatest(F.size("shared") - min_overlap + 1, lit(0)).cast("int")
    prefix_shingle = explode(F.slice("shared", 1, prefix_length)).alias("shingle")
    return sets.join(shared_shingles, "set").select(
        *others(texts, ["text"]), "n_shingles", prefix_shingle
    )


def _compare(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return links ``a``, ``b`` that connect each probe to every similar member of its group.

    A group's probes and members are hash-partitioned into blocks. Each pair of blocks is one tile.
    """

    def assign_tiles(is_probe: bool) -> Column:
        own_col, other_col = ("probe_blocks", "member_blocks")[:: 1 if is_probe else -1]
        block = pmod(xxhash64("doc_id"), col(own_col))
        return transform(
            sequence(lit(0).cast("long"), col(other_col) - 1),
            lambda other_block: struct(
                (block if is_probe else other_block).alias("probe_block"),
                (other_block if is_probe else block).alias("member_block"),
                lit(is_probe).alias("probing"),
            ),
        )

    def find_tile_links(tile: pa.Table) -> pa.Table:
        rows, roots = _spanning_links(tile, similarity)
        ids = tile["doc_id"]
        return pa.table(
            {
                "leader": tile["leader"].take(rows),
                "a": ids.take(rows),
                "b": ids.take(roots),
            }
        )

    leader_type, id_type = (
        members.schema[name].dataType.simpleString() for name in ("leader", "doc_id")
    )
    tiles = when(
        col("probe"), concat(assign_tiles(True), assign_tiles(False))
    ).otherwise(assign_tiles(False))
    return (
        members.join(_block_counts(members, similarity), "leader")
        .join(texts, "doc_id")
        .select("leader", "doc_id", "text", inline(tiles))
        .groupBy("leader", "probe_block", "member_block")
        .applyInArrow(
            find_tile_links, f"leader {leader_type}, a {id_type}, b {id_type}"
        )
    )


def _spanning_links(
    tile: pa.Table, similarity: SimilarityConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return row index pairs forming a forest with the same components as a tile's similar pairs."""
    sets = _shingle_hash_lists(tile["text"].combine_chunks(), similarity)
    is_probe = tile["probing"].to_numpy()
    sizes = np.diff(sets.offsets.to_numpy()).astype(np.int64)
    intersection_sizes = _intersection_sizes(
        sets.filter(is_probe), sets.filter(~is_probe)
    )
    union_sizes = sizes[is_probe, None] + sizes[~is_probe] - intersection_sizes
    probes, members = np.nonzero(
        100 * intersection_sizes >= similarity.percent * union_sizes
    )
    _, node_to_row, node_ids = np.unique(
        tile["doc_id"].to_numpy(), return_index=True, return_inverse=True
    )
    a = node_ids[is_probe][probes]
    b = node_ids[~is_probe][members]
    roots = np.arange(len(node_to_row))
    while (roots[a] != roots[b]).any():
        np.minimum.at(
            roots, np.maximum(roots[a], roots[b]), np.minimum(roots[a], roots[b])
        )
        while (roots[roots] != roots).any():
            roots = roots[roots]
    non_roots = np.flatnonzero(roots != np.arange(len(roots)))
    return node_to_row[non_roots], node_to_row[roots[non_roots]]


def _intersection_sizes(left: pa.ListArray, right: pa.ListArray) -> np.ndarray:
    """Compute the intersection size of each left/right pair by multiplying indicator matrices."""
    elements = np.concatenate([side.flatten().to_numpy() for side in (left, right)])
    distinct, codes = np.unique(elements, return_inverse=True)
    sides = np.split(codes, [len(left.flatten())])
    is_shared = np.logical_and(
        *(np.bincount(side, minlength=len(distinct)) for side in sides)
    )
    code_to_column = np.where(is_shared, np.cumsum(is_shared) - 1, -1)
    width = int(is_shared.sum())
    coordinates = [
        (
            len(sets),
            offsets_to_segment_ids(sets.offsets.to_numpy()),
            code_to_column[side],
        )
        for sets, side in zip((left, right), sides, strict=True)
    ]
    sizes = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, width, PRODUCT_COLUMNS):
        matrices = []
        for height, rows, columns in coordinates:
            in_chunk = (columns >= start) & (columns < start + PRODUCT_COLUMNS)
            matrices.append(
                np.zeros((height, min(PRODUCT_COLUMNS, width - start)), np.float32)
            )
            matrices[-1][rows[in_chunk], columns[in_chunk] - start] = 1
        sizes += (matrices[0] @ matrices[1].T).astype(np.int64)
    return sizes

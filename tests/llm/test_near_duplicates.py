"""Test signatures, union-find and near-duplicate grouping against brute-force references."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if

from barwright.llm import near_duplicates, queries
from barwright.llm.components import find_connected_components
from barwright.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    group_near_duplicates,
)
from barwright.llm.superminhash import signatures
from barwright.llm.words import GOLDEN_GAMMA, sizes_to_offsets, mix64
from tests.llm import plain
from tests.llm.samples import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    words,
)
from tests.support import frame, values


def groups(spark, texts, config):
    grouped_df = group_near_duplicates(documents(spark, texts), config)
    return collect_by_id(grouped_df, "n_shingles", "component_id")


def mutate_text(original_words, n_edits, seed):
    rng = random.Random(seed)
    mutated = list(original_words)
    for i in rng.sample(range(len(mutated)), n_edits):
        mutated[i] = f"edit{seed}"
    return " ".join(mutated)


def test_groups_match_reference_on_sample_data(spark, sample_dir, sample_texts):
    expected = plain.near_duplicate_groups(sample_texts, 85)
    result = collect_by_id(
        queries.near_duplicates(spark, sample_dir), "n_shingles", "component_id", "kept"
    )
    assert result == {
        doc_id: (*group, group[1] == doc_id) for doc_id, group in expected.items()
    }


def test_handles_edge_case_texts_transitive_chains_and_exact_threshold(spark):
    base_words = words(104, 1)
    chain_words = words(400, 2)
    long_doc_words = words(60_000, 3)
    texts = [
        *(" ".join(base_words[:size]) for size in (104, 89)),
        *(" ".join(words(104, 4)[:size]) for size in (104, 88)),
        *(" ".join(chain_words[start : start + 100]) for start in range(300, -1, -6)),
        *(mutate_text(long_doc_words, 500, seed) for seed in (1, 2)),
        *EDGE_CASE_TEXTS * 2,
        "ONE",
        "two\nwords",
        "Éa",
        "éa",
    ]
    texts = dict(enumerate(texts, -2))
    result = groups(spark, texts, SimilarityConfig(percent=85))
    assert [result[doc_id] for doc_id in range(-2, 2)] == [
        (100, -2),
        (85, -2),
        (100, 0),
        (84, 1),
    ]
    assert result == plain.near_duplicate_groups(texts, 85)


@pytest.mark.parametrize("block_weight", [SimilarityConfig().block_weight, 12_000])
def test_large_candidate_groups_match_reference_regardless_of_block_weight(
    spark, block_weight
):
    passage = words(100, 1)
    variants = [mutate_text(words(150, 2), 1 + seed % 4, seed) for seed in range(120)]
    variant_duplicates = [f"{text} more" for text in variants[:40]]
    prefixed = [
        " ".join(passage + words(10 + seed % 40, seed + 10)) for seed in range(100)
    ]
    prefixed_duplicates = [f"{text} more" for text in prefixed[30:40]]
    texts = [
        *variants,
        *variant_duplicates,
        *prefixed,
        *prefixed_duplicates,
        *[variants[7]] * 50,
    ]
    random.Random(3).shuffle(texts)
    texts = dict(enumerate(texts))
    result = groups(spark, texts, SimilarityConfig(block_weight=block_weight))
    assert result == plain.near_duplicate_groups(texts, 80)


def make_two_clusters(size, seed, prefix_length):
    """Return one-edit variants of two 400-word texts sharing a prefix, and both base word lists."""
    first = words(400, seed)
    originals = first, first[:prefix_length] + words(400 - prefix_length, seed + 1)
    return [mutate_text(originals[n % 2], 1, n) for n in range(2 * size)], originals


def test_similar_clusters_avoid_all_pairs_comparison(spark, monkeypatch):
    pair_counts = []
    original_compare = near_duplicates._compare

    def compare_spy(members_df, *args):
        group_counts = (
            members_df.groupBy("leader").agg(count_if("probe") * F.count("*")).collect()
        )
        pair_counts.append(sum(count for _, count in group_counts))
        return original_compare(members_df, *args)

    monkeypatch.setattr(near_duplicates, "_compare", compare_spy)
    texts, originals = make_two_clusters(300, 1, 320)
    outliers = [mutate_text(original, 14, 1000) for original in originals]
    result = groups(spark, [*texts, *outliers], SimilarityConfig(block_weight=12_000))
    assert [result[doc_id][1] for doc_id in sorted(result)] == [0, 1] * 300 + [600, 601]
    assert sum(pair_counts) < 20 * len(texts)


def test_single_edge_between_non_leaders_merges_their_clusters(spark):
    texts, (first, second) = make_two_clusters(60, 3, 300)
    bridge_texts = [" ".join(second[:split] + first[split:]) for split in (332, 368)]
    texts = dict(enumerate([*texts, *bridge_texts]))
    result = groups(spark, texts, SimilarityConfig(block_weight=12_000))
    assert result == plain.near_duplicate_groups(texts, 80)
    assert {root for _, root in result.values()} == {0}


def test_keeps_one_row_per_group_with_duplicate_and_null_ids(spark):
    first, second = (" ".join(words(50, seed)) for seed in (1, 2))
    rows = [
        (5, first),
        (5, first),
        (9, f"{first} more"),
        (9, second),
        (12, second),
        (None, first),
    ]
    deduped_df = drop_near_duplicates(
        frame(spark, DOCUMENT_SCHEMA, [*rows, (20, None), (21, None)])
    )
    assert values(deduped_df, "doc_id", "text") == [
        (None, first),
        (5, first),
        (20, None),
        (21, None),
    ]


def test_connected_components_on_long_chains_stars_and_random_edges(spark):
    rng = random.Random(1)
    shuffled = rng.sample(range(100, 140), 40)
    edges = [
        *((node, node + 1) for node in range(40)),
        *zip(shuffled, shuffled[1:]),
        *((299, node) for node in range(200, 300)),
        *((rng.randrange(300, 400), rng.randrange(300, 400)) for _ in range(60)),
    ]
    expected = plain.smallest_reachable(range(400), edges)
    roots = collect_by_id(
        find_connected_components(frame(spark, "a long, b long", edges)),
        "root",
        key="node",
    )
    assert roots == {node: root for node, root in expected.items() if root != node}


def test_early_termination_does_not_change_signatures():
    def compute_full_signature(elements, n_slots):
        signature = [np.iinfo(np.int64).max] * n_slots
        for element in elements:
            order = list(range(n_slots))
            draws = mix64(
                element + GOLDEN_GAMMA * np.arange(1, n_slots + 1, dtype=np.uint64)
            )
            for rank, draw in enumerate(draws.tolist()):
                swap_index = rank + ((draw >> 32) * (n_slots - rank) >> 32)
                order[rank], order[swap_index] = order[swap_index], order[rank]
                signature[order[rank]] = min(
                    signature[order[rank]], rank << 32 | draw & 0xFFFFFFFF
                )
        return signature

    offsets = sizes_to_offsets([1, 0, 3, 40, 500])
    elements = np.random.default_rng(1).integers(
        2**64, size=offsets[-1], dtype=np.uint64
    )
    expected = [
        compute_full_signature(subset, 32)
        for subset in np.split(elements, offsets[1:-1])
    ]
    assert signatures(elements, offsets, 32).tolist() == expected


def test_jaccard_estimates_are_unbiased_with_lower_variance_than_minhash():
    n_trials, n_slots = 1500, 128
    pool = np.random.default_rng(1).integers(
        2**64, size=(n_trials, 60), dtype=np.uint64
    )
    offsets = sizes_to_offsets([45] * n_trials)
    left, right = (
        signatures(side.ravel(), offsets, n_slots)
        for side in (pool[:, :45], pool[:, 15:])
    )
    estimates = (left == right).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.005)
    assert estimates.var() < 0.7 * (0.5 * 0.5 / n_slots)

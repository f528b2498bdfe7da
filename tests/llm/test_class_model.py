"""Test the class model against a reference implementation and its clustering on a known grammar."""

import math
import random
import re
import zlib
from collections import Counter
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from barwright.llm import class_model, exchange, frames, queries, shards
from barwright.llm.class_model import (
    DISCOUNT,
    fit_class_model,
    look_up_words,
    score_texts,
)
from barwright.llm.exchange import (
    run_exchange_clustering,
    gain_upper_bounds,
    log_likelihood,
    move_gains,
)
from barwright.llm.packing import packed, unpacked
from tests.llm import plain
from tests.llm.samples import EDGE_CASE_TEXTS, collect_by_id, documents, prose
from tests.support import frame, get_physical_plan

METRIC_COLUMNS = ("n_tokens", "n_known", "train_tokens", "base_score")
GRAMMAR = [
    "the a this".split(),
    "cat dog bird fox".split(),
    "sleeps runs sings".split(),
]


def generate_sentences(count, seed):
    rng = random.Random(seed)
    return " ".join(rng.choice(part) for _ in range(count) for part in GRAMMAR)


@cache
def own_classes(unlisted):
    return dict(unlisted.dropna().select("word", "own_class").collect())


def get_token_classes(model, tokens):
    _, slots = look_up_words(model.lexicon, pa.array(tokens, pa.large_string()))
    return list(
        map(own_classes(model.unlisted).get, tokens, model.classes[slots].tolist())
    )


def reference_scores(model, train_texts, texts, n_classes):
    """Yield each text's log10 probability, using the model only for its class assignments."""
    train_tokens = [token for text in train_texts for token in plain.tokens(text)]
    counts = Counter(train_tokens)
    class_sequence = get_token_classes(model, train_tokens)
    class_counts = Counter(class_sequence)
    bigrams = Counter(pairwise([0, *class_sequence]))
    type_counts = Counter(get_token_classes(model, list(counts)))

    def token_prob(prev_cls, cls, token):
        prior = (class_counts[cls] + 1) / (len(train_tokens) + n_classes)
        p_class = (bigrams[prev_cls, cls] + n_classes * prior) / (
            class_counts[prev_cls] + n_classes
        )
        weight = (
            counts[token] - DISCOUNT
            if token in counts
            else DISCOUNT * type_counts[cls] + 1
        )
        return p_class * weight / (class_counts[cls] + 1)

    known_mass = sum(
        token_prob(1, cls, word)
        for word, cls in zip(counts, get_token_classes(model, list(counts)))
    )
    assert known_mass + sum(
        token_prob(1, cls, None) for cls in range(n_classes)
    ) == pytest.approx(1)
    for text in texts:
        tokens = plain.tokens(text)
        transitions = pairwise([0, *get_token_classes(model, tokens)])
        yield sum(
            math.log10(token_prob(*pair, token))
            for pair, token in zip(transitions, tokens)
        )


def test_sample_counts_are_exact_and_model_beats_unigrams_on_held_out_data(
    spark, sample_dir, sample_texts
):
    held_out = {key for key in sample_texts if zlib.crc32(str(key).encode()) % 7 == 2}
    train_texts = [text for key, text in sample_texts.items() if key not in held_out]
    result = collect_by_id(
        queries.language_model_scores(spark, sample_dir),
        *METRIC_COLUMNS,
        "held_out",
        "score",
    )
    for key, expected in plain.unigram_scores(sample_texts, train_texts).items():
        assert result[key][:5] == pytest.approx((*expected, key in held_out), rel=1e-11)
    assert sum(result[key][5] for key in held_out) > 0.95 * sum(
        result[key][3] for key in held_out
    )


@pytest.mark.parametrize("lexicon_words", [7, 1000])
def test_scores_match_reference_regardless_of_lexicon_size(spark, lexicon_words):
    train_texts = [
        *EDGE_CASE_TEXTS[:10],
        *(generate_sentences(20, seed) for seed in range(10)),
    ]
    texts = [*EDGE_CASE_TEXTS, "THE Cat purrs", generate_sentences(20_000, 99)]
    model = fit_class_model(documents(spark, train_texts), 5, 7, 2, lexicon_words)
    result = collect_by_id(
        score_texts(documents(spark, texts), model), *METRIC_COLUMNS, "score"
    )
    baseline = plain.unigram_scores(dict(enumerate(texts)), train_texts)
    for doc_id, score in enumerate(reference_scores(model, train_texts, texts, 5)):
        assert result[doc_id] == pytest.approx((*baseline[doc_id], score), rel=1e-10)


def test_clustering_separates_parts_of_speech(spark):
    model = fit_class_model(
        documents(spark, [generate_sentences(30, seed) for seed in range(20)]), 6
    )
    class_sets = [set(get_token_classes(model, part)) for part in GRAMMAR]
    assert sum(map(len, class_sets)) == len(set.union(*class_sets))
    texts = ["the cat sleeps a dog runs", "sleeps cat the runs dog a"]
    result = collect_by_id(
        score_texts(documents(spark, texts), model), "base_score", "perplexity"
    )
    assert result[0][0] == pytest.approx(result[1][0])
    assert result[0][1] < 5 < 100 < result[1][1]


def test_large_vocabulary_with_shared_suffix_is_clustered_by_context(spark):
    nouns, verbs = ([f"{stem}{i}ing" for i in range(3300)] for stem in "nv")
    texts = [f"the {noun} will {verb}" for noun, verb in zip(nouns, verbs)] * 5
    model = fit_class_model(documents(spark, texts), 8, lexicon_words=6000)
    assert set(get_token_classes(model, nouns)).isdisjoint(
        get_token_classes(model, verbs)
    )


@pytest.fixture(scope="module")
def model_plans(spark):
    plans = []

    def record_plan_and_store(df, label):
        plans.append(get_physical_plan(df))
        return frames.stored(df, label)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(class_model, "stored", record_plan_and_store)
        patch.setattr(exchange, "stored", record_plan_and_store)
        docs_df = documents(spark, [generate_sentences(50, 1)])
        scored_df = score_texts(
            docs_df, fit_class_model(docs_df, 4, sweeps=0, lexicon_words=2)
        )
    return "".join([*plans, get_physical_plan(scored_df)])


def test_tasks_use_at_most_one_python_worker(model_plans):
    stages = re.split("Exchange|Physical Plan", model_plans)
    assert max(len(re.findall("InArrow|EvalPython", stage)) for stage in stages) == 1


def test_join_keys_are_slice_and_row_not_word(model_plans):
    assert re.findall(r"Join \[(\w+)", model_plans) == ["slice", "row", "slice"]


def test_sharded_and_lexicon_lookups_give_same_classes(spark, monkeypatch):
    monkeypatch.setattr(shards, "SHARD_BYTES", 2000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS[::2],
        *(generate_sentences(20, seed) for seed in range(10)),
    ]
    tokens = sorted({token for text in texts for token in plain.tokens(text)})
    sharded, in_memory = (
        fit_class_model(documents(spark, texts), 5, 1, 2, n) for n in (0, 1000)
    )
    assert len(sharded.lexicon.words) == 1
    assert get_token_classes(sharded, tokens) == get_token_classes(in_memory, tokens)
    assert sharded.class_pairs.tolist() == in_memory.class_pairs.tolist()


def test_scores_match_reference_when_corpus_is_much_larger_than_training_set(
    spark, monkeypatch
):
    monkeypatch.setattr(shards, "SHARD_BYTES", 500)
    train_texts = [generate_sentences(20, seed) for seed in range(5)]
    texts = [
        f"{generate_sentences(2, seed)} {prose(30, seed)} {generate_sentences(2, -seed)}"
        for seed in range(60)
    ]
    model = fit_class_model(documents(spark, train_texts), 5, 4, 2, lexicon_words=2)
    assert 1 < model.n_shards < sum(map(len, texts)) // (2 * shards.SHARD_BYTES)
    result = collect_by_id(score_texts(documents(spark, texts), model), "score")
    expected = dict(enumerate(reference_scores(model, train_texts, texts, 5)))
    assert result == pytest.approx(expected, rel=1e-10)


@pytest.mark.parametrize("bits", [0, 1, 8, 9, 17, 25, 33, 57, 63])
def test_packing_round_trips_integers_of_any_bit_width(bits):
    values = np.append(
        np.random.default_rng(bits).integers(0, 2**bits, 50), 2**bits - 1
    )
    assert unpacked(packed(values)).tolist() == values.tolist()
    assert (
        unpacked(packed(values), np.array([50, 3])).tolist() == values[[50, 3]].tolist()
    )
    assert unpacked(packed(values[:0])).tolist() == []


@pytest.mark.parametrize("key", [9, 2**60 - 1, 2**60, 2**63 - 1])
def test_sum_by_key_handles_large_keys(key):
    parts = [
        (np.array([key, 2]), np.array([7, 1])),
        (np.array([0, key]), np.array([3, 5])),
    ]
    assert [column.tolist() for column in exchange._sum_by_key(parts)] == [
        [0, 2, key],
        [3, 1, 12],
    ]


@pytest.mark.parametrize("n_tokens", [3, 30, 300, 30_000])
def test_move_gains_do_not_exceed_upper_bounds(n_tokens):
    for rng in map(np.random.default_rng, range(50)):
        token_ids = rng.zipf(1.3, n_tokens) % 40
        counts = np.zeros((40, 40))
        np.add.at(counts, (np.roll(token_ids, 1), token_ids), 1)
        classes = rng.integers(0, 5, 40)
        self_loops = counts.diagonal()
        one_hot = np.eye(6)[classes]
        off_diag = counts - np.diag(self_loops)
        context_counts = np.stack([off_diag @ one_hot, off_diag.T @ one_hot], 1)
        state = one_hot.T @ counts @ one_hot, classes, context_counts, self_loops
        assert (move_gains(*state) <= gain_upper_bounds(*state) + 1e-9).all()


def test_move_gain_equals_change_in_log_likelihood():
    rng = np.random.default_rng(2)
    token_ids = rng.integers(0, 12, 200)
    counts = np.zeros((12, 12))
    classes = rng.integers(0, 4, 12)
    np.add.at(counts, (np.roll(token_ids, 1), token_ids), 1)
    one_hot = np.eye(5)[classes]
    self_loops = counts.diagonal()
    class_pairs = one_hot.T @ counts @ one_hot
    off_diag = counts - np.diag(self_loops)
    gains = move_gains(
        class_pairs,
        classes,
        np.stack([off_diag @ one_hot, off_diag.T @ one_hot], 1),
        self_loops,
    )
    for (unit, target), gain in np.ndenumerate(gains):
        moved = np.eye(5)[np.where(np.arange(12) == unit, target, classes)]
        assert gain == pytest.approx(
            log_likelihood(moved.T @ counts @ moved) - log_likelihood(class_pairs)
        )


# With seeds 6 and 8, batched moves are rejected early and the final moves are applied one at a time.
@pytest.mark.parametrize("seed", [1, 6, 8])
def test_exchange_clustering_converges_to_local_optimum(spark, seed):
    directed_counts = np.random.default_rng(seed).integers(0, 9, (9, 9)) ** 3
    counts = directed_counts + directed_counts.T
    rows = [(*map(int, pair), int(n)) for pair, n in np.ndenumerate(counts) if n]
    classes, class_pairs = run_exchange_clustering(
        frame(spark, "left int, right int, n long", rows), 9, 4, 40
    )

    def count_class_pairs(assignment):
        one_hot = np.eye(4)[assignment]
        return one_hot.T @ counts @ one_hot

    assert class_pairs.tolist() == count_class_pairs(classes).tolist()
    for unit, target in np.ndindex(8, 3):
        moved = np.where(np.arange(9) == unit + 1, target + 1, classes)
        assert (
            log_likelihood(count_class_pairs(moved))
            <= log_likelihood(class_pairs) + 1e-6
        )


def test_packed_pairs_cluster_like_unpacked_pairs_with_exact_counts(spark):
    token_ids = np.random.default_rng(4).zipf(1.5, 2000) % 40
    columns = np.roll(token_ids, 1), token_ids, np.ones_like(token_ids)
    unpacked_df = frame(
        spark, "left int, right int, n long", np.transpose(columns).tolist()
    )
    packed_rows = [[packed(column[start::2]) for column in columns] for start in (0, 1)]
    packed_df = frame(spark, "left binary, right binary, n binary", packed_rows)
    classes, class_pairs = run_exchange_clustering(packed_df, 40, 5, 3)
    assert (
        classes.tolist() == run_exchange_clustering(unpacked_df, 40, 5, 3)[0].tolist()
    )
    one_hot = np.eye(5)[classes[token_ids]]
    assert class_pairs.tolist() == (np.roll(one_hot, 1, axis=0).T @ one_hot).tolist()


def test_clustering_logs_when_stopped_before_convergence(spark, caplog):
    rows = [(0, 1, 9), (0, 2, 9), (1, 3, 9), (2, 3, 9), (3, 0, 18)]
    run_exchange_clustering(
        frame(spark, "left int, right int, n long", rows), 4, 3, sweeps=0
    )
    assert "would still move after 0 sweeps" in caplog.text


def test_model_fitted_on_empty_corpus_can_score(spark):
    scored_df = score_texts(
        documents(spark, ["a b"]), fit_class_model(documents(spark, []), 10)
    )
    assert collect_by_id(scored_df, *METRIC_COLUMNS, "score") == {
        0: (3, 0, 0, 0, pytest.approx(-3))
    }

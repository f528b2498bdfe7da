"""Tests for text quality metrics and the label model."""

import random
from collections import Counter

import pytest

from barwright.llm import queries
from barwright.llm.frames import expand_struct, sanitize_text
from barwright.llm.quality import LabelingRule, fit_label_model, score_quality
from barwright.llm.text_measures import measures
from tests.llm import plain
from tests.llm.samples import EDGE_CASE_TEXTS, collect_by_id, documents, prose, words
from tests.support import get_physical_plan, read_table_rows

METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def test_sample_metrics_match_reference_and_predictions_agree_with_labels(
    spark, sample_dir, sample_texts
):
    result = collect_by_id(
        queries.quality_rules(spark, sample_dir), *METRIC_COLUMNS, "base_failed", "kept"
    )
    for doc_id, text in sample_texts.items():
        expected = plain.text_measures(text)
        failed = expected[0] < 20 or 100 * expected[4] > 30 * expected[0]
        assert result[doc_id][:6] == (*expected, failed)
        assert not (failed and result[doc_id][6])
    labels = [
        row
        for row in read_table_rows(sample_dir, "labels")
        if not result[row["doc_id"]][5]
    ]
    for quality in (0, 1):
        predictions = [
            result[row["doc_id"]][6] for row in labels if row["quality"] == quality
        ]
        assert predictions.count(quality) >= 0.95 * len(predictions) > 0


def test_metrics_match_reference_on_edge_case_long_and_repetitive_texts(spark):
    rng = random.Random(1)
    random_texts = [
        "".join(rng.choices(["a ", "b ", "a\n", "<|"], k=size))
        for size in range(5, 200, 3)
    ]
    boundary_texts = ["x " * 8, "x " * 9, "a\n \n \na\na \na\r"]
    texts = [
        *EDGE_CASE_TEXTS,
        *boundary_texts,
        *random_texts,
        prose(20_000, 1) + " " + prose(10_000, 1),
    ]
    scored_df, _ = score_quality(documents(spark, texts))
    assert collect_by_id(scored_df, *METRIC_COLUMNS) == dict(
        enumerate(map(plain.text_measures, texts))
    )


def test_label_model_recovers_rule_accuracies_without_labels():
    rng = random.Random(1)
    accuracies = (0.95, 0.85, 0.75, 0.6, 0.9)
    pattern_counts = Counter()
    for _ in range(30_000):
        true_label = 1 if rng.random() < 0.7 else -1
        votes = (
            true_label if rng.random() < accuracy else -true_label
            for accuracy in accuracies
        )
        pattern_counts[tuple(vote * (rng.random() < 0.8) for vote in votes)] += 1
    model = fit_label_model(pattern_counts, len(accuracies))
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert model.accuracies() == pytest.approx(accuracies, abs=0.02)
    # A low-accuracy negative vote is outweighed; all-must-pass filtering would drop the document.
    assert model.posterior((1, 0, 0, -1, 0)) > 0.9
    assert model.posterior((-1, 0, 0, 1, 0)) < 0.3


@pytest.mark.parametrize("n_junk", [0, 4])
def test_prose_passes_quality_filter_with_or_without_junk_in_corpus(spark, n_junk):
    sampled_words = words(80, 0)
    junk = [
        " | ".join(sampled_words),
        "!! ".join(sampled_words).upper(),
        "$$$ ".join(sampled_words),
        "buy " * 80,
    ][:n_junk]
    texts = junk + [prose(40 + 5 * seed, seed) for seed in range(30)]
    scored_df, _ = score_quality(documents(spark, texts))
    predictions = {
        doc_id: quality >= 0.5
        for doc_id, quality in collect_by_id(scored_df, "quality").items()
    }
    assert predictions == {doc_id: doc_id >= n_junk for doc_id in range(len(texts))}


def test_metrics_plan_has_no_python_udf_or_shuffle(spark, sample_dir):
    docs_df = queries.load(spark, sample_dir, "documents")
    plan = get_physical_plan(
        docs_df.select(expand_struct(measures(sanitize_text("text"))))
    )
    assert not any(node in plan for node in ("Python", "Arrow", "Exchange"))


def test_rejects_too_many_rules(spark):
    with pytest.raises(ValueError, match="rules"):
        score_quality(documents(spark, []), [LabelingRule("any", "true")] * 11)

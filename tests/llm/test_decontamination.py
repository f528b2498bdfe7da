"""Test benchmark overlap detection against a brute-force lookup of every window."""

import hashlib
import random

import pytest

from barwright.llm import decontamination, queries
from barwright.llm.decontamination import drop_contaminated, find_contamination
from tests.llm import plain
from tests.llm.samples import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    words,
)
from tests.support import frame, read_table_rows, values

ITEM_SCHEMA = "item_id long, text string"


def check(spark, texts, items, window=10, ngram_size=7):
    overlap_df = find_contamination(
        documents(spark, texts), frame(spark, ITEM_SCHEMA, items), window, ngram_size
    )
    result = collect_by_id(overlap_df, "n_words", "n_hit", "item_ids")
    assert result == plain.benchmark_overlap(dict(enumerate(texts)), items, window)
    return result


def test_benchmark_overlap_matches_reference_on_sample_data(
    spark, sample_dir, sample_texts
):
    items = values(read_table_rows(sample_dir, "benchmark"), "item_id", "text")
    expected = {
        doc_id: (
            n_words,
            n_hit,
            len(ids),
            hashlib.sha256(",".join(ids).encode()).hexdigest(),
            n_hit > 0,
        )
        for doc_id, (n_words, n_hit, ids) in plain.benchmark_overlap(
            sample_texts, items
        ).items()
    }
    result_df = queries.benchmark_overlap(spark, sample_dir)
    assert collect_by_id(result_df, *result_df.columns[1:]) == expected
    assert any(row[-1] for row in expected.values())


def test_matches_every_full_window_and_ignores_shorter_overlaps(spark):
    item, filler = words(40, 1), words(5, 2, "or")
    texts = [
        " ".join(
            filler * (start % 2) + item[start : start + size] + filler * (start % 3)
        )
        for size in (10, 9)
        for start in range(31)
    ]
    result = check(spark, texts, [(1, " ".join(item))])
    assert [result[doc_id][1] for doc_id in range(62)] == [10] * 31 + [0] * 31


def test_merges_matches_into_word_spans(spark):
    item, filler = words(40, 1), words(5, 2, "or")
    texts = [" ".join(filler + item[:25] + item[30:] + filler + item[3:15]), "nothing"]
    overlap_df = find_contamination(
        documents(spark, texts), frame(spark, ITEM_SCHEMA, [(1, " ".join(item))])
    )
    assert collect_by_id(overlap_df, "spans") == {
        0: [{"start": 5, "end": 40}, {"start": 45, "end": 57}],
        1: [],
    }


def test_handles_edge_case_texts_and_benchmark_items(spark):
    quote = words(12, 1)
    items = [
        *((item_id, " ".join(quote)) for item_id in (10, 9, 9)),
        (None, "two words"),
        (2, "one"),
        (3, "École"),
        (4, "ha " * 11),
        (5, None),
        (6, "?!"),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        " ".join(words(80_000, 3)) + " " + ",\n".join(quote).upper(),
    ]
    assert check(spark, texts, items)[len(texts) - 1] == (80_012, 12, ["10", "9"])


@pytest.mark.parametrize(("window", "gram"), [(10, 7), (6, 2), (4, 9)])
def test_handles_ties_in_small_vocabulary_texts(spark, window, gram):
    rng = random.Random(window)
    items = [
        (n, " ".join(rng.choices("ab", k=size)))
        for n, size in enumerate((5, 8, 9, 14, 30))
    ]
    texts = [" ".join(rng.choices("aabbc", k=size)) for size in range(120)]
    check(spark, texts, items, window, gram)


def test_saturated_prefilter_does_not_change_results(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "SIEVE_WORDS", 1)
    item = words(2000, 1)
    check(
        spark, [" ".join(words(300, 2) + item[50:70]), "other"], [(1, " ".join(item))]
    )


def test_empty_benchmark_has_no_matches(spark):
    check(spark, ["some words", None], [])


def test_drops_contaminated_rows_by_text_regardless_of_id(spark):
    quote = " ".join(words(10, 1))
    rows = [
        (1, quote),
        (1, "clean"),
        (None, quote),
        (None, "clean"),
        (2, None),
        (2, None),
    ]
    clean_df = drop_contaminated(
        frame(spark, DOCUMENT_SCHEMA, rows), frame(spark, ITEM_SCHEMA, [(1, quote)])
    )
    assert values(clean_df, "doc_id", "text") == [
        (None, "clean"),
        (1, "clean"),
        (2, None),
        (2, None),
    ]

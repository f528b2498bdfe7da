"""Test cross-parsing against naive substring search, and language ID accuracy on held-out data."""

import zlib

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from barwright.llm import language, queries
from tests.llm.samples import (
    DOCUMENT_SCHEMA,
    SYLLABLES,
    collect_by_id,
    documents,
    prose,
)
from tests.support import frame, save, values


@pytest.fixture(scope="module")
def model(spark):
    labelled_rows = [
        (n, prose(60, n, lang), lang) for n in range(20) for lang in SYLLABLES
    ]
    invalid_rows = [(None, None, "xx"), (1, "123", "xx"), (2, prose(50, 1), None)]
    return language.fit_languages(
        frame(spark, DOCUMENT_SCHEMA, labelled_rows + invalid_rows), sample_bytes=4000
    )


def greedy_phrases(sample, text):
    n_phrases = 0
    while text:
        size = 1
        while size < len(text) and text[: size + 1] in sample:
            size += 1
        n_phrases, text = n_phrases + 1, text[size:]
    return n_phrases


@settings(deadline=None, max_examples=60)
@given(st.text("abé", min_size=1, max_size=60), st.text("abcé", max_size=60))
def test_suffix_automaton_agrees_with_greedy_longest_match(sample, text):
    texts = [text, "", text * 30, sample]
    counts = language.count_phrases(
        [language.build_suffix_automaton(sample.encode())], pa.array(texts)
    )
    assert counts[0].tolist() == [
        greedy_phrases(sample.encode(), t.encode()) for t in texts
    ]


@pytest.mark.parametrize("sample", ["a" * 7, "ab" * 400, prose(600, 1)], ids=len)
def test_phrases_cross_lane_boundaries_but_not_text_boundaries(sample):
    sizes = [
        language.LANE_BYTES * n_lanes + delta
        for n_lanes in (1, 2, 9)
        for delta in (-1, 0, 1)
    ]
    texts = [(sample * 700)[:size] for size in sizes]
    counts = language.count_phrases(
        [language.build_suffix_automaton(sample.encode())], pa.array(texts)
    )
    assert counts[0].tolist() == [
        greedy_phrases(sample.encode(), t.encode()) for t in texts
    ]


def test_accuracy_on_held_out_sample_documents(spark, sample_dir, sample_docs):
    result = collect_by_id(
        queries.language_id(spark, sample_dir), "held_out", "lang_pred", "score"
    )
    held_out = [
        row for row in sample_docs if zlib.crc32(str(row["doc_id"]).encode()) % 3 == 1
    ]
    assert {doc_id for doc_id, row in result.items() if row[0]} == {
        row["doc_id"] for row in held_out
    }
    assert sum(
        result[row["doc_id"]][1] == row["lang"] for row in held_out
    ) >= 0.98 * len(held_out)
    assert all(0 <= score <= 1 for _, _, score in result.values())


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    labels = {
        n: "leak" if zlib.crc32(str(n).encode()) % 3 == 1 else "ka" for n in range(12)
    }
    rows = [
        (n, prose(30, n, "or" if labels[n] == "leak" else "ka"), labels[n])
        for n in labels
    ]
    save(spark, DOCUMENT_SCHEMA, rows, tmp_path / "documents.parquet")
    assert set(values(queries.language_id(spark, str(tmp_path)), "lang_pred")) == {
        ("ka",)
    }


def test_model_respects_sample_size_limit_and_ignores_invalid_rows(model):
    assert model.keys() == SYLLABLES.keys()
    assert all(3000 < automaton.sample_bytes <= 4000 for automaton in model.values())


def test_prediction_uses_full_text_and_is_undetermined_without_letters(spark, model):
    cases = {
        None: "und",
        "": "und",
        "12 + 3 = 15 👍": "und",
        prose(10, 90, "жи"): "жи",
        "!! ".join(prose(30, 91, "or").upper().split()): "or",
        prose(20_000, 92, "or") + prose(40_000, 93, "ka"): "ka",
    }
    predictions_df = language.identify_languages(
        documents(spark, list(cases), lang="or"), model
    )
    result = collect_by_id(predictions_df, "lang_pred", "score")
    assert [result[doc_id][0] for doc_id in range(len(cases))] == list(cases.values())
    assert all(
        score == 0 if lang == "und" else score > 0.99 for lang, score in result.values()
    )


def test_ties_resolve_to_first_label_in_sort_order(spark, model):
    tied_model = {"b": model["ka"], "a": model["ka"]}
    predictions_df = language.identify_languages(
        documents(spark, [prose(10, 1)]), tied_model
    )
    assert values(predictions_df, "lang_pred", "score") == [("a", pytest.approx(0.5))]


@pytest.mark.parametrize("known", [["ka"], list(SYLLABLES)])
def test_filters_out_unknown_languages(spark, model, known):
    docs_df = documents(spark, [prose(30, 94), "日本語のテキストです" * 40, None])
    filtered_df = language.filter_known_languages(
        docs_df, {lang: model[lang] for lang in known}
    )
    assert filtered_df.columns == docs_df.columns
    assert values(filtered_df, "doc_id") == [(0,)]


@pytest.mark.parametrize("size", [60, 5000])
def test_filters_out_unknown_language_in_known_script(spark, model, size):
    # Reversing a synthetic language produces a different language with the same alphabet.
    unknown_text = prose(size, 95, "or")[::-1]
    mixed_text = f"{prose(size, 96, 'or')} {prose(size, 97, 'ka')}"
    docs_df = documents(
        spark,
        [unknown_text, mixed_text, *(prose(size, 98, lang) for lang in SYLLABLES)],
    )
    assert collect_by_id(
        language.filter_known_languages(docs_df, model), "text"
    ).keys() == {1, 2, 3, 4}

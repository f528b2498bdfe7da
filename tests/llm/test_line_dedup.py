"""Test deduplication of repeated line sequences against a sequential single-pass reference."""

import random

from barwright.llm import queries
from barwright.llm.line_dedup import dedup_lines
from tests.llm import plain
from tests.llm.samples import DOCUMENT_SCHEMA, EDGE_CASE_TEXTS, collect_by_id, documents
from tests.support import frame, values

RESULT_COLUMNS = ("text", "n_lines", "n_removed_lines")


def test_line_dedup_matches_reference_on_sample_data(spark, sample_dir, sample_texts):
    result = collect_by_id(queries.line_dedup(spark, sample_dir), *RESULT_COLUMNS)
    assert result == plain.deduplicate_lines(sample_texts)
    assert any(n_removed for _, _, n_removed in result.values())


def test_removes_repeated_three_line_windows(spark):
    texts = [
        "a\nb\nc\nd",
        "x\n a\n\nb\r\nc\nd\ny",
        "a\nb",
        "a\nb\nc\nd",
        "p\nq\nr\nz\np\nq\nr",
    ]
    assert collect_by_id(dedup_lines(documents(spark, texts)), *RESULT_COLUMNS) == {
        0: ("a\nb\nc\nd", 4, 0),
        1: ("x\ny", 7, 5),
        2: ("a\nb", 2, 0),
        3: ("", 4, 4),
        4: ("p\nq\nr\nz", 7, 3),
    }


def test_handles_edge_case_long_and_repetitive_texts(spark):
    rng = random.Random(1)
    random_texts = [
        "\n".join(rng.choices([*"abcdefg", "", " a"], k=size)) for size in range(60)
    ]
    long_text = "\n".join(str(rng.randrange(60)) for _ in range(60_000))
    texts = dict(enumerate([*EDGE_CASE_TEXTS, "same\n" * 9, *random_texts, long_text]))
    assert collect_by_id(
        dedup_lines(documents(spark, texts)), *RESULT_COLUMNS
    ) == plain.deduplicate_lines(texts)


def test_duplicate_rows_count_as_one_document_and_null_ids_sort_last(spark):
    text = "a\nb\nc"
    docs_df = frame(
        spark,
        DOCUMENT_SCHEMA,
        [(None, text), (7, text), (7, text), (8, text), (8, text)],
    )
    expected = [(None, ""), (7, text), (7, text), (8, ""), (8, "")]
    assert values(dedup_lines(docs_df), "doc_id", "text") == expected

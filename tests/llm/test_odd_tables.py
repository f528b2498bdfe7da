"""Test queries and pipeline stages on nulls, duplicate rows, conflicting columns and empty input."""

import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql.functions import lit, unhex

import corpus_pipeline
from barwright.llm import frames, queries
from barwright.llm.__main__ import main
from barwright.sources import files
from tests.llm.samples import DOCUMENT_SCHEMA, collect_by_id, documents, prose
from tests.support import get_physical_plan, collect_records, save, values

QUERIES = [
    queries.token_counts,
    queries.personal_data,
    queries.quality_rules,
    queries.near_duplicates,
    queries.language_id,
    queries.benchmark_overlap,
    queries.sentence_pieces,
    queries.line_dedup,
    queries.language_model_scores,
    queries.page_texts,
]
CONFLICTING_COLUMNS = (
    "n_tokens N_Words n_lines n_removed_lines spans score ids row keys document turn identified"
    " hash held_out count root leader votes a.b"
).split()
ROWS = [
    (1, prose(80, 1), "ka", None, None),
    (1, prose(80, 1), "ka", None, None),
    (2, prose(80, 2), None, "s", 5),
    (None, prose(80, 3), "ka", "s", 5),
    (4, None, "ka", "s", 5),
    (5, "", "ka", "s", 5),
    (None, None, None, None, None),
]


def dataset(spark, data_dir, rows):
    extra_fields = "".join(f", `{name}` string" for name in CONFLICTING_COLUMNS)
    pages = [
        (doc_id, source, text and f"<p>{text}", *CONFLICTING_COLUMNS)
        for doc_id, text, _, source, _ in rows
    ]
    items = [(1, None, *CONFLICTING_COLUMNS), (None, "nowhere", *CONFLICTING_COLUMNS)][
        : len(rows)
    ]
    docs = [(*row, *CONFLICTING_COLUMNS) for row in rows]
    save(spark, DOCUMENT_SCHEMA + extra_fields, docs, data_dir / "documents.parquet")
    save(
        spark,
        f"item_id long, text string{extra_fields}",
        items,
        data_dir / "benchmark.parquet",
    )
    page_schema = (
        f"page_id long, url string, html string{extra_fields}, text int, n_chars string"
    )
    save(spark, page_schema, pages, data_dir / "pages.parquet")
    return str(data_dir)


@pytest.fixture(scope="module")
def awkward_dir(spark, tmp_path_factory):
    return dataset(spark, tmp_path_factory.mktemp("awkward"), ROWS)


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    return dataset(spark, tmp_path_factory.mktemp("empty"), [])


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_query_returns_one_row_per_input_row(spark, awkward_dir, empty_dir, query):
    result_df = query(spark, awkward_dir)
    empty_df = query(spark, empty_dir)
    id_column = result_df.columns[0]
    rows = collect_records(result_df)
    assert values(rows, id_column) == [(None,), (None,), (1,), (1,), (2,), (4,), (5,)]
    first, duplicate = (row for row in rows if row[id_column] == 1)
    assert first == duplicate
    assert not any(
        value in CONFLICTING_COLUMNS for row in rows for value in row.values()
    )
    assert empty_df.dtypes == result_df.dtypes
    assert collect_records(empty_df) == []


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("language_id", [None, 1, 1, 2]),
        ("line_dedup", [None, None, 1, 1, 2, 4, 5]),
        ("near_dedup", [None, None, 1, 2, 4, 5]),
        ("decontamination", [None, None, 1, 1, 2, 4, 5]),
        ("sentence_pieces", [None, None, 1, 1, 2, 4, 5]),
    ],
)
def test_stage_preserves_extra_columns(spark, awkward_dir, name, kept):
    docs_df = queries.load(spark, awkward_dir, "documents")
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs_df, awkward_dir)
    rows = collect_records(result_df)
    assert values(rows, "doc_id", "a.b", "row") == [
        (doc_id, "a.b", "row") for doc_id in kept
    ]
    if name != "sentence_pieces":
        input_rows = collect_records(docs_df)
        assert result_df.dtypes == docs_df.dtypes
        assert all(row in input_rows for row in rows)


def test_pipeline_handles_empty_input(spark, empty_dir):
    assert collect_records(corpus_pipeline.run(spark, empty_dir)) == []


def test_slices_cover_each_value_once_and_stay_near_size_limit(monkeypatch):
    monkeypatch.setattr(frames, "SLICE_BYTES", 2000)
    texts = ["x" * (n * 37 % 500) for n in range(200)] + ["y" * 9000, ""]
    chunks = [chunk.to_pylist() for chunk in frames.iter_slices(pa.array(texts))]
    assert sum(chunks, []) == texts
    assert all(sum(map(len, chunk[1:])) <= 2000 for chunk in chunks)


def test_arrow_columns_align_with_input_rows_and_are_computed_once(spark, monkeypatch):
    monkeypatch.setattr(frames, "SLICE_BYTES", 1000)
    docs_df = documents(spark, ["x" * size for size in range(300)])
    lengths_df = frames.with_arrow_columns(
        docs_df,
        frames.sanitize_text("text"),
        "n_chars long",
        lambda texts: [pc.utf8_length(texts)],
    ).where("n_chars > 0")
    assert get_physical_plan(lengths_df).count("ArrowEvalPython") == 1
    assert collect_by_id(lengths_df, "n_chars") == {
        size: size for size in range(1, 300)
    }


def test_materialized_result_is_readable_after_intermediate_tables_are_deleted(spark):
    intermediate_dfs = []

    def compute():
        intermediate_dfs.append(frames.stored(spark.range(3), "step"))
        return intermediate_dfs[0].where("id > 0")

    assert values(frames.materialize_with_cleanup(spark, "result", compute), "id") == [
        (1,),
        (2,),
    ]
    assert not any(
        files.exists(spark, path) for path in intermediate_dfs[0].inputFiles()
    )


def test_sanitize_text_replaces_invalid_utf8(spark):
    # Deliberately invalid UTF-8, constructed for this test.
    docs_df = spark.range(1).select(unhex(lit("61FF62")).cast("string").alias("text"))
    assert docs_df.select(frames.sanitize_text("text")).first()[0] == "a�b"


def test_cli_writes_query_result(spark, awkward_dir, tmp_path):
    main(["token_counts", awkward_dir, f"{tmp_path}/counts"])
    assert spark.read.parquet(f"{tmp_path}/counts").count() == len(ROWS)

"""Tests for the corpus pipeline, using injected bad records and brute-force references per stage."""

import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from barwright.llm import queries
from barwright.llm.frames import stored
from tests.llm import plain
from tests.llm.samples import DOCUMENT_SCHEMA, collect_by_id, prose, words
from tests.support import save, read_table_rows, values


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        model_file=queries.resolve_tokenizer_path(queries.PIECE_MODEL)
    )


def test_each_stage_removes_only_injected_bad_data(spark, tmp_path, library):
    one_line = " ".join(words(200, 50))
    benchmark_text = " ".join(words(12, 51))
    unique_text = prose(80, 52)
    clean = {n: prose(100, n, "or" if n % 2 else "ka") for n in range(8)} | {
        8: one_line
    }
    injected = {
        20: None,
        22: "12345 67890",
        24: clean[0],
        26: f"{clean[2]}\n{unique_text}",
        28: f"{one_line} more",
        30: f"{prose(60, 53)} {benchmark_text}",
    }
    rows = [
        (n, text, "or" if n % 2 else "ka", "s", 0)
        for n, text in (clean | injected).items()
    ]
    save(spark, DOCUMENT_SCHEMA, rows, tmp_path / "documents.parquet")
    save(
        spark,
        "item_id long, text string",
        [(1, benchmark_text)],
        tmp_path / "benchmark.parquet",
    )
    result = collect_by_id(corpus_pipeline.run(spark, str(tmp_path)), "ids", "n_chars")
    expected = {doc_id: (library.encode(text), 0) for doc_id, text in clean.items()}
    assert result == expected | {26: (library.encode(unique_text), len(unique_text))}


def test_each_stage_matches_reference_on_upstream_sample_output(
    spark, sample_dir, sample_texts, library
):
    docs_df = queries.load(spark, sample_dir, "documents")
    schema, stage_outputs = docs_df.schema, []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = stored(stage(spark, docs_df, sample_dir), name)
        assert docs_df.schema == schema
        stage_outputs.append(collect_by_id(docs_df, "text"))
    identified, line_deduped, doc_deduped, decontaminated = stage_outputs

    assert identified.items() <= sample_texts.items()
    assert all(
        len(sample_texts[doc_id].split()) < 10
        for doc_id in sample_texts.keys() - identified
    )
    lines = plain.deduplicate_lines(identified)
    assert line_deduped == {
        doc_id: text for doc_id, (text, _, _) in lines.items() if text.strip()
    }
    groups = plain.near_duplicate_groups(line_deduped, 80)
    assert doc_deduped == {
        doc_id: text
        for doc_id, text in line_deduped.items()
        if groups[doc_id][1] == doc_id
    }
    benchmark_items = values(
        read_table_rows(sample_dir, "benchmark"), "item_id", "text"
    )
    overlap = plain.benchmark_overlap(doc_deduped, benchmark_items)
    assert decontaminated == {
        doc_id: text for doc_id, text in doc_deduped.items() if not overlap[doc_id][1]
    }
    encoded_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, sample_dir)
    assert collect_by_id(encoded_df, "ids") == {
        doc_id: library.encode(text) for doc_id, text in decontaminated.items()
    }

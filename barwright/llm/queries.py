"""Queries that run each text operator over its full input table in a dataset directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    expr,
    length,
    sha2,
    size,
    transform,
)

from barwright.llm.class_model import fit_class_model, score_texts
from barwright.llm.decontamination import find_contamination
from barwright.llm.html_text import extract_main_text
from barwright.llm.language import fit_languages, identify_languages
from barwright.llm.line_dedup import dedup_lines
from barwright.llm.near_duplicates import SimilarityConfig, group_near_duplicates
from barwright.llm.personal_data import (
    PATTERNS,
    find_personal_data,
    fit_tagger_without_labels,
)
from barwright.llm.pieces import encode
from barwright.llm.quality import score_quality
from barwright.llm.token_counts import count_tokens
from barwright.sources.frames import require

BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"
CONTEXT_TOKENS = 1024


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a dataset table: ``documents``, ``benchmark`` or ``pages``."""
    path = f"{data_dir}/{name}.parquet"
    require(spark, path, f"table {name}")
    return spark.read.parquet(path)


def resolve_tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path to a tokenizer file in ``directory``, which defaults to $TOKENIZER_DIR."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise RuntimeError(f"set TOKENIZER_DIR to the folder that holds {filename}")
    return os.path.join(directory, filename)


def held_out(n_folds: int, fold: int) -> Column:
    """Return a predicate for ``fold``, assigned by CRC-32 of ``doc_id``. Null ids never match."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document and flag those that exceed the context window."""
    counts_df = count_tokens(
        load(spark, data_dir, "documents"), resolve_tokenizer_path(BYTE_TOKENIZER)
    )
    over_limit = col("n_tokens") > CONTEXT_TOKENS
    return counts_df.select(
        "doc_id", "n_bytes", "n_tokens", over_limit.alias("over_limit")
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the regex-detected spans."""
    docs = load(spark, data_dir, "documents")

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(parts, ",")

    return find_personal_data(docs, fit_tagger_without_labels(docs)).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERNS
        ),
        sha2(format_spans(filter_spans(*PATTERNS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute text metrics and flag documents that pass length, repetition and quality checks."""
    scored_df, _ = score_quality(load(spark, data_dir, "documents"))
    base_failed = expr("n_words < 20 OR 100 * n_repeat_words > 30 * n_words")
    return scored_df.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        base_failed.alias("base_failed"),
        (~base_failed & (col("quality") >= 0.5)).alias("kept"),
        "quality",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates at 85% shingle similarity and flag the document to keep per group."""
    groups_df = group_near_duplicates(
        load(spark, data_dir, "documents"), SimilarityConfig(percent=85)
    )
    return groups_df.withColumn("kept", col("doc_id").eqNullSafe(col("component_id")))


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on two of three folds."""
    docs = load(spark, data_dir, "documents").withColumn("held_out", held_out(3, 1))
    model = fit_languages(docs.where(~col("held_out")))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure benchmark contamination per document, with a digest of the matched item ids."""
    docs, benchmark = (
        load(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def sentence_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document with SentencePiece and flag whether it round-trips."""
    encoded_df = encode(
        load(spark, data_dir, "documents"), resolve_tokenizer_path(PIECE_MODEL)
    )
    return encoded_df.select("doc_id", "ids", "n_tokens", "round_trip")


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate three-line spans across the corpus, keeping the first occurrence."""
    deduped_df = dedup_lines(load(spark, data_dir, "documents"))
    return deduped_df.select("doc_id", "text", "n_lines", "n_removed_lines")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a class-based LM fit on six of seven folds."""
    docs = load(spark, data_dir, "documents").withColumn("held_out", held_out(7, 2))
    model = fit_class_model(docs.where(~col("held_out")))
    return score_texts(docs, model, keys=["doc_id", "held_out"])


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = extract_main_text(load(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )

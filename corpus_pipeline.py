"""Five-stage pipeline that turns raw documents into token ids for training.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the dataset directory, and processes
the full output of the previous stage. All but the last preserve their input columns. Any column
may be null, extra columns pass through, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from barwright.llm.decontamination import drop_contaminated
from barwright.llm.frames import others, materialize_with_cleanup
from barwright.llm.language import fit_languages, filter_known_languages
from barwright.llm.line_dedup import dedup_lines
from barwright.llm.near_duplicates import drop_near_duplicates
from barwright.llm.pieces import encode
from barwright.llm.queries import PIECE_MODEL, load, resolve_tokenizer_path


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents confidently identified as one of the languages in the ``lang`` column.

    Drops texts that are null, contain no letters, have no single best match or are far from every
    language. If no row is labelled, no language is known and all documents are dropped.
    """
    return filter_known_languages(docs, fit_languages(docs))


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove repeated three-line spans, update ``n_chars``, and drop documents left blank.

    A document with no lines removed is returned unchanged, even if its text is null or empty.
    """
    metadata = struct(*others(docs, ["text"])).alias("rest")
    is_unchanged = col("n_removed_lines") == 0
    text = col("text")
    deduped = dedup_lines(docs.select("doc_id", text, metadata)).where(
        is_unchanged | text.rlike(r"\S")
    )
    n_chars = when(is_unchanged, col("rest.n_chars")).otherwise(length(text))
    updates = {"text": text, "n_chars": n_chars}
    return deduped.select(
        [updates.get(name, deduped.rest[name]).alias(name) for name in docs.columns]
    )


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document, the smallest id, per cluster at 80% five-word shingle similarity."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram, or an entire short item, with the benchmark."""
    return drop_contaminated(docs, load(spark, sf_dir, "benchmark"))


def sentence_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its SentencePiece ids, token count and round-trip flag."""
    return encode(docs, resolve_tokenizer_path(PIECE_MODEL)).drop("text")


STAGES = [
    ("language_id", language_id),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("sentence_pieces", sentence_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the dataset's documents.

    Each stage's output is materialized to shared storage and deleted once the next stage completes.
    """

    def run_stages(count: int) -> DataFrame:
        if count == 0:
            return load(spark, sf_dir, "documents")
        name, stage = STAGES[count - 1]
        return materialize_with_cleanup(
            spark, name, lambda: stage(spark, run_stages(count - 1), sf_dir)
        )

    return run_stages(len(STAGES))

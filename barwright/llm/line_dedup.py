"""Corpus-wide deduplication of repeated line sequences."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    array_prepend,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    crc32,
    flatten,
    greatest,
    inline,
    lit,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from barwright.llm.frames import (
    expand_struct,
    named,
    evaluate_once,
    others,
    unused_column_name,
    stored,
)

PADDING = " \t\x0b\x0c\r"


def dedup_lines(docs: DataFrame, window_lines: int = 3) -> DataFrame:
    """Remove from ``text`` every line covered by a duplicate of an earlier window of lines.

    A window is ``window_lines`` consecutive non-blank lines, trimmed and compared by a 96-bit hash.
    The first occurrence, ordered by ``doc_id`` (nulls last) and then position, is kept except where
    a duplicate window overlaps it. Blank lines inside a removed window are removed too. Adds
    ``n_lines`` and ``n_removed_lines``, replacing columns of those names; others pass through.

    The row count is preserved, including for empty input. Text with too few lines is unchanged,
    null text stays null with zero lines, and text that loses every line becomes empty. Rows with
    the same id and text count as one document and get the same result; other rows that share an id
    are ordered by text hash.

    Only hashes and positions are grouped, after a partial aggregation, and the subsequent join is
    eligible for Spark's skew join optimization when one window is very common.
    """
    windows = stored(
        docs.select(
            _document_key().alias("document"), inline(_hash_line_windows(window_lines))
        ),
        "windows",
    )
    occurrence_key = struct(
        col("document.id").isNull().alias("unnamed"), "document", "first"
    )
    duplicate_windows = (
        windows.groupBy("hash", "check")
        .agg(F.min(occurrence_key).alias("original"), count("*").alias("occurrences"))
        .where(col("occurrences") > 1)
    )
    duplicate_spans = (
        windows.join(stored(duplicate_windows, "repeated-windows"), ["hash", "check"])
        .where(occurrence_key != col("original"))
        .groupBy("document")
        .agg(sort_array(collect_set(struct("first", "last"))).alias("spans"))
    )
    document_col = unused_column_name(docs, "document")
    spans_col = unused_column_name(docs, "spans")
    # Spans grow with the corpus, so never broadcast them. A shuffle hash join avoids sorting texts.
    spans_to_remove = (
        stored(duplicate_spans, "covered-lines")
        .toDF(document_col, spans_col)
        .hint("shuffle_hash")
    )
    return docs.join(
        spans_to_remove, _document_key() == col(document_col), "left"
    ).select(
        *others(docs, ["text", "n_lines", "n_removed_lines"]),
        expand_struct(
            evaluate_once(
                _split_lines(), lambda lines: _remove_spans(lines, col(spans_col))
            )
        ),
    )


def _text_column() -> Column:
    return named("text").cast("string")


def _split_lines() -> Column:
    return split(_text_column(), "\n")


def _document_key() -> Column:
    return struct(
        named("doc_id").alias("id"), xxhash64(_text_column()).alias("text_hash")
    )


def _hash_line_windows(size: int) -> Column:
    """Return each window's two hashes and the positions of its first and last lines."""
    indexed_lines = transform(
        _split_lines(),
        lambda line, i: struct(btrim(line, lit(PADDING)).alias("line"), i.alias("at")),
    )

    def hash_window(window: Column) -> Column:
        content = array_join(window["line"], "\n")
        return struct(
            xxhash64(content).alias("hash"),
            crc32(content).alias("check"),
            window[0]["at"].alias("first"),
            window[size - 1]["at"].alias("last"),
        )

    def build_windows(lines: Column) -> Column:
        starts = F.slice(lines, 1, greatest(F.size(lines) - size + 1, lit(0)))
        return transform(
            starts, lambda _, i: evaluate_once(F.slice(lines, i + 1, size), hash_window)
        )

    return evaluate_once(
        F.filter(indexed_lines, lambda entry: entry["line"] != ""), build_windows
    )


def _remove_spans(lines: Column, spans: Column) -> Column:
    """Remove the sorted, possibly overlapping ``spans`` and return the text and line counts."""
    line_count = coalesce(array_size(lines), lit(0))
    gaps = zip_with(
        array_prepend(spans["last"], -1),
        array_append(spans["first"], line_count),
        lambda last, first: F.slice(
            lines, last + 2, greatest(first - last - 1, lit(0))
        ),
    )
    return evaluate_once(
        when(spans.isNotNull(), flatten(gaps)),
        lambda remaining_lines: struct(
            coalesce(array_join(remaining_lines, "\n"), _text_column()).alias("text"),
            line_count.cast("long").alias("n_lines"),
            coalesce(line_count - array_size(remaining_lines), lit(0))
            .cast("long")
            .alias("n_removed_lines"),
        ),
    )

"""Benchmark contamination detection using winnowing (Schleimer, Wilkerson and Aiken, 2003).

In each window of words, only the k-gram with the smallest hash is kept as a fingerprint. Two texts
that share a window select the same k-gram, so joining on fingerprints finds every shared window.
Each candidate match is then verified and extended by comparing the actual words, so hash
collisions cannot affect the result.
"""

from collections.abc import Iterable, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_position,
    coalesce,
    col,
    collect_set,
    expr,
    get,
    inline,
    lit,
    monotonically_increasing_id,
    shiftright,
    size,
    sort_array,
    struct,
    xxhash64,
    zip_with,
)

from barwright.llm.frames import (
    with_arrow_columns,
    to_list_array,
    named,
    evaluate_once,
    unused_column_name,
    stored,
    sanitize_text,
)
from barwright.llm.words import (
    NOT_ALPHANUMERIC,
    Words,
    concat_ranges,
    hash_ngrams,
    mix64,
    split_words,
)
from barwright.operators.keyed import skew_aware_join

# Size in 64-bit words of the bitmap of benchmark fingerprints, which tasks use to prefilter corpus
# fingerprints. A larger benchmark raises the false positive rate but does not affect correctness.
SIEVE_WORDS = 1 << 20

FINGERPRINTS_SCHEMA = """n_words long, fingerprints array<struct<
    hash: long, span: int, at: int, before: array<string>, gram: array<string>, after: array<string>
>>"""


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    gram_words: int = 7,
    keys: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return ``keys``, ``n_words``, ``n_hit``, ``spans`` and ``item_ids`` for each row of ``docs``.

    Texts are split on ASCII punctuation, whitespace and control characters, and A-Z is lowercased.
    A window is ``window_words`` consecutive words of a benchmark item (``item_id``, ``text``), or
    all words of a shorter item. ``n_hit`` counts the words covered by a matching window; ``spans``
    holds their zero-based, end-exclusive word ranges. ``item_ids`` lists the matched items as
    sorted strings. ``gram_words`` only trades off fingerprint count against false candidates.

    Null and empty texts in either input have no words, and long texts are not truncated. An item
    with a null ID is matched but omitted from ``item_ids``. Duplicate rows each get a result, an
    empty benchmark matches nothing, and empty ``docs`` gives empty output. Columns other than
    ``keys`` and ``text`` are ignored.

    The corpus is read once, and its texts are never shuffled.
    """
    item_fingerprints = with_arrow_columns(
        benchmark.select(named("item_id").cast("string").alias("item_id"), "text"),
        sanitize_text("text"),
        FINGERPRINTS_SCHEMA,
        partial(_item_fingerprints, window_words, gram_words),
    )
    item_fingerprints = stored(
        item_fingerprints.select("item_id", inline("fingerprints")),
        "benchmark-fingerprints",
    )
    window_sizes = sorted(
        row.span for row in item_fingerprints.select("span").distinct().collect()
    )
    doc_fingerprints = with_arrow_columns(
        docs.select(struct(*map(named, keys)).alias("keys"), "text"),
        sanitize_text("text"),
        FINGERPRINTS_SCHEMA,
        partial(
            _corpus_fingerprints,
            window_sizes or [window_words],
            gram_words,
            _build_prefilter(item_fingerprints),
        ),
    )
    doc_fingerprints = stored(
        doc_fingerprints.drop("text").withColumn("row", monotonically_increasing_id()),
        "fingerprints",
    )
    matches = (
        _extend_matches(
            doc_fingerprints.select("row", inline("fingerprints")), item_fingerprints
        )
        .groupBy("row")
        .agg(
            collect_set(struct("start", "end")).alias("hits"),
            sort_array(collect_set("item_id")).alias("item_ids"),
        )
    )
    spans = _merged(coalesce("hits", array()))
    n_hit = aggregate(
        "spans", lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )
    with_spans = doc_fingerprints.join(matches, "row", "left").withColumn(
        "spans", spans
    )
    return with_spans.select(
        "keys.*",
        "n_words",
        n_hit.alias("n_hit"),
        "spans",
        coalesce("item_ids", array().cast("array<string>")).alias("item_ids"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10
) -> DataFrame:
    """Drop rows in which ``find_contamination`` finds a match; other rows are unchanged."""
    key_col = unused_column_name(docs, "document")
    join_key = struct(named("doc_id").alias("id"), xxhash64("text").alias("text_hash"))
    keyed_docs = docs.withColumn(key_col, join_key)
    overlap = find_contamination(keyed_docs, benchmark, window_words, keys=[key_col])
    contaminated_keys = overlap.where(col("n_hit") > 0).select(key_col).distinct()
    return skew_aware_join(keyed_docs, contaminated_keys, [key_col], "left_anti").drop(
        key_col
    )


def winnow(
    gram_hashes: np.ndarray, window_starts: np.ndarray, width: int
) -> np.ndarray:
    """Return the distinct positions of the leftmost minimum in each window of ``width`` hashes."""
    n_windows = max(len(gram_hashes) - width + 1, 0)
    min_hashes = gram_hashes[:n_windows]
    offsets = np.zeros(n_windows, np.int32)
    for offset in range(1, width):
        candidates = gram_hashes[offset : offset + n_windows]
        offsets = np.maximum(offsets, (candidates < min_hashes) * np.int32(offset))
        min_hashes = np.minimum(min_hashes, candidates)
    is_selected = np.zeros(len(gram_hashes), np.bool_)
    is_selected[window_starts + offsets[window_starts]] = True
    return np.flatnonzero(is_selected)


def _item_fingerprints(window_words: int, gram_words: int, texts: pa.Array) -> tuple:
    words = split_words(texts, NOT_ALPHANUMERIC)
    window_sizes = np.minimum(np.diff(words.bounds), window_words)
    window_masks = ((span, window_sizes == span) for span in range(1, window_words + 1))
    return _compute_fingerprints(words, window_masks, gram_words, None)


def _corpus_fingerprints(
    spans: list[int], gram_words: int, sieve: np.ndarray, texts: pa.Array
) -> tuple:
    words = split_words(texts, NOT_ALPHANUMERIC)
    window_masks = ((span, np.diff(words.bounds) >= span) for span in spans)
    return _compute_fingerprints(words, window_masks, gram_words, sieve)


def _compute_fingerprints(
    words: Words,
    window_masks: Iterable[tuple[int, np.ndarray]],
    gram_words: int,
    sieve: np.ndarray | None,
) -> tuple:
    """Return each text's word count and fingerprints.

    ``window_masks`` pairs each window size with a mask of the texts it applies to. A fingerprint
    includes enough context words on each side to cover any window containing its k-gram.
    """
    word_hashes = words.hashes()
    word_counts = np.diff(words.bounds)
    chunks, text_idx_chunks = [], []
    for span, text_mask in window_masks:
        gram_size = min(span, gram_words)
        context_size = span - gram_size
        gram_hashes = hash_ngrams(word_hashes, gram_size)
        starts = concat_ranges(
            words.bounds[:-1][text_mask], word_counts[text_mask] - span + 1
        )
        positions = winnow(gram_hashes, starts, context_size + 1)
        fingerprints = mix64(gram_hashes[positions] + np.uint64(span)).view(np.int64)
        if sieve is not None:
            in_prefilter = (
                sieve[(fingerprints >> 6) & (SIEVE_WORDS - 1)] >> (fingerprints & 63)
                & 1
            ) == 1
            positions = positions[in_prefilter]
            fingerprints = fingerprints[in_prefilter]
        text_idx = np.searchsorted(words.bounds, positions, "right") - 1
        columns = {
            "hash": fingerprints,
            "span": np.full(len(positions), span),
            "at": positions - words.bounds[text_idx],
            "before": _context_words(
                words, text_idx, positions, -1 - np.arange(context_size)
            ),
            "gram": _context_words(words, text_idx, positions, np.arange(gram_size)),
            "after": _context_words(
                words, text_idx, positions, gram_size + np.arange(context_size)
            ),
        }
        chunks.append(pa.record_batch(columns).to_struct_array())
        text_idx_chunks.append(text_idx)
    text_idx = np.concatenate(text_idx_chunks)
    order = np.argsort(text_idx, kind="stable")
    bounds = np.searchsorted(text_idx[order], np.arange(len(word_counts) + 1))
    return word_counts, to_list_array(bounds, pa.concat_arrays(chunks).take(order))


def _context_words(
    words: Words, text: np.ndarray, at: np.ndarray, offsets: np.ndarray
) -> pa.ListArray:
    """Return the words at ``offsets`` from each position, with nulls outside the text's bounds."""
    positions = at[:, None] + offsets
    out_of_bounds = (positions < words.bounds[text, None]) | (
        positions >= words.bounds[text + 1, None]
    )
    codes = pa.array(
        words.codes[np.where(out_of_bounds, 0, positions)].ravel(),
        mask=out_of_bounds.ravel(),
    )
    return to_list_array(
        np.arange(len(at) + 1) * len(offsets), words.vocabulary.take(codes)
    )


def _build_prefilter(items: DataFrame) -> np.ndarray:
    set_bits = (
        items.groupBy(shiftright("hash", 6).bitwiseAND(SIEVE_WORDS - 1).alias("word"))
        .agg(expr("bit_or(shiftleft(1L, int(hash & 63)))").alias("bits"))
        .toArrow()
    )
    bitmap = np.zeros(SIEVE_WORDS, np.int64)
    bitmap[set_bits["word"].to_numpy()] = set_bits["bits"].to_numpy()
    return bitmap


def _extend_matches(corpus: DataFrame, items: DataFrame) -> DataFrame:
    """Extend fingerprint matches into word ranges, keeping those at least one window long."""

    def count_matching_words(side: str) -> Column:
        is_equal = zip_with(
            corpus[side], items[side], lambda a, b: (a == b).eqNullSafe(True)
        )
        return array_position(array_append(is_equal, False), False) - 1

    start = corpus["at"] - count_matching_words("before")
    end = corpus["at"] + size(corpus["gram"]) + count_matching_words("after")
    return (
        corpus.join(
            items, (corpus["hash"] == items["hash"]) & (corpus["gram"] == items["gram"])
        )
        .where(end - start >= items["span"])
        .select("row", "item_id", start.alias("start"), end.alias("end"))
    )


def _merged(hits: Column) -> Column:
    """Merge overlapping or adjacent ranges.

    With starts and ends sorted separately, gaps occur exactly where a start exceeds the prior end.
    """

    def merge_ranges(endpoints: Column) -> Column:
        starts = endpoints["starts"]
        ends = endpoints["ends"]

        def has_gap_after(index: Column) -> Column:
            return ~(get(starts, index + 1) <= get(ends, index)).eqNullSafe(True)

        return zip_with(
            F.filter(starts, lambda _, i: has_gap_after(i - 1)),
            F.filter(ends, lambda _, i: has_gap_after(i)),
            lambda start, end: struct(start.alias("start"), end.alias("end")),
        )

    endpoints = (
        sort_array(hits[field]).alias(f"{field}s") for field in ("start", "end")
    )
    return evaluate_once(struct(*endpoints), merge_ranges)

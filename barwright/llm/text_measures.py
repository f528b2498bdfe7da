"""Text metrics as native Spark expressions, with no shuffle or Python UDFs."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    concat_ws,
    get,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from barwright.llm.frames import evaluate_once

WORD = r"[^\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"
# Stripping these runs leaves capitals and characters that are neither letters nor whitespace,
# which make up only a small fraction of typical prose.
ORDINARY_RUN = r"[a-z\x20\x09-\x0D\p{Ll}\p{Lo}\p{Lm}\p{M}]++"
REPEAT_WORDS = 8


def measures(text: Column) -> Column:
    """Return a struct of metrics computed over the full text, which must not be null.

    ``n_words`` counts words delimited by ASCII whitespace, and ``word_chars`` is their total length
    in code points. ``n_lines`` counts non-blank lines, of which ``n_dup_lines`` duplicate an earlier
    line. ``n_repeat_words`` counts words covered by an 8-gram that occurs more than once, and
    ``n_stutters`` counts words identical to the previous word.
    """
    parts = struct(
        regexp_extract_all(text, lit(WORD), 0).alias("words"),
        F.filter(split(text, "\n"), lambda line: line.rlike(WORD)).alias("lines"),
        regexp_replace(text, ORDINARY_RUN, "").alias("marks"),
    )
    return evaluate_once(
        parts,
        lambda part: _count_text_features(part["words"], part["lines"], part["marks"]),
    )


def _count_text_features(words: Column, lines: Column, special_chars: Column) -> Column:
    def count_matches(pattern: str) -> Column:
        return regexp_count(special_chars, lit(pattern))

    counts = {
        "n_words": size(words),
        "word_chars": length(concat_ws("", words)),
        "n_symbols": count_matches(SYMBOL),
        "n_lines": size(lines),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(words),
        "n_stutters": size(F.filter(words, lambda word, i: word == get(words, i - 1))),
        "n_capitals": count_matches(r"\p{Lu}"),
        "n_digits": count_matches(r"\p{N}"),
        "n_punctuation": count_matches(r"[^\p{L}\p{N}]"),
        "n_exclamations": count_matches("!"),
    }
    return struct(*(count.cast("long").alias(name) for name, count in counts.items()))


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by duplicate n-grams.

    Most texts have none, so a hash check runs first to avoid sorting their n-grams.
    """
    starts = sequence(lit(1), size(words) - REPEAT_WORDS + 1)

    def get_ngram(start: Column) -> Column:
        return F.slice(words, start, REPEAT_WORDS)

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            before = get(sorted_ngrams, i - 1)["run"]
            after = get(sorted_ngrams, i + 1)["run"]
            return (entry["run"] == before) | (entry["run"] == after)

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(dup_starts: Column) -> Column:
        increments = transform(
            dup_starts,
            lambda start, i: least(start - get(dup_starts, i - 1), lit(REPEAT_WORDS)),
        )
        return aggregate(increments, lit(0), lambda total, count: total + count)

    hashes = transform(starts, lambda start: xxhash64(get_ngram(start)))
    ngrams = transform(
        starts,
        lambda start: struct(
            concat_ws(" ", get_ngram(start)).alias("run"), start.alias("start")
        ),
    )
    return (
        when(size(words) <= REPEAT_WORDS, 0)
        .when(size(array_distinct(hashes)) == size(words) - REPEAT_WORDS + 1, 0)
        .otherwise(
            evaluate_once(
                evaluate_once(sort_array(ngrams), find_duplicate_starts),
                count_covered_words,
            )
        )
    )

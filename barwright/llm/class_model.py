"""A class-based bigram language model (Brown et al., 1992).

P(word | previous word) = P(class | previous class) * P(word | class). Texts are split on ASCII
whitespace, A-Z is lowercased, and an end token is appended. Word counts are never pruned. Every
word above a small fixed count is its own clustering unit, with no cap on the number of units.
Rarer words have too little context to be clustered individually, so they share units by suffix.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count_if,
    desc,
    lit,
    monotonically_increasing_id,
    octet_length,
    shiftright,
    struct,
    when,
)

from barwright.llm.exchange import run_exchange_clustering
from barwright.llm.frames import (
    with_arrow_columns,
    to_list_array,
    named,
    stored,
    map_partition_slices,
    sanitize_text,
)
from barwright.llm.packing import packed, unpacked
from barwright.llm.shards import (
    LOOKUP_REQUEST_SCHEMA,
    resolve_lookup_requests,
    build_lookup_requests,
    shard_count,
)
from barwright.llm.words import mix64, split_words, to_utf8_buffer

END = ""
ENDING_BYTES, ENDING_UNITS = 3, 1024
# Longer words are excluded from the lexicon, which bounds the bytes sent to each task.
LEXICON_WORD_BYTES = 64
# Absolute discount: subtracted from each word's count and reassigned to its class's unknown word.
DISCOUNT = 0.75
# monotonically_increasing_id stores the row number in this many low bits, the partition ID above.
ROW_BITS = 33
# Per-entry overhead in a shard, in addition to the word's own bytes.
ENTRY_BYTES = 8


class Lexicon(NamedTuple):
    """In-memory vocabulary: the end token, followed by the most frequent words.

    In that order, the first ``n_single`` words of the corpus are each their own clustering unit.
    This count can include out-of-lexicon words.
    """

    words: pa.Array
    counts: np.ndarray
    n_single: int


@dataclass(frozen=True)
class ClassModel:
    """A fitted model: a DataFrame of out-of-lexicon words, plus small arrays sent to each task.

    ``unlisted`` has columns ``word``, ``n`` and ``own_class``, which is null when the suffix
    determines the class. It is split into ``n_shards`` shards for lookups. ``classes`` holds the
    class of each lexicon word, followed by the class of each suffix bucket.
    """

    unlisted: DataFrame
    lexicon: Lexicon
    classes: np.ndarray
    class_pairs: np.ndarray
    class_types: np.ndarray
    n_shards: int = 1


def fit_class_model(
    docs: DataFrame,
    n_classes: int = 48,
    rare_count: int = 4,
    sweeps: int | None = None,
    lexicon_words: int = 200_000,
) -> ClassModel:
    """Count all tokens and bigrams in ``text``, and cluster the words into ``n_classes`` classes.

    Every word seen more than ``rare_count`` times is its own clustering unit. Up to
    ``lexicon_words`` words are sent to the tasks to avoid skewed join keys; this does not affect
    scores. Null text is treated as empty and yields only the end token. Duplicate rows are each
    counted, and empty input gives an empty model. Clustering runs to convergence unless ``sweeps``
    is set.
    """
    if n_classes < 2:
        raise ValueError("give at least 2 classes")
    word_counts = stored(
        map_partition_slices(
            docs, sanitize_text("text"), "word string, ending int, n long", _count_words
        )
        .groupBy("word", "ending")
        .agg(F.sum("n").alias("n")),
        "word-counts",
    )
    is_eligible = octet_length("word").between(1, LEXICON_WORD_BYTES)
    histogram = word_counts.where(is_eligible).groupBy("n").count()
    top_counts = histogram.orderBy(desc("n")).limit(lexicon_words + 1).toArrow()
    is_end = col("word") == END
    in_lexicon = is_end | (
        is_eligible & (col("n") > _count_threshold(top_counts, lexicon_words))
    )
    has_own_unit = is_end | (col("n") > rare_count)
    lexicon = _build_lexicon(
        word_counts.where(in_lexicon).select("word", "n", has_own_unit.alias("single"))
    )
    overflow_units, n_single = _assign_unit_ids(
        word_counts.where(has_own_unit & ~in_lexicon).orderBy(
            ~is_eligible, desc("n"), "word"
        ),
        lexicon.n_single,
    )
    n_lexicon_units = lexicon.n_single
    lexicon = lexicon._replace(n_single=n_single)
    units = n_single + _suffix_buckets(lexicon.words)
    units[:n_lexicon_units] = np.arange(n_lexicon_units)
    units = np.concatenate((units, n_single + np.arange(ENDING_UNITS)))

    lookup_bytes = when(in_lexicon, 0).otherwise(
        col("n") * (octet_length("word") + ENTRY_BYTES)
    )
    aggregates = count_if(~has_own_unit), F.sum("n"), F.sum(lookup_bytes)
    suffix_stats = word_counts.groupBy("ending").agg(*aggregates).collect()
    n_tokens = sum(token_count for _, _, token_count, _ in suffix_stats)
    n_shards = shard_count(sum(size for *_, size in suffix_stats))
    n_units = n_single + ENDING_UNITS
    encoded = _encode_docs(docs, lexicon, units, overflow_units, n_shards)
    classes, pairs = run_exchange_clustering(
        encoded, n_units, n_classes, sweeps, n_tokens, partial(_count_bigrams, n_units)
    )
    types = np.bincount(classes[: n_single if n_tokens else 0], minlength=n_classes)
    for bucket, count, *_ in suffix_stats:
        types[classes[n_single + bucket]] += count

    @arrow_udf("int")
    def look_up_class(unit_ids: pa.Array) -> pa.Array:
        return pa.array(classes[unit_ids.to_numpy()], pa.int32())

    clustered_words = stored(
        overflow_units.select("word", "n", look_up_class("unit").alias("own_class")),
        "classes",
    )
    rare_words = word_counts.where(~has_own_unit & ~in_lexicon).select("word", "n")
    out_of_lexicon = clustered_words.unionByName(rare_words, allowMissingColumns=True)
    return ClassModel(out_of_lexicon, lexicon, classes[units], pairs, types, n_shards)


def score_texts(
    docs: DataFrame, model: ClassModel, keys: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return each row's ``keys``, token counts, and model and baseline log10 probabilities.

    ``n_known`` is how many of the ``n_tokens`` were seen in training, and ``train_tokens`` is the
    training token count. ``score`` and ``perplexity`` come from the class model, and ``base_score``
    from a unigram model with add-one smoothing. Null or empty text is scored as just the end token,
    and long texts are not truncated. Duplicate rows are each scored, and empty input gives empty
    output. Columns other than ``keys`` and ``text`` are ignored.

    Lexicon words are scored map-side. Only other words need a sharded lookup of count and class.
    """
    class_counts = model.class_pairs, model.class_types
    partial_scores = with_arrow_columns(
        docs.select(struct(*map(named, keys)).alias("keys"), "text"),
        sanitize_text("text"),
        f"n_tokens long, n_known long, base double, score double, rare array<binary>, {LOOKUP_REQUEST_SCHEMA}",
        partial(
            _score_in_lexicon,
            model.lexicon,
            model.classes,
            *class_counts,
            model.n_shards,
        ),
    )
    with_row_ids = partial_scores.drop("text").withColumn(
        "row", monotonically_increasing_id()
    )
    partial_scores = stored(with_row_ids, "scores")
    slices = partial_scores.where(F.size("rare") > 0).withColumnRenamed("row", "slice")
    # Class 0 is reserved for the end token, so it is a safe sentinel for "use the suffix's class".
    packed_value = col("n") * len(model.class_pairs) + coalesce("own_class", lit(0))
    lookup_scores = (
        slices.select("slice", "rare")
        .join(
            resolve_lookup_requests(
                slices, model.unlisted.withColumn("value", packed_value), model.n_shards
            ),
            "slice",
        )
        .mapInArrow(
            partial(_score_out_of_lexicon, *class_counts),
            "row long, n_known long, base double, score double",
        )
    )
    n_known, base, score = (
        partial_scores[name] + coalesce(lookup_scores[name], lit(0))
        for name in ("n_known", "base", "score")
    )
    train_tokens = int(model.class_pairs.sum())
    vocab_size = int(model.class_types.sum())
    return partial_scores.join(lookup_scores, "row", "left").select(
        "keys.*",
        "n_tokens",
        n_known.alias("n_known"),
        lit(train_tokens).cast("long").alias("train_tokens"),
        (base - col("n_tokens") * float(np.log10(train_tokens + vocab_size + 1))).alias(
            "base_score"
        ),
        score.alias("score"),
        F.pow(10.0, -score / col("n_tokens")).alias("perplexity"),
    )


def _count_threshold(histogram: pa.Table, limit: int) -> int:
    """Return the lowest count that at most ``limit`` words exceed. Ties are never split."""
    cutoff = np.searchsorted(np.cumsum(histogram["count"].to_numpy()), limit, "right")
    return histogram["n"][cutoff].as_py() if cutoff < len(histogram) else 0


def _build_lexicon(word_counts: DataFrame) -> Lexicon:
    table = word_counts.toArrow()
    if not len(table):
        return Lexicon(pa.array([END], pa.large_string()), np.zeros(1, np.int64), 1)
    table = table.append_column("is_word", pc.not_equal(table["word"], END)).sort_by(
        [("is_word", "ascending"), ("n", "descending"), ("word", "ascending")]
    )
    words = table["word"].combine_chunks().cast(pa.large_string())
    return Lexicon(words, table["n"].to_numpy(), pc.sum(table["single"]).as_py())


def _assign_unit_ids(sorted_df: DataFrame, first: int) -> tuple[DataFrame, int]:
    """Add consecutive ``unit`` IDs starting at ``first``; return the DataFrame and the next ID."""
    df = stored(sorted_df.withColumn("id", monotonically_increasing_id()), "units")
    partition_id = shiftright("id", ROW_BITS)
    offsets = []
    partition_sizes = dict(df.groupBy(partition_id).count().collect())
    for partition in range(max(partition_sizes, default=0) + 1):
        offsets.append(first - (partition << ROW_BITS))
        first += partition_sizes.get(partition, 0)
    unit_id = col("id") + lit(offsets)[partition_id]
    return df.withColumn("unit", unit_id.cast("int")).drop("id"), first


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the vocabulary, each token's index into it, and each text's token offsets."""
    words = split_words(texts)
    vocabulary = pa.concat_arrays(
        [words.vocabulary, pa.array([END], pa.large_string())]
    )
    codes = np.insert(words.codes, words.bounds[1:], len(words.vocabulary)).astype(
        np.intp
    )
    return vocabulary, codes, words.bounds + np.arange(len(words.bounds))


def _suffix_buckets(vocabulary: pa.Array) -> np.ndarray:
    data, bounds = to_utf8_buffer(vocabulary)
    padded = np.frombuffer(bytes(ENDING_BYTES) + data, np.uint8)
    suffixes = np.zeros(len(vocabulary), np.uint64)
    for offset in range(1, ENDING_BYTES + 1):
        byte = padded[bounds[1:] + ENDING_BYTES - offset] * (np.diff(bounds) >= offset)
        suffixes = suffixes << np.uint64(8) | byte
    return (mix64(suffixes) % np.uint64(ENDING_UNITS)).astype(np.int32)


def look_up_words(
    lexicon: Lexicon, vocabulary: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's lexicon index (-1 if absent) and its slot in ``ClassModel.classes``.

    The slot is the lexicon index, or the suffix bucket's slot for an out-of-lexicon word.
    """
    encoded = vocabulary.dictionary_encode()
    lexicon_idx, slots = _look_up_distinct(lexicon, encoded.dictionary)
    codes = encoded.indices.to_numpy()
    return lexicon_idx[codes], slots[codes]


def _look_up_distinct(
    lexicon: Lexicon, vocabulary: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    # Arrow rehashes value_set on every call, so pass the smaller side: the slice's vocabulary.
    vocab_idx = (
        pc.index_in(lexicon.words, value_set=vocabulary).fill_null(-1).to_numpy()
    )
    matched = np.flatnonzero(vocab_idx >= 0)
    lexicon_idx = np.full(len(vocabulary), -1)
    lexicon_idx[vocab_idx[matched]] = matched
    return lexicon_idx, np.where(
        lexicon_idx >= 0, lexicon_idx, len(lexicon.words) + _suffix_buckets(vocabulary)
    )


def _count_words(slices: Iterator[pa.Array]) -> Iterator[pa.RecordBatch]:
    for texts in slices:
        vocabulary, codes, _ = _tokenize(texts)
        columns = [
            vocabulary.cast(texts.type),
            _suffix_buckets(vocabulary),
            np.bincount(codes),
        ]
        yield pa.record_batch(columns, ["word", "ending", "n"])


def _encode_docs(
    docs: DataFrame,
    lexicon: Lexicon,
    units: np.ndarray,
    overflow_units: DataFrame,
    n_shards: int,
) -> DataFrame:
    """Encode each slice of texts as one row of token codes and the unit IDs of its vocabulary.

    Tasks map slots to ``units`` locally. Each out-of-lexicon word is looked up in
    ``overflow_units`` once per slice.
    """
    encoded = map_partition_slices(
        docs,
        sanitize_text("text"),
        f"codes binary, units binary, {LOOKUP_REQUEST_SCHEMA}",
        partial(_encode_slices, lexicon, units, n_shards),
    )
    encoded = stored(
        encoded.withColumn("slice", monotonically_increasing_id()), "tokens"
    )
    lookup_results = resolve_lookup_requests(
        encoded, overflow_units.withColumnRenamed("unit", "value"), n_shards
    )
    return encoded.select("slice", "codes", "units").join(
        lookup_results, "slice", "left"
    )


def _encode_slices(
    lexicon: Lexicon, units: np.ndarray, n_shards: int, slices: Iterator[pa.Array]
) -> Iterator[pa.RecordBatch]:
    """Dictionary-encode each slice's tokens, with out-of-lexicon words first in the dictionary."""
    for texts in slices:
        vocabulary, codes, _ = _tokenize(texts)
        lexicon_idx, slots = _look_up_distinct(lexicon, vocabulary)
        out_of_lexicon, requests = build_lookup_requests(
            vocabulary, np.flatnonzero(lexicon_idx < 0), n_shards
        )
        order = np.concatenate((out_of_lexicon, np.flatnonzero(lexicon_idx >= 0)))
        yield pa.record_batch(
            {
                "codes": [packed(_inverse_permutation(order, len(vocabulary))[codes])],
                "units": [packed(units[slots[order]])],
                "asked": to_list_array(np.array([0, len(requests)]), requests),
            }
        )


def _inverse_permutation(order: np.ndarray, size: int) -> np.ndarray:
    """Return the index in ``order`` of each integer in ``range(size)``, or -1 if absent."""
    ranks = np.full(size, -1)
    ranks[order] = np.arange(len(order))
    return ranks


def _count_bigrams(
    n_units: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[list[np.ndarray]]:
    """Yield unit bigrams and their counts. A text's first token is preceded by an end token."""
    for batch in batches:
        for row in batch.to_struct_array():
            units = unpacked(row["units"].as_py())
            if row["found"].is_valid:
                resolved_units = row["found"].values.to_numpy()
                np.copyto(
                    units[: len(resolved_units)],
                    resolved_units,
                    where=resolved_units > 0,
                )
            token_units = units[unpacked(row["codes"].as_py())]
            pairs, counts = np.unique(
                np.roll(token_units, 1) * n_units + token_units, return_counts=True
            )
            yield [*np.divmod(pairs, n_units), counts]


def _transition_log_scores(pairs: np.ndarray) -> np.ndarray:
    """Return log10(smoothed transition probability / (N + 1)) for a target class of N tokens."""
    class_sizes = pairs.sum(axis=0)
    smoothed = pairs + len(pairs) * (class_sizes + 1) / (class_sizes + 1).sum()
    return np.log10(smoothed / smoothed.sum(axis=1, keepdims=True) / (class_sizes + 1))


def _emission_log_scores(counts: np.ndarray, types: np.ndarray) -> np.ndarray:
    """Return log10(P(word | class) * (N + 1)) for each word, where its class has N tokens."""
    return np.log10(np.where(counts > 0, counts - DISCOUNT, DISCOUNT * types + 1))


def _score_in_lexicon(
    lexicon: Lexicon,
    classes: np.ndarray,
    pairs: np.ndarray,
    types: np.ndarray,
    n_shards: int,
    texts: pa.Array,
) -> tuple:
    """Compute partial scores per text, excluding terms that involve an out-of-lexicon word.

    Transitions are smoothed towards the class frequencies. In a class of N tokens and T distinct
    words, the emission probability is (count - DISCOUNT) / (N + 1) for a known word and
    (DISCOUNT * T + 1) / (N + 1) for the unknown word. Inputs for the excluded terms are stored for
    the whole slice in its first row.
    """
    vocabulary, codes, bounds = _tokenize(texts)
    lexicon_idx, slots = _look_up_distinct(lexicon, vocabulary)
    in_lexicon = lexicon_idx >= 0
    word_class = classes[slots].astype(np.int32)
    counts = np.where(in_lexicon, lexicon.counts[lexicon_idx], 0)
    emissions = _emission_log_scores(counts, types[word_class])
    # Until they are looked up, out-of-lexicon words get a placeholder class with transition score 0.
    token_classes = np.where(in_lexicon, word_class, len(pairs))[codes]
    transitions = np.pad(_transition_log_scores(pairs), (0, 1))[
        np.roll(token_classes, 1), token_classes
    ]
    # Every text ends with the end token, which is in the lexicon, so both neighbours exist.
    deferred = np.flatnonzero(token_classes == len(pairs))
    out_of_lexicon, requests = build_lookup_requests(
        vocabulary, np.flatnonzero(~in_lexicon), n_shards
    )
    text_idx = np.searchsorted(bounds[1:], deferred, "right")
    lookup_idx = _inverse_permutation(out_of_lexicon, len(vocabulary))[codes[deferred]]
    deferred_inputs = (
        text_idx,
        lookup_idx,
        word_class[codes[deferred]],
        token_classes[deferred - 1],
        token_classes[deferred + 1],
    )

    def sum_per_text(values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, bounds[:-1])

    def pack_into_first_row(values: pa.Array) -> pa.ListArray:
        return to_list_array(np.repeat([0, len(values)], [1, len(texts)]), values)

    return (
        np.diff(bounds),
        sum_per_text((counts > 0).astype(np.int64)[codes]),
        sum_per_text(np.log10(counts + 1)[codes]),
        sum_per_text(transitions + (emissions * in_lexicon)[codes]),
        pack_into_first_row(pa.array(map(packed, deferred_inputs))),
        pack_into_first_row(requests),
    )


def _score_out_of_lexicon(
    pairs: np.ndarray, types: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Sum the terms excluded by ``_score_in_lexicon``. Row IDs are consecutive within a slice."""
    transitions = np.pad(_transition_log_scores(pairs), (0, 1))
    for batch in batches:
        for row in batch.to_struct_array():
            text_idx, lookup_idx, suffix_class, prev_class, next_class = map(
                unpacked, row["rare"].as_py()
            )
            counts, word_class = np.divmod(
                row["found"].values.to_numpy()[lookup_idx], len(pairs)
            )
            word_class = np.where(word_class > 0, word_class, suffix_class)
            prev_class = np.where(
                prev_class < len(pairs), prev_class, np.roll(word_class, 1)
            )
            terms = (
                transitions[prev_class, word_class]
                + _emission_log_scores(counts, types[word_class])
                + transitions[word_class, next_class]
            )
            yield pa.record_batch(
                {
                    "row": row["slice"].as_py() + np.arange(text_idx[-1] + 1),
                    "n_known": np.bincount(text_idx, counts > 0).astype(np.int64),
                    "base": np.bincount(text_idx, np.log10(counts + 1)),
                    "score": np.bincount(text_idx, terms),
                }
            )

"""Language identification by cross-parsing (Ziv and Merhav, 1993).

A text is greedily parsed into the longest phrases that occur in a language's sample text. The more
similar the two are, the lower the phrase count. A suffix automaton of the sample finds the phrases
with one table lookup per byte.
"""

import math
from collections import defaultdict
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    create_map,
    explode,
    greatest,
    lit,
    octet_length,
    regexp_extract_all,
    xxhash64,
)

from barwright.llm.frames import (
    with_arrow_columns,
    named,
    unused_column_name,
    sanitize_text,
)

UNDETERMINED = "und"
LETTER = r"\p{L}"
# Digits and punctuation carry no language signal, so each run of them is replaced by one space.
NOISE = r" ?[^\pL\pM ][^\pL\pM]*"
MAX_LANGUAGES = 256
PASSAGE = r"(?s).{1,200}"
# Parsing is vectorized over fixed-size lanes. Greedy parses converge quickly, so a short warm-up
# nearly always predicts a lane's start state. Neither setting affects the phrase counts.
LANE_BYTES, RUN_UP_BYTES = 512, 64
# Sentinel bytes unused by UTF-8: one pads a text's last lane, the other separates sample passages.
PADDING, PASSAGE_BREAK = 0xFF, b"\xfe"
# Encoding a phrase costs its offset in the sample, plus these bits for its length or literal byte.
LENGTH_BITS = 8
# Baseline phrase count for an unknown language. It wins only if almost no byte pairs match.
UNKNOWN_PHRASES, UNKNOWN_PHRASES_PER_BYTE = 3, 0.8
# A language's limit is this margin times the 90th percentile of its passages' phrases per byte.
# A text may exceed it by a few phrases in total, to allow for a name, an address or a quoted line.
LIMIT_MARGIN = 1.5
LIMIT_QUANTILE = 0.9
SPARE_PHRASES = 20
# Minimum number of labelled passages needed to estimate a limit.
MIN_PASSAGES = 12
# Approximate length of a single-language segment in mixed-language text.
STRETCH_CHARS = 100


class SuffixAutomaton(NamedTuple):
    """The suffix automaton of one language's sample, as rows of (state, byte, next state).

    Text in that language is expected to need fewer than ``phrase_limit`` phrases per byte.
    """

    edges: np.ndarray
    states: int
    sample_bytes: int
    phrase_limit: float = UNKNOWN_PHRASES_PER_BYTE


def fit_languages(
    labelled_df: DataFrame, sample_docs: int = 500, sample_bytes: int = 32_768
) -> dict[str, SuffixAutomaton]:
    """Fit one suffix automaton per language from rows with ``doc_id``, ``text`` and ``lang``.

    Samples about ``sample_docs`` documents per language by hash, then takes distinct passages
    totalling at most ``sample_bytes``. These two settings bound the model size. Rows with no label
    or no letters are ignored, and empty input gives an empty model. An additional 50% of text,
    held out from the sample, is used to estimate each language's phrase limit.
    """
    training_df = labelled_df.select(
        named("lang").cast("string").alias("lang"),
        sanitize_text("text").alias("text"),
        (xxhash64("doc_id", "text") / 2.0**64 + 0.5).alias("draw"),
    ).where(col("lang").isNotNull() & col("text").rlike(LETTER))
    fraction = greatest(F.min("draw"), sample_docs / F.count("*"))
    fractions = (
        training_df.groupBy("lang").agg(fraction).limit(MAX_LANGUAGES + 1).collect()
    )
    if len(fractions) > MAX_LANGUAGES:
        raise ValueError(f"lang holds more than {MAX_LANGUAGES} labels")
    if not fractions:
        return {}
    fraction_by_lang = create_map(*(lit(value) for pair in fractions for value in pair))
    lang_window = Window.partitionBy("lang").orderBy(xxhash64("passage"), "passage")
    passages = (
        training_df.where(col("draw") <= fraction_by_lang[col("lang")])
        .select(
            "lang",
            explode(regexp_extract_all("text", lit(PASSAGE), 0)).alias("passage"),
        )
        .distinct()
        .withColumn("filled", F.sum(octet_length("passage") + 1).over(lang_window))
        .where(col("filled") <= sample_bytes * 3 // 2)
    )
    samples = defaultdict(list)
    all_passages = defaultdict(list)
    table = passages.toArrow().sort_by([("lang", "ascending"), ("filled", "ascending")])
    for row, passage in zip(
        table.to_pylist(), _normalize_texts(table["passage"]).to_pylist(), strict=True
    ):
        all_passages[row["lang"]].append(passage.encode())
        if row["filled"] <= sample_bytes:
            samples[row["lang"]].append(passage.encode())
    return {
        lang: build_suffix_automaton(PASSAGE_BREAK.join(parts))._replace(
            phrase_limit=_estimate_phrase_limit(all_passages[lang])
        )
        for lang, parts in samples.items()
    }


def identify_languages(
    docs: DataFrame, model: Mapping[str, SuffixAutomaton], text_col: str = "text"
) -> DataFrame:
    """Add ``lang_pred`` and a ``score`` from 0 to 1, computed only from each row's full text.

    Phrase counts are weighted by the bits per phrase to avoid a bias towards larger samples. The
    score is the top language's normalized odds, where each extra phrase halves a language's odds.
    An unknown-language baseline is included, so text in a script no sample covers scores near 0.

    Ties resolve to the first label in sort order. Null text, text with no letters, and any text
    under an empty model get ``und`` with score 0. Rows are scored independently, so duplicate rows
    get the same result and empty input gives empty output. Other columns pass through unless they
    share a name with an output column. No shuffle is required.
    """
    schema = "lang_pred string, score double"
    return with_arrow_columns(
        docs, sanitize_text(text_col), schema, lambda texts: _predict(model, texts)
    )


def filter_known_languages(
    docs: DataFrame, model: Mapping[str, SuffixAutomaton], min_score: float = 0.5
) -> DataFrame:
    """Return, unchanged, the rows whose text matches a model language with at least ``min_score``.

    The score is relative: it identifies the closest language, which may still be a poor match. Rows
    are therefore also dropped if their phrase count exceeds the model's phrase limits.
    """

    def is_known_language(texts: pa.Array) -> list:
        languages, scores = _predict(model, texts, within_limits=True)
        return [(languages != UNDETERMINED) & (scores >= min_score)]

    flag_col = unused_column_name(docs, "identified")
    return (
        with_arrow_columns(
            docs, sanitize_text("text"), f"{flag_col} boolean", is_known_language
        )
        .where(flag_col)
        .drop(flag_col)
    )


def build_suffix_automaton(sample: bytes) -> SuffixAutomaton:
    """Build the automaton whose paths from state 0 are exactly the substrings of ``sample``."""
    transitions: list[dict[int, int]] = [{}]
    suffix_links, lengths, last = [-1], [0], 0
    for byte in sample:
        state, last = last, len(transitions)
        transitions.append({})
        suffix_links.append(0)
        lengths.append(lengths[state] + 1)
        while state >= 0 and byte not in transitions[state]:
            transitions[state][byte] = last
            state = suffix_links[state]
        if state < 0:
            continue
        target = suffix_links[last] = transitions[state][byte]
        if lengths[target] > lengths[state] + 1:
            clone = len(transitions)
            transitions.append(dict(transitions[target]))
            suffix_links.append(suffix_links[target])
            lengths.append(lengths[state] + 1)
            suffix_links[target] = suffix_links[last] = clone
            while state >= 0 and transitions[state].get(byte) == target:
                transitions[state][byte] = clone
                state = suffix_links[state]
    edges = [
        (state, *edge)
        for state, outgoing in enumerate(transitions)
        for edge in outgoing.items()
    ]
    return SuffixAutomaton(
        np.array(edges, np.int32).reshape(-1, 3), len(transitions), len(sample)
    )


def count_phrases(automata: list[SuffixAutomaton], texts: pa.Array) -> np.ndarray:
    """Return a matrix of phrase counts with one row per automaton and one column per text."""
    padded = [
        content + bytes([PADDING]) * (LANE_BYTES - len(content) % LANE_BYTES)
        for content in texts.cast(pa.binary()).to_pylist()
    ]
    lanes = np.frombuffer(b"".join(padded), np.uint8).reshape(-1, LANE_BYTES)
    steps = np.ascontiguousarray(lanes.T)
    text_ids = np.repeat(
        np.arange(len(texts)), [len(content) // LANE_BYTES for content in padded]
    )
    return np.array(
        [
            np.bincount(text_ids, _count_lane_phrases(automaton, steps), len(texts))
            for automaton in automata
        ]
    )


def _count_lane_phrases(automaton: SuffixAutomaton, steps: np.ndarray) -> np.ndarray:
    """Count the phrases starting in each lane, where ``steps[i]`` holds byte i of every lane.

    Each lane is parsed speculatively from the previous lane's predicted end state, and reparsed if
    the prediction was wrong. Padding resets to the initial state, so no phrase spans two texts.
    """
    table, byte_to_column = _build_transition_table(automaton)

    def parse_all_lanes(
        entries: np.ndarray, byte_rows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        counts = np.zeros_like(entries)
        for step in byte_rows:
            entries = table.take((entries >> 1) + byte_to_column.take(step))
            counts += entries & 1
        return entries, counts

    def parse_lane(entry: int, lane: int) -> tuple[int, int]:
        transitions, count = memoryview(table), 0
        for offset in byte_to_column.take(steps[:, lane]).tolist():
            entry = transitions[(entry >> 1) + offset]
            count += entry & 1
        return entry, count

    predicted_ends, _ = parse_all_lanes(
        np.zeros(steps.shape[1], np.int32), steps[-RUN_UP_BYTES:]
    )
    ends, phrase_counts = parse_all_lanes(np.roll(predicted_ends, 1), steps)
    for lane in np.flatnonzero(ends != predicted_ends).tolist():
        while ends[lane] != predicted_ends[lane]:
            predicted_ends[lane] = ends[lane]
            ends[lane + 1], phrase_counts[lane + 1] = parse_lane(
                int(ends[lane]), lane + 1
            )
            lane += 1
    return phrase_counts


def _build_transition_table(
    automaton: SuffixAutomaton,
) -> tuple[np.ndarray, np.ndarray]:
    """Build a flattened transition table with one row per state, and a byte-to-column lookup.

    An entry is twice the offset of the next state's row, plus 1 if the byte starts a phrase.
    Tables are built on demand, so a task holds only one regardless of the number of languages.
    """
    sources, symbols, targets = automaton.edges.T
    alphabet = symbols[sources == 0]
    padding_column = len(alphabet)
    width = len(alphabet) + 2
    byte_to_column = np.full(256, width - 1, np.int32)
    byte_to_column[alphabet] = np.arange(len(alphabet))
    byte_to_column[PADDING] = padding_column
    restart_row = np.ones(width, np.int32)
    restart_row[:padding_column] += 2 * width * targets[sources == 0]
    restart_row[padding_column] = 0
    table = np.tile(restart_row, automaton.states)
    table[sources * width + byte_to_column[symbols]] = 2 * width * targets + (
        sources == 0
    )
    return table, byte_to_column


def _normalize_texts(texts: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(pc.utf8_lower(texts), NOISE, " ")


def _estimate_phrase_limit(passages: list[bytes]) -> float:
    """Estimate the phrase limit by parsing the last third of the passages against the rest."""
    if len(passages) < MIN_PASSAGES:
        return UNKNOWN_PHRASES_PER_BYTE
    split = 2 * len(passages) // 3
    held_out = pa.array(passages[split:])
    phrase_counts = count_phrases(
        [build_suffix_automaton(PASSAGE_BREAK.join(passages[:split]))], held_out
    )
    rates = phrase_counts[0] / pc.binary_length(held_out).to_numpy()
    return LIMIT_MARGIN * float(np.quantile(rates, LIMIT_QUANTILE))


def _count_excess_phrases(
    automata: list[SuffixAutomaton], texts: pa.Array, phrase_counts: np.ndarray
) -> np.ndarray:
    """Return each text's phrase count in excess of the limit of its best-fitting language."""
    limits = [automaton.phrase_limit for automaton in automata]
    return (phrase_counts - np.outer(limits, pc.binary_length(texts).to_numpy())).min(
        axis=0
    )


def _is_unknown_language(
    automata: list[SuffixAutomaton], texts: pa.Array, phrase_counts: np.ndarray
) -> np.ndarray:
    """Flag texts over the phrase limits, both as a whole and using the best language per segment."""
    over_limit = _count_excess_phrases(automata, texts, phrase_counts) > SPARE_PHRASES
    if over_limit.any():
        row_segments = [
            (row, text[start : start + STRETCH_CHARS])
            for row, text in zip(
                np.flatnonzero(over_limit), texts.filter(over_limit).to_pylist()
            )
            for start in range(0, len(text), STRETCH_CHARS)
        ]
        segments = pa.array([segment for _, segment in row_segments])
        excess = _count_excess_phrases(
            automata, segments, count_phrases(automata, segments)
        )
        over_limit &= (
            np.bincount([row for row, _ in row_segments], excess, len(texts))
            > SPARE_PHRASES
        )
    return over_limit


def _predict(
    model: Mapping[str, SuffixAutomaton], texts: pa.Array, within_limits: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    if not model:
        return np.full(len(texts), UNDETERMINED), np.zeros(len(texts))
    labels = sorted(model)
    automata = [model[label] for label in labels]
    costs = np.array(
        [math.log2(automaton.sample_bytes) + LENGTH_BITS for automaton in automata]
    )
    normalized = _normalize_texts(texts)
    counts = count_phrases(automata, normalized)
    weighted_counts = counts * (costs / costs.mean())[:, None]
    unknown_counts = (
        UNKNOWN_PHRASES
        + UNKNOWN_PHRASES_PER_BYTE * pc.binary_length(normalized).to_numpy()
    )
    all_counts = np.vstack([weighted_counts, unknown_counts])
    odds = np.exp2(all_counts.min(axis=0) - all_counts)
    scores = odds[:-1].max(axis=0) / odds.sum(axis=0)
    if within_limits:
        scores[_is_unknown_language(automata, normalized, counts)] = 0
    has_letter = pc.match_substring_regex(texts, LETTER).to_numpy(zero_copy_only=False)
    predictions = np.array(labels)[weighted_counts.argmin(axis=0)]
    return np.where(has_letter, predictions, UNDETERMINED), np.where(
        has_letter, scores, 0.0
    )

"""Detect and mask personally identifiable information (PII).

Validated regexes detect emails, IP addresses, card numbers and phone numbers. A skip-chain
conditional random field (CRF) tags free-form PII: names, secrets and account identifiers. It
propagates a cued mention's label ("Dr. Vale") to the document's other mentions ("Vale agreed").
"""

import re
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, length, split, xxhash64

from barwright.llm.frames import with_arrow_columns, sanitize_text
from barwright.llm.mentions import N_FEATURES, Mentions, find_mentions
from barwright.llm.personal_examples import Span, generate_synthetic_examples
from barwright.llm.skip_chain import Weights, fit_weights, compute_marginals
from barwright.llm.words import to_utf8_buffer

# The email and IP patterns also consume incomplete prefixes, which validation then rejects.
# This finds the same spans without retrying the match from every character of a long word.
PATTERNS = {
    "email": re.compile(r"[A-Za-z0-9._%+-]+(?:@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)++)?"),
    "ip": re.compile(r"[0-9]+(?:\.[0-9]+\.[0-9]+\.[0-9]+)?"),
    "card": re.compile(r"[0-9](?:[ -]?[0-9])++"),
    "phone": re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}
LABELS = ("other", "name", "secret", "account")
KINDS = (*PATTERNS, *LABELS[1:])
# Minimum marginal probability for the CRF to tag a token.
MIN_CONFIDENCE = 0.7
# Length range of the corpus lines used as context in synthetic examples.
PASSAGE_CHARS = (100, 600)


def fit_tagger(examples: Sequence[tuple[str, Sequence[Span]]]) -> Weights:
    """Train the CRF on texts annotated with spans of the kinds in ``LABELS``."""
    texts = pa.array([text for text, _ in examples], pa.string())
    mentions = find_mentions(texts)
    starts = _byte_to_char_offsets(texts, mentions.texts, mentions.byte_starts)
    labels = [
        next(
            (
                LABELS.index(kind)
                for kind, start, end in examples[row][1]
                if start <= pos < end
            ),
            0,
        )
        for row, pos in zip(mentions.texts.tolist(), starts.tolist(), strict=True)
    ]
    return fit_weights(
        mentions.graph, np.array(labels, np.int64), len(LABELS), N_FEATURES
    )


def fit_tagger_without_labels(docs: DataFrame, n_examples: int = 800) -> Weights:
    """Train on ``n_examples`` synthetic examples built from hash-sampled corpus lines.

    The lines teach the CRF what non-PII capitalisation looks like in this corpus. Lines containing
    digits or ``@`` are excluded because they may contain unlabelled PII.
    """
    sample_fraction = min(1.0, 2 * n_examples / max(docs.count(), 1))
    lines = (
        docs.where(xxhash64(sanitize_text("text")) / 2.0**64 + 0.5 <= sample_fraction)
        .select(explode(split(sanitize_text("text"), "\n")).alias("line"))
        .where(length("line").between(*PASSAGE_CHARS) & ~col("line").rlike("[0-9@]"))
        .distinct()
        .orderBy(xxhash64("line"), "line")
        .limit(n_examples)
    )
    return fit_tagger(
        generate_synthetic_examples([row.line for row in lines.collect()], n_examples)
    )


def find_personal_data(
    docs: DataFrame, tagger: Weights, text_col: str = "text"
) -> DataFrame:
    """Add a ``spans`` column of detected PII, sorted by start offset and kind.

    Each span has a ``kind``, a ``start`` and an exclusive ``end``, with offsets in code points.
    Regex spans are always kept and may overlap across kinds. CRF spans that overlap a regex span
    are dropped. Null and empty texts have no spans, and long texts are not truncated.

    Rows are processed independently with no shuffle, so duplicate rows get identical results and
    empty input gives empty output. Other columns are preserved; an existing ``spans`` is replaced.
    """
    schema = "spans array<struct<kind: string, start: long, end: long>>"
    return with_arrow_columns(
        docs,
        sanitize_text(text_col),
        schema,
        lambda texts: [find_all_spans(tagger, texts)],
    )


def mask_personal_data(
    docs: DataFrame, tagger: Weights, text_col: str = "text"
) -> DataFrame:
    """Add a ``masked`` column with each PII span replaced by a placeholder such as ``<EMAIL>``.

    Overlapping spans are merged under the first span's placeholder. Null text becomes empty.
    """
    return with_arrow_columns(
        docs, sanitize_text(text_col), "masked string", partial(_mask_texts, tagger)
    )


def find_all_spans(tagger: Weights, texts: pa.Array) -> list[list[Span]]:
    """Return each text's regex spans and the CRF spans that do not overlap them."""
    candidate_mask = pc.match_substring_regex(texts, "[0-9@]").to_pylist()
    spans_by_row = [
        list(find_pattern_spans(texts[row].as_py())) if is_candidate else []
        for row, is_candidate in enumerate(candidate_mask)
    ]
    regex_offsets: dict[int, set[int]] = {}
    for row, (kind, start, end) in _predict_spans(tagger, texts, find_mentions(texts)):
        if row not in regex_offsets:
            regex_offsets[row] = {
                pos for _, low, high in spans_by_row[row] for pos in range(low, high)
            }
        if regex_offsets[row].isdisjoint(range(start, end)):
            spans_by_row[row].append((kind, start, end))
    return [
        sorted(spans, key=lambda span: (span[1], KINDS.index(span[0])))
        for spans in spans_by_row
    ]


def find_pattern_spans(text: str) -> Iterator[Span]:
    """Yield each pattern's leftmost non-overlapping matches that pass validation."""
    for kind, pattern in PATTERNS.items():
        if kind != "email" or "@" in text:
            for match in pattern.finditer(text):
                if _is_valid_match(kind, match[0]):
                    yield kind, *match.span()


def _is_valid_match(kind: str, candidate: str) -> bool:
    if kind == "email":
        return "@" in candidate
    if kind == "ip":
        octets = [octet.lstrip("0") or "0" for octet in candidate.split(".")]
        return len(octets) == 4 and all(
            len(octet) <= 3 and int(octet) <= 255 for octet in octets
        )
    digits = re.sub("[^0-9]", "", candidate)
    if kind == "phone":
        return 10 <= len(digits) <= 15
    return 14 <= len(digits) <= 19 and _passes_luhn_check(digits)


def _passes_luhn_check(digits: str) -> bool:
    values = (int(digit) * (1 + i % 2) for i, digit in enumerate(reversed(digits)))
    return sum(value // 10 + value % 10 for value in values) % 10 == 0


def _predict_spans(
    tagger: Weights, texts: pa.Array, mentions: Mentions
) -> Iterator[tuple]:
    """Tag tokens and merge adjacent ones with the same PII label into ``(row, span)`` pairs."""
    marginals = compute_marginals(mentions.graph, tagger)
    labels = np.where(
        marginals.max(axis=0) >= MIN_CONFIDENCE, marginals.argmax(axis=0), 0
    )
    continues_span = mentions.continues & (labels == np.roll(labels, 1))
    first_tokens = np.flatnonzero((labels > 0) & ~continues_span)
    last_tokens = np.flatnonzero((labels > 0) & ~np.roll(continues_span, -1))
    rows = mentions.texts[first_tokens]
    starts = _byte_to_char_offsets(texts, rows, mentions.byte_starts[first_tokens])
    ends = _byte_to_char_offsets(texts, rows, mentions.byte_ends[last_tokens])
    kinds = (LABELS[label] for label in labels[first_tokens])
    return zip(rows.tolist(), zip(kinds, starts.tolist(), ends.tolist()), strict=True)


def _byte_to_char_offsets(
    texts: pa.Array, rows: np.ndarray, byte_offsets: np.ndarray
) -> np.ndarray:
    """Convert byte offsets in the concatenated texts to code point offsets within each text."""
    data, text_offsets = to_utf8_buffer(texts)
    continuations = np.flatnonzero(np.frombuffer(data, np.uint8) & 0xC0 == 0x80)
    n_continuations = np.searchsorted(continuations, byte_offsets) - np.searchsorted(
        continuations, text_offsets[rows]
    )
    return byte_offsets - text_offsets[rows] - n_continuations


def _mask_texts(tagger: Weights, texts: pa.Array) -> list[list[str]]:
    results = []
    for text, spans in zip(
        texts.to_pylist(), find_all_spans(tagger, texts), strict=True
    ):
        parts, cursor = [], 0
        for kind, start, end in spans:
            if start >= cursor:
                parts += [text[cursor:start], f"<{kind.upper()}>"]
            cursor = max(cursor, end)
        results.append("".join(parts) + text[cursor:])
    return [results]

"""Extraction of candidate PII tokens, with their features and graph edges.

A token that matches no listed shape, such as a lower-case word, is *plain*. It gets a node if it,
or a matching token in the same text, is in range of a cue. All other plain tokens, cues and link
words are fixed to the label "other".
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from barwright.llm.skip_chain import Graph
from barwright.llm.words import WHITE_SPACE, Words, split_words, to_utf8_buffer

# Cue words that typically precede PII, in English, French, German and Spanish.
CUES = {
    "title": "mr mrs ms miss dr prof mme mlle monsieur madame herr frau sr sra señor".split(),
    "greeting": "dear sincerely regards cher chère cordialement lieber estimado estimada".split(),
    "naming": "name surname patient signed nom prénom vorname nachname nombre apellido".split(),
    "secret": "password passwd token secret key api_key apikey bearer passwort contraseña".split(),
    "account": "account passport ssn iban username login passeport konto pasaporte cuenta".split(),
}
# Words allowed between a cue and its value.
LINK_WORDS = "is was number no id est ist es".split()
MAX_LINK_WORDS = 2

# Token shape patterns. The first match takes precedence.
WORD_SHAPES = {
    "initial": r"^\p{Lu}$",
    "capitalised": r"^\p{Lu}[\pL'’-]*\p{Ll}$",
    "upper": r"^\p{Lu}[\p{Lu}'’-]+$",
    "short_number": r"^[0-9][0-9./-]{0,4}$",
    "long_number": r"^[0-9][0-9./-]+$",
    "code": r"^[A-Z0-9-]+$",
    "long_mix": r"^(?:[^0-9]{0,15}[0-9]){3}.{14,}$",
    "mix": r"[0-9]|\w_\w",
}
INITIAL, PLAIN = 0, len(WORD_SHAPES)

# Types of gap (the separator before a token), from the weakest boundary to the strongest.
SPACE, PAUSE, ASSIGNMENT, NEW_LINE, FULL_STOP = GAPS = range(5)
GAP_BYTES = {PAUSE: b'",;()[]{}<>|', ASSIGNMENT: b"=:", NEW_LINE: b"\n"}
SEPARATORS = WHITE_SPACE + b"".join(GAP_BYTES.values())
STOPS, ORNAMENTS = ".!?", "'’‘“”«»*#$%&`-"
TRIM_CHARS = STOPS + ORNAMENTS

# A cue applies to this many consecutive tokens, such as a first name, an initial and a surname.
MAX_CUE_DISTANCE = 3

# A token's context is 0, the type of cue that applies to it, or ECHO if it repeats a cued token.
# The repeat is weak if that token is plain and not assigned, as most such tokens are ordinary prose.
TITLE = 1
LINK = ECHO = len(CUES) + 1
WEAK_REPEAT = ECHO + 1
# Features cross a shape with a context and a gap, either of which may be a wildcard.
ANY_CONTEXT = WEAK_REPEAT + 1
IN_RUN, AFTER_VALUE, AFTER_PLAIN, ANY_GAP = range(len(GAPS), len(GAPS) + 4)
N_FEATURES = (PLAIN + 1) * (ANY_CONTEXT + 1) * (ANY_GAP + 1)


class Mentions(NamedTuple):
    """Per node: text index, byte range in the concatenated texts, and whether it extends a run."""

    graph: Graph
    texts: np.ndarray
    byte_starts: np.ndarray
    byte_ends: np.ndarray
    continues: np.ndarray


def find_mentions(texts: pa.Array) -> Mentions:
    """Build the graph of candidate mentions for a batch of texts. Edges never cross texts.

    Chain edges connect adjacent tokens. Tokens *match* if they differ only in case, punctuation
    or a possessive. Skip edges connect each token to its previous match, and to the first match
    with the strongest cue, so each node adds at most three edges.
    """
    words = split_words(texts, SEPARATORS, lower=False)
    left_trimmed = pc.utf8_ltrim(words.vocabulary, TRIM_CHARS)
    trimmed = pc.utf8_rtrim(left_trimmed, TRIM_CHARS)
    is_possessive = pc.or_(pc.ends_with(trimmed, "'s"), pc.ends_with(trimmed, "’s"))
    trimmed = pc.if_else(
        is_possessive, pc.utf8_slice_codeunits(trimmed, 0, -2), trimmed
    )
    lowercased = pc.utf8_lower(trimmed)
    word_shapes = _classify_word_shapes(trimmed)
    word_cues = _classify_cues(lowercased)
    is_abbreviation = (
        (word_shapes == INITIAL)
        | (word_cues == TITLE)
        | _to_numpy_mask(pc.equal(lowercased, "no"))
    )
    all_gaps = _classify_gaps(texts, words, is_abbreviation)

    is_eligible = ((word_cues == 0) & (_byte_lengths(trimmed) > 0))[words.codes]
    is_plain = (word_shapes == PLAIN)[words.codes]
    match_keys = (
        pc.replace_substring(lowercased, "-", "").dictionary_encode().indices.to_numpy()
    )
    match_keys = match_keys[words.codes]

    def get_group_ids(positions: np.ndarray) -> np.ndarray:
        return (
            np.searchsorted(words.bounds, positions, "right") * len(lowercased)
            + match_keys[positions]
        )

    cue_positions = np.flatnonzero((word_cues % LINK > 0)[words.codes])
    near_cue = np.unique(
        cue_positions[:, None] + np.arange(1, MAX_LINK_WORDS + MAX_CUE_DISTANCE + 1)
    )
    near_cue = near_cue[near_cue < len(is_eligible)]
    near_cue = near_cue[is_eligible[near_cue]]
    cued_tokens = near_cue[
        _propagate_cues(word_cues, words.codes, all_gaps, is_plain, near_cue)[0] > 0
    ]
    matches = np.flatnonzero(np.isin(match_keys, match_keys[cued_tokens]))
    has_node = ~is_plain
    has_node[matches[np.isin(get_group_ids(matches), get_group_ids(cued_tokens))]] = (
        True
    )

    positions = np.flatnonzero(is_eligible & has_node)
    codes = words.codes[positions]
    gaps = all_gaps[positions]
    cues, continues = _propagate_cues(
        word_cues, words.codes, all_gaps, is_plain, positions
    )
    text_ids = np.searchsorted(words.bounds, positions, "right") - 1
    chained = np.flatnonzero(continues)
    has_shape = ~is_plain[positions]
    is_assigned = gaps == ASSIGNMENT
    cue_strength = (cues > 0) * (1 + (has_shape | is_assigned))
    repeat_edges, (anchors, weaker_matches) = _build_skip_edges(
        get_group_ids(positions), positions, cue_strength
    )
    cues[weaker_matches] = np.where(cue_strength[anchors] > 1, ECHO, WEAK_REPEAT)
    gaps[chained] = np.select(
        [has_shape, is_assigned], [IN_RUN, AFTER_VALUE], AFTER_PLAIN
    )[chained - 1]
    features = [
        (word_shapes[codes] * (ANY_CONTEXT + 1) + context) * (ANY_GAP + 1) + gap
        for context in (cues, ANY_CONTEXT)
        for gap in (gaps, ANY_GAP)
    ]
    starts = (
        words.byte_starts[positions]
        + (_byte_lengths(words.vocabulary) - _byte_lengths(left_trimmed))[codes]
    )
    graph = Graph(
        np.array(features),
        [(chained - 1, chained), repeat_edges, (anchors, weaker_matches)],
    )
    return Mentions(
        graph, text_ids, starts, starts + _byte_lengths(trimmed)[codes], continues
    )


def _to_numpy_mask(values: pa.Array) -> np.ndarray:
    return values.to_numpy(zero_copy_only=False)


def _byte_lengths(values: pa.Array) -> np.ndarray:
    return pc.binary_length(values).to_numpy()


def _classify_word_shapes(words: pa.Array) -> np.ndarray:
    shapes = np.full(len(words), PLAIN)
    unmatched = np.flatnonzero(
        ~_to_numpy_mask(pc.and_(pc.utf8_is_lower(words), pc.utf8_is_alpha(words)))
    )
    for shape, pattern in enumerate(WORD_SHAPES.values()):
        matches = _to_numpy_mask(
            pc.match_substring_regex(words.take(unmatched), pattern)
        )
        shapes[unmatched[matches]] = shape
        unmatched = unmatched[~matches]
    return shapes


def _classify_cues(lowercased: pa.Array) -> np.ndarray:
    """Return each word's cue type (numbered from 1), ``LINK`` for a link word, or 0 otherwise."""
    groups = enumerate([*CUES.values(), LINK_WORDS], 1)
    cue_types = {word: cue_type for cue_type, group in groups for word in group}
    indices = pc.index_in(
        lowercased, value_set=pa.array(list(cue_types), lowercased.type)
    )
    return np.array([*cue_types.values(), 0])[indices.fill_null(-1).to_numpy()]


def _classify_gaps(
    texts: pa.Array, words: Words, is_abbreviation: np.ndarray
) -> np.ndarray:
    """Return the gap type before each token. The start of a text counts as a full stop."""
    gap_by_byte = {
        byte: gap_type
        for gap_type, separators in GAP_BYTES.items()
        for byte in separators
    }
    table = bytes(gap_by_byte.get(byte, SPACE) for byte in range(256))
    gap_types = np.frombuffer(to_utf8_buffer(texts)[0].translate(table), np.uint8)
    separator_offsets = np.flatnonzero(gap_types != SPACE)
    gaps = np.zeros(len(words.codes) + 1, np.uint8)
    np.maximum.at(
        gaps,
        np.searchsorted(words.byte_starts, separator_offsets),
        gap_types[separator_offsets],
    )
    trimmed = pc.utf8_rtrim(words.vocabulary, ORNAMENTS)
    has_terminator = _byte_lengths(pc.ascii_rtrim(trimmed, STOPS)) < _byte_lengths(
        trimmed
    )
    gaps[1:][(has_terminator & ~is_abbreviation)[words.codes]] = FULL_STOP
    gaps[words.bounds] = FULL_STOP
    return gaps


def _find_preceding_cues(
    word_cues: np.ndarray, codes: np.ndarray, gaps: np.ndarray, positions: np.ndarray
) -> np.ndarray:
    """Return the cue type before each position in its sentence, or 0. Skips a few link words."""
    cues = np.zeros(len(positions), np.int64)
    pending = np.arange(len(positions))
    for distance in range(1, MAX_LINK_WORDS + 2):
        pending = pending[gaps[positions[pending] - distance + 1] != FULL_STOP]
        cue_types = word_cues[codes[positions[pending] - distance]]
        cues[pending] = cue_types % LINK
        pending = pending[cue_types == LINK]
    return cues


def _propagate_cues(
    word_cues: np.ndarray,
    codes: np.ndarray,
    gaps: np.ndarray,
    is_plain: np.ndarray,
    positions: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the cue type for each position, and whether it continues the previous token's run.

    Only a plain token can continue a run after another plain token, so the title in
    "Dr. Vale in Paris" does not propagate to "Paris".
    """
    cues = _find_preceding_cues(word_cues, codes, gaps, positions)
    continues = (
        (np.diff(positions, prepend=-2) == 1)
        & (gaps[positions] == SPACE)
        & (is_plain[positions] | ~is_plain[positions - 1])
    )
    chained = np.flatnonzero(continues)
    for _ in range(MAX_CUE_DISTANCE - 1):
        cues[chained] = np.where(cues[chained] > 0, cues[chained], cues[chained - 1])
    return cues, continues


def _build_skip_edges(
    group_ids: np.ndarray, positions: np.ndarray, cue_strength: np.ndarray
) -> list[tuple]:
    order = np.argsort(group_ids, kind="stable")
    earlier, later = order[:-1], order[1:]
    is_skip_edge = (group_ids[earlier] == group_ids[later]) & (
        positions[later] - positions[earlier] > 1
    )
    strength_order = np.argsort(-cue_strength, kind="stable")
    unique_ids, first_indices = np.unique(group_ids[strength_order], return_index=True)
    anchors = strength_order[first_indices][np.searchsorted(unique_ids, group_ids)]
    weaker_matches = np.flatnonzero(cue_strength < cue_strength[anchors])
    return [
        (earlier[is_skip_edge], later[is_skip_edge]),
        (anchors[weaker_matches], weaker_matches),
    ]

"""Brute-force reference implementations of the text operators, written to be easy to verify."""

import math
import re
from collections import Counter, defaultdict
from itertools import combinations

WORD = re.compile(r"[^\x20\x09-\x0D]+")
WORD_PATTERN = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lowercase_ascii(text):
    return (text or "").encode().lower().decode()


def ngrams(words, length):
    return [tuple(words[i : i + length]) for i in range(len(words) - length + 1)]


def find_validated_spans(text):
    """Return (kind, start, end) for valid emails, IPs, cards and phones, by start then kind."""

    def extract_digits(candidate):
        return [int(digit) for digit in re.findall("[0-9]", candidate)]

    def passes_luhn(digits):
        doubled = [sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]]
        return (sum(digits[-1::-2]) + sum(doubled)) % 10 == 0

    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda s: max(map(int, s.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda s: 14 <= len(extract_digits(s)) <= 19
            and passes_luhn(extract_digits(s)),
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda s: 10 <= len(extract_digits(s)) <= 15,
        ),
    }
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def text_measures(text):
    """Return (n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words) for a text."""
    text = text or ""
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    windows = ngrams(words, 8)
    counts = Counter(windows)
    repeated = {
        i + j for i, ngram in enumerate(windows) if counts[ngram] > 1 for j in range(8)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def shingles(text):
    words = WORD.findall(lowercase_ascii(text))
    return set(ngrams(words, min(5, len(words)))) if words else set()


def near_duplicate_groups(texts, threshold_pct):
    """Map each document ID to its shingle count and the minimum ID in its connected component."""
    shingle_sets = {doc_id: shingles(text) for doc_id, text in texts.items()}

    def is_similar(smaller, larger):
        if not smaller or 100 * len(smaller) < threshold_pct * len(larger):
            return False
        n_shared = len(smaller & larger)
        return 100 * n_shared >= threshold_pct * (len(smaller) + len(larger) - n_shared)

    by_size = sorted(shingle_sets, key=lambda doc_id: len(shingle_sets[doc_id]))
    edges = [
        (a, b)
        for a, b in combinations(by_size, 2)
        if is_similar(shingle_sets[a], shingle_sets[b])
    ]
    component_ids = smallest_reachable(texts, edges)
    return {
        doc_id: (len(shingle_sets[doc_id]), component_ids[doc_id]) for doc_id in texts
    }


def smallest_reachable(nodes, edges):
    component_ids = {node: node for node in nodes}
    while any(component_ids[a] != component_ids[b] for a, b in edges):
        for a, b in edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids


def benchmark_overlap(texts, items, window=10):
    """Map each document ID to (word count, matched word count, sorted matched item ID strings)."""
    ngram_index = defaultdict(set)
    for item_id, item_text in items:
        words = WORD_PATTERN.findall(lowercase_ascii(item_text))
        for ngram in ngrams(words, min(window, len(words))) if words else []:
            ngram_index[ngram].add(item_id)
    lengths = set(map(len, ngram_index))
    result = {}
    for doc_id, text in texts.items():
        words = WORD_PATTERN.findall(lowercase_ascii(text))
        hit_positions = set()
        item_ids = set()
        for length in lengths:
            for start, ngram in enumerate(ngrams(words, length)):
                if ngram in ngram_index:
                    hit_positions.update(range(start, start + length))
                    item_ids |= ngram_index[ngram]
        result[doc_id] = (
            len(words),
            len(hit_positions),
            sorted(map(str, item_ids - {None})),
        )
    return result


def deduplicate_lines(texts):
    """Map each document ID to (deduplicated text, original line count, removed line count)."""
    seen, result = set(), {}
    for doc_id, text in sorted(texts.items()):
        if text is None:
            result[doc_id] = None, 0, 0
            continue
        lines, removed = text.split("\n"), set()
        stripped = [line.strip(" \t\x0b\x0c\r") for line in lines]
        for indices in ngrams([i for i, line in enumerate(stripped) if line], 3):
            window = tuple(stripped[i] for i in indices)
            if window in seen:
                removed.update(range(indices[0], indices[-1] + 1))
            seen.add(window)
        remaining_lines = [line for i, line in enumerate(lines) if i not in removed]
        result[doc_id] = "\n".join(remaining_lines), len(lines), len(removed)
    return result


def tokens(text):
    """Split a text into ASCII-lowercased words and append the end token (an empty string)."""
    return [*WORD.findall(lowercase_ascii(text)), ""]


def unigram_scores(texts, train_texts):
    """Map each document ID to (n_tokens, n_known, train_tokens, add-one log10 probability)."""
    counts = Counter(token for text in train_texts for token in tokens(text))
    total = counts.total()
    return {
        doc_id: (
            len(tokens(text)),
            sum(token in counts for token in tokens(text)),
            total,
            sum(
                math.log10((counts[t] + 1) / (total + len(counts) + 1))
                for t in tokens(text)
            ),
        )
        for doc_id, text in texts.items()
    }

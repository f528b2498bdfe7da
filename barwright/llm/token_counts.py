"""Count byte-level BPE tokens without materializing the token sequences."""

import json
from functools import cache, partial
from heapq import heapify, heappop, heappush
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from barwright.llm.frames import with_arrow_columns, sanitize_text
from barwright.llm.memo import MemoCache

# The byte-level pre-tokenizer regex that splits text into chunks. Merges never span chunks.
PRETOKENIZE_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# The Unicode planes that contain letters and numbers, excluding surrogates.
ASSIGNABLE_CODE_POINTS = (range(0xD800), range(0xE000, 0x40000))

MergeRanks = dict[tuple[str, str], int]


def count_tokens(docs: DataFrame, tokenizer_path: str, text: str = "text") -> DataFrame:
    """Add ``n_bytes`` (UTF-8) and ``n_tokens`` using a byte-level BPE ``tokenizer.json``.

    No BOS or EOS token is added; a special token that appears in the text counts as one token.
    Null and empty texts count as 0, and long texts are not truncated. Rows are processed
    independently, so duplicates get equal counts and empty input gives empty output. Other columns
    are preserved unless their names collide with an output column. Requires no shuffle.
    """
    ranks, special_tokens = read_merges(tokenizer_path)
    longest_first = sorted(special_tokens, key=len, reverse=True)
    special_pattern = regex.compile(
        "|".join(map(regex.escape, longest_first)) or "(?!)"
    )
    counts = MemoCache(partial(merged_length, ranks))
    mismatch_pattern, fallback_pattern = _unicode_differences()
    patterns = regex.compile(PRETOKENIZE_PATTERN), regex.compile(
        fallback_pattern, regex.VERSION1
    )

    def count_text_tokens(content: str, use_fallback: bool) -> int:
        parts = special_pattern.split(content)
        split = patterns[use_fallback].findall
        return (
            sum(sum(map(counts.__getitem__, split(part))) for part in parts)
            + len(parts)
            - 1
        )

    def count_batch(texts: pa.Array) -> tuple:
        fallback_flags = pc.match_substring_regex(texts, mismatch_pattern).to_pylist()
        return pc.binary_length(texts), list(
            map(count_text_tokens, texts.to_pylist(), fallback_flags)
        )

    return with_arrow_columns(
        docs, sanitize_text(text), "n_bytes long, n_tokens long", count_batch
    )


def merged_length(ranks: MergeRanks, chunk: str) -> int:
    """Return a chunk's token count (byte length minus applied merges) in O(n log n).

    Symbols form a linked list, and a heap yields the lowest-ranked adjacent pair, leftmost first.
    Stale heap entries, whose pair has changed since they were pushed, are skipped.
    """
    get_rank = ranks.get
    symbols: list[str | None] = list(chunk.encode().decode("latin-1"))
    size = len(symbols)
    pair_ranks = enumerate(map(get_rank, pairwise(symbols)))
    heap = [(rank, left) for left, rank in pair_ranks if rank is not None]
    heapify(heap)
    symbols.append(
        None
    )  # Sentinel for both ends of the list, at index `size` and index -1.
    next_idx = list(range(1, size + 2))
    prev_idx = list(range(-1, size))
    num_merges = 0
    while heap:
        rank, left = heappop(heap)
        right = next_idx[left]
        if get_rank((symbols[left], symbols[right])) != rank:
            continue
        merged = symbols[left] = symbols[left] + symbols[right]
        symbols[right] = None
        successor = next_idx[left] = next_idx[right]
        prev_idx[successor] = left
        num_merges += 1
        if (rank := get_rank((symbols[prev_idx[left]], merged))) is not None:
            heappush(heap, (rank, prev_idx[left]))
        if (rank := get_rank((merged, symbols[successor]))) is not None:
            heappush(heap, (rank, left))
    return size - num_merges


@cache
def _unicode_differences() -> tuple[str, str]:
    """Return a pattern matching inconsistently classified characters, and a fallback pattern.

    ``regex`` and ``tokenizers`` use different Unicode versions. The fallback is a slower variant
    of ``PRETOKENIZE_PATTERN`` that classifies these characters as ``tokenizers`` does.
    """
    characters = "".join(
        chr(code) for block in ASSIGNABLE_CODE_POINTS for code in block
    )
    mismatches = "\U0010ffff"
    fallback = PRETOKENIZE_PATTERN
    for category in r"\p{L}", r"\p{N}":
        runs = Split(Regex(f"[^{category}]+"), "removed").pre_tokenize_str(characters)
        tokenizer_chars = set("".join(run for run, _ in runs))
        regex_chars = set(regex.findall(category, characters))
        codes = set(map(ord, tokenizer_chars ^ regex_chars))
        starts, ends = (
            sorted(c for c in codes if c + step not in codes) for step in (-1, 1)
        )
        if spans := "".join(f"{start:c}-{end:c}" for start, end in zip(starts, ends)):
            mismatches = mismatches + spans
            fallback = fallback.replace(category, f"[{category}~~[{spans}]]")
    return f"[{mismatches}]", fallback


def read_merges(tokenizer_path: str) -> tuple[MergeRanks, list[str]]:
    """Load a tokenizer's merge ranks (bytes represented as Latin-1) and its special tokens."""
    config = json.loads(Path(tokenizer_path).read_text(encoding="utf-8"))
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    added = config.get("added_tokens", [])
    if (
        (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or config.get("normalizer")
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or any(
            model.get(option)
            for option in ("dropout", "end_of_word_suffix", "ignore_merges")
        )
        or any(
            token[option]
            for token in added
            for option in ("lstrip", "rstrip", "single_word")
        )
    ):
        raise ValueError(f"{tokenizer_path} is not a plain byte-level BPE tokenizer")
    # The file maps space and non-printable Latin-1 bytes to code points starting at U+0100.
    remapped_bytes = [
        code for code in range(256) if code == 32 or not chr(code).isprintable()
    ]
    byte_decoder = dict(enumerate(remapped_bytes, 256))
    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    ranks = {
        (left.translate(byte_decoder), right.translate(byte_decoder)): rank
        for rank, (left, right) in enumerate(pairs)
    }
    return ranks, [token["content"] for token in added]

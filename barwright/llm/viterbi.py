"""Streaming Viterbi segmentation of characters into vocabulary pieces."""

import math
import sys
from collections.abc import Iterable, Iterator, Mapping
from functools import partial
from itertools import pairwise

from barwright.llm.memo import MemoCache

# SentencePiece scores an unknown character as the minimum piece score minus this penalty.
UNKNOWN_PENALTY = 10.0

# (piece, length) pairs ending at the same position, from the longest down to a single character.
SuffixMatches = list[tuple[str, int]]


class Lattice:
    """Finds the best path through the candidate segmentations of a text.

    In a unigram vocabulary, scores are log probabilities and a path's score is their sum. In a
    BPE vocabulary, scores only define merge priority, and summing them would select pieces that
    the model never produces. For BPE, a transition has zero cost if merging the characters of its
    two pieces reproduces those pieces, and is disallowed otherwise. Exactly one path uses only
    allowed transitions: the one produced by running BPE on the whole text.
    """

    def __init__(self, scores: Mapping[str, float], merging: bool):
        self.scores = scores
        self.merging = merging
        self.longest = max(map(len, scores))
        self.unknown_score = min(scores.values()) - UNKNOWN_PENALTY
        prefixes = {piece[:end] for piece in scores for end in range(1, len(piece) + 1)}
        self.windows = MemoCache(partial(_match_suffixes, scores, prefixes))
        self.may_follow = MemoCache(partial(_is_stable_pair, scores))

    def pieces(self, characters: Iterable[str]) -> Iterator[str]:
        """Yield each piece of the best path once further input can no longer change it.

        The window holds the latest characters that may still form a single piece, so it is never
        longer than the longest piece. Only paths that end inside it remain active. Pieces before
        the boundary where their backpointers converge are emitted and dropped from the buffer.
        """
        windows = self.windows
        may_follow = self.may_follow
        merging = self.merging
        flush_threshold = self.longest
        window = ""
        best_pieces = [
            ""
        ]  # The piece ending at each boundary; its length is the backpointer.
        path_scores = [0.0]
        for character in characters:
            window, suffixes = windows[window + character]
            if merging:
                for piece, size in suffixes:
                    if size == 1 or may_follow[best_pieces[-size], piece]:
                        break
            else:
                piece = self._likeliest(suffixes, path_scores)
            best_pieces.append(piece)
            if len(best_pieces) > flush_threshold:
                convergence_point = _find_convergence_point(best_pieces, len(window))
                yield from _path(best_pieces, convergence_point)
                del best_pieces[:convergence_point]
                # Back off exponentially when paths do not converge, to keep the total work linear.
                flush_threshold = max(self.longest, 2 * len(best_pieces))
        yield from _path(best_pieces, len(best_pieces) - 1)

    def _likeliest(self, suffixes: SuffixMatches, path_scores: list[float]) -> str:
        """Return the best path's last piece and append the path's score to ``path_scores``."""
        candidate_scores = [
            path_scores[-size] + self.scores.get(piece, self.unknown_score)
            for piece, size in suffixes
        ]
        path_scores.append(max(candidate_scores))
        del path_scores[: -self.longest]
        return suffixes[candidate_scores.index(path_scores[-1])][0]


def _match_suffixes(
    scores: Mapping[str, float], prefixes: set[str], window: str
) -> tuple[str, SuffixMatches]:
    """Return the longest suffix of ``window`` that can start a piece, and its suffix matches."""
    while window not in prefixes and len(window) > 1:
        window = window[1:]
    sizes = (
        size
        for size in range(len(window), 0, -1)
        if size == 1 or window[-size:] in scores
    )
    return window, [(sys.intern(window[-size:]), size) for size in sizes]


def _find_convergence_point(best_pieces: list[str], window_size: int) -> int:
    """Return the latest boundary shared by all paths to the last ``window_size + 1`` boundaries."""
    frontier = set(range(len(best_pieces) - 1 - window_size, len(best_pieces)))
    while len(frontier) > 1:
        latest = max(frontier)
        frontier.remove(latest)
        frontier.add(latest - len(best_pieces[latest]))
    return frontier.pop()


def _path(best_pieces: list[str], boundary: int) -> list[str]:
    reversed_path = []
    while boundary:
        reversed_path.append(best_pieces[boundary])
        boundary -= len(best_pieces[boundary])
    return reversed_path[::-1]


def _is_stable_pair(scores: Mapping[str, float], pair: tuple[str, str]) -> bool:
    """Return whether merging the pair's characters, highest score first, reproduces the pair."""
    get_score, neg_inf = scores.get, -math.inf
    symbols = list("".join(pair))
    merge_scores = [
        get_score(left + right, neg_inf) for left, right in pairwise(symbols)
    ]
    while merge_scores and (best_score := max(merge_scores)) > neg_inf:
        idx = merge_scores.index(best_score)
        merged = symbols[idx] = symbols[idx] + symbols.pop(idx + 1)
        del merge_scores[idx]
        if idx:
            merge_scores[idx - 1] = get_score(symbols[idx - 1] + merged, neg_inf)
        if idx < len(merge_scores):
            merge_scores[idx] = get_score(merged + symbols[idx + 1], neg_inf)
    return symbols == [piece for piece in pair if piece]

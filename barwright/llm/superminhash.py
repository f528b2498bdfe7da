"""Compute shingle sets and SuperMinHash signatures (Ertl, 2017) for batches of texts."""

from itertools import pairwise

import numpy as np
import pyarrow as pa

from barwright.llm.words import (
    GOLDEN_GAMMA,
    sizes_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    hash_ngrams,
    mix64,
    split_words,
)

EMPTY_SLOT = np.iinfo(np.int64).max


def shingle_sets(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes as a flat array with offsets.

    A text with fewer than ``shingle_size`` words has one shingle, or none if it has no words.
    """
    words = split_words(texts)
    word_counts = np.diff(words.bounds)
    padded_offsets = sizes_to_offsets(np.maximum(word_counts, shingle_size))
    padded = np.zeros(padded_offsets[-1], np.uint64)
    padded[concat_ranges(padded_offsets[:-1], word_counts)] = words.hashes()
    shingle_counts = np.maximum(word_counts - shingle_size + 1, word_counts > 0)
    shingles = hash_ngrams(padded, shingle_size)[
        concat_ranges(padded_offsets[:-1], shingle_counts)
    ]
    offsets = sizes_to_offsets(shingle_counts)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    keep_mask = np.ones(len(shingles) + 1, np.bool_)
    keep_mask[1:-1] = shingles[1:] != shingles[:-1]
    keep_mask[offsets] = True
    return shingles[keep_mask[:-1]], sizes_to_offsets(keep_mask)[offsets]


def signatures(elements: np.ndarray, offsets: np.ndarray, n_slots: int) -> np.ndarray:
    """Compute a SuperMinHash signature of length ``n_slots`` for each set.

    Two signatures match in a slot with probability equal to the sets' Jaccard similarity.

    Each element seeds its own permutation of the slots and assigns the slot at rank j a candidate
    value of j plus a random fraction. Each slot keeps its minimum. An element that supplies one
    minimum rarely supplies another, which gives lower variance than independent hashes. Each
    Fisher-Yates step is vectorised over all elements, and a set stops early once all its slots are
    filled, since later ranks cannot produce smaller values.
    """
    min_hashes = np.full((len(offsets) - 1, n_slots), EMPTY_SLOT)
    rng_states = elements
    set_ids = offsets_to_segment_ids(offsets)
    unfinished = np.diff(offsets) > 0
    identity = np.arange(n_slots, dtype=np.min_scalar_type(n_slots))
    # Large sets finish in the first step, so allocate per-element permutations only after it.
    perms = identity
    perm_starts = np.zeros(len(elements), np.int64)
    for rank in range(n_slots):
        rng_states = rng_states + GOLDEN_GAMMA
        random_bits = mix64(rng_states).view(np.int64)
        swap_indices = rank + (
            (random_bits >> 32 & 0xFFFFFFFF) * (n_slots - rank) >> 32
        )
        candidates = rank << 32 | random_bits & 0xFFFFFFFF
        np.minimum.at(
            min_hashes.ravel(),
            set_ids * n_slots + perms[perm_starts + swap_indices],
            candidates,
        )
        unfinished[unfinished] = (min_hashes[unfinished] == EMPTY_SLOT).any(axis=1)
        active = unfinished[set_ids]
        rng_states = rng_states[active]
        set_ids = set_ids[active]
        perm_starts = perm_starts[active]
        swap_indices = swap_indices[active]
        if not len(set_ids):
            break
        if rank == 0:
            perms = np.tile(identity, len(set_ids))
            perm_starts = np.arange(len(set_ids)) * n_slots
        perms[perm_starts + swap_indices] = perms[perm_starts + rank]
    return min_hashes


def band_keys(signature_matrix: np.ndarray, n_bands: int) -> np.ndarray:
    """Hash each signature band to a 64-bit LSH key, seeded so that keys differ across bands."""
    bands = signature_matrix.view(np.uint64).reshape(len(signature_matrix), n_bands, -1)
    keys = mix64(np.arange(1, n_bands + 1, dtype=np.uint64))
    for slot in range(bands.shape[2]):
        keys = mix64(keys + bands[:, :, slot])
    return keys.view(np.int64)

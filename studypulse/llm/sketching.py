"""Compute shingle sets, similarity sketches and exact intersection sizes for a batch of texts."""

from __future__ import annotations

from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pandas as pd

from studypulse.llm.arrays import enumerate_runs, mix, offsets_of, is_run_start
from studypulse.llm.words import Words

_EMPTY = np.iinfo(np.uint64).max
# Sketch values store the round number in their high bits, so values from earlier rounds are always smaller.
_ROUND_BITS = 16
_HASHES_PER_STEP = 1 << 16
_MATRIX_CELLS = 1 << 21


def hashed_shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes, and the text index of each shingle."""
    return _build_shingle_sets(
        words,
        words.hashes(fold_case=True)[0],
        size,
        lambda prefix, word: mix(prefix) ^ word,
    )


def exact_shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return shingles like ``hashed_shingles``, but as collision-free codes valid only within this batch."""

    def encode_pair(prefix: np.ndarray, word: np.ndarray) -> np.ndarray:
        return pd.factorize(prefix << np.uint64(32) | word)[0].astype(np.uint64)

    return _build_shingle_sets(words, words.codes(fold_case=True), size, encode_pair)


def _build_shingle_sets(
    words: Words,
    word_codes: np.ndarray,
    size: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> tuple[np.ndarray, np.ndarray]:
    """Build each text's shingle set. Short texts are zero-padded to one shingle; texts without words have none."""
    counts = np.maximum(words.counts - size + 1, np.minimum(words.counts, 1))
    text_indices, positions = enumerate_runs(counts)
    starts = words.offsets[text_indices] + positions
    text_ends = words.offsets[text_indices + 1]
    shingles = word_codes[starts]
    for offset in range(1, size):
        shingles = combine(
            shingles,
            word_codes.take(starts + offset, mode="clip")
            * (starts + offset < text_ends),
        )
    for start, stop in pairwise(offsets_of(counts).tolist()):
        shingles[start:stop].sort()
    is_first = is_run_start(shingles, text_indices)
    return shingles[is_first], text_indices[is_first]


def compute_similarity_sketches(
    elements: np.ndarray, set_indices: np.ndarray, n_sets: int, n_bins: int
) -> np.ndarray:
    """Return a sketch of ``n_bins`` values per set.

    The probability that two sketches match in a given bin equals the sets' Jaccard similarity.

    Implements "Fast Similarity Sketching" (Dahlgaard, Knudsen and Thorup, 2017). In each of the first
    ``n_bins`` rounds, every element is hashed to a bin, and each bin keeps its minimum value. A set is
    complete once all its bins are filled, which takes a single round for large sets. Each of ``n_bins``
    further rounds assigns all elements to one fixed bin, so no bin stays empty. The fraction of matching
    bins satisfies the same concentration bounds as with independent hash functions.
    """
    sketches = np.full((n_sets, n_bins), _EMPTY)
    next_round = 0
    while len(elements):
        # Extra rounds do not affect the result, so batch many rounds together when few sets remain.
        rounds = np.arange(
            next_round,
            min(next_round + 1 + _HASHES_PER_STEP // len(elements), 2 * n_bins),
            dtype=np.uint64,
        )
        hashes = mix(elements ^ mix(rounds)[:, None])
        bins = (hashes & np.uint64(0xFFFFFFFF)) * np.uint64(n_bins) >> np.uint64(32)
        bins[rounds >= n_bins] = rounds[rounds >= n_bins, None] - np.uint64(n_bins)
        values = rounds[:, None] << np.uint64(64 - _ROUND_BITS) | hashes >> np.uint64(
            _ROUND_BITS
        )
        np.minimum.at(
            sketches.ravel(),
            (set_indices * n_bins + bins.view(np.int64)).ravel(),
            values.ravel(),
        )
        is_active = (sketches == _EMPTY).any(axis=1)[set_indices]
        elements = elements[is_active]
        set_indices = set_indices[is_active]
        next_round = next_round + len(rounds)
    return sketches


def compute_band_keys(sketches: np.ndarray, n_bands: int) -> np.ndarray:
    """Return one LSH key per band of each sketch, seeded by band index so keys do not match across bands."""
    keys = np.arange(n_bands, dtype=np.uint64)
    for values in np.split(sketches, sketches.shape[1] // n_bands, axis=1):
        keys = mix(keys) ^ values
    return keys.view(np.int64)


def compute_intersection_sizes(
    elements: np.ndarray,
    set_indices: np.ndarray,
    left_mask: np.ndarray,
    right_mask: np.ndarray,
) -> np.ndarray:
    """Return pairwise intersection sizes of the left and right sets. Not valid for a set paired with itself."""
    columns = pd.factorize(elements)[0]
    is_shared = np.bincount(columns) > 1
    for mask in (left_mask, right_mask):
        is_shared &= np.bincount(columns, mask[set_indices]) > 0
    set_indices = set_indices[is_shared[columns]]
    columns = (np.cumsum(is_shared) - 1)[columns[is_shared[columns]]]
    n_columns = int(is_shared.sum())
    chunk_size = max(_MATRIX_CELLS // len(left_mask), 1)
    intersection_sizes = np.zeros((left_mask.sum(), right_mask.sum()), np.int64)
    for chunk_start in range(0, n_columns, chunk_size):
        in_chunk = (columns >= chunk_start) & (columns < chunk_start + chunk_size)
        membership = np.zeros(
            (len(left_mask), min(chunk_size, n_columns - chunk_start)), np.float32
        )
        membership[set_indices[in_chunk], columns[in_chunk] - chunk_start] = 1
        intersection_sizes += (membership[left_mask] @ membership[right_mask].T).astype(
            np.int64
        )
    return intersection_sizes

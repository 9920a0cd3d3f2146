"""Shingle sets and fast similarity sketches for exact and approximate text comparison.

A text's shingles are its distinct n-grams of ``shingle_size`` words, with ASCII letters lowercased.
A shorter text has a single shingle of all its words, and a text without words has none.
"""

from collections.abc import Sequence

import numpy as np

from spokehouse.llm.words import (
    RollingHash,
    WordBatch,
    combine_hashes,
    mix_hash,
    concat_with_source_indices,
    spread,
)

_EMPTY_BIN = np.iinfo(np.uint64).max
_VALUE_BITS = 44


def shingle_set(text: bytes, shingle_size: int) -> set[tuple[bytes, ...]]:
    """Return a text's unhashed shingles, for exact comparison."""
    words = text.lower().split()
    return set(
        zip(*(words[offset:] for offset in range(min(shingle_size, len(words)))))
    )


def hashed_shingle_sets(texts: Sequence[bytes], shingle_size: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text."""
    words = WordBatch([text.lower() for text in texts])
    lengths = np.minimum(words.counts, shingle_size)
    shingle_counts = np.where(words.counts > 0, words.counts - lengths + 1, 0)
    starts = spread(words.bounds[:-1], shingle_counts)
    hashes = RollingHash(words.hashes()).of(
        starts, starts + np.repeat(lengths, shingle_counts)
    )
    sorted_hashes = map(np.sort, np.split(hashes, np.cumsum(shingle_counts)[:-1]))
    return [np.append(row[:1], row[1:][row[1:] != row[:-1]]) for row in sorted_hashes]


def compute_fast_sketches(
    shingle_sets: Sequence[np.ndarray], n_bins: int
) -> np.ndarray:
    """Compute a sketch of ``n_bins`` values for each set.

    The fraction of matching bins in two sketches estimates the Jaccard similarity of their sets.

    Implements Dahlgaard, Knudsen and Thorup, "Fast Similarity Sketching" (2017). Each round hashes
    every element to a bin and a value, and each bin keeps the minimum value from the earliest
    round. After ``n_bins`` rounds, each further round assigns all elements to one specific bin, so
    no bin of a non-empty set stays empty. A set is finished once its bins are full, which takes a
    single round for a large set. The estimate has Chernoff-style bounds.
    """
    sketches = np.full((len(shingle_sets), n_bins), _EMPTY_BIN)
    set_indices, elements = concat_with_source_indices(shingle_sets)
    is_incomplete = np.array([len(shingles) > 0 for shingles in shingle_sets])
    for round_no in range(2 * n_bins):
        if not len(elements):
            break
        hashes = mix_hash(elements, round_no)
        hashed_bin = (hashes >> _VALUE_BITS).astype(np.int64) * n_bins >> (
            64 - _VALUE_BITS
        )
        target_bin = hashed_bin if round_no < n_bins else round_no - n_bins
        values = hashes & (2**_VALUE_BITS - 1) | round_no << _VALUE_BITS
        np.minimum.at(sketches.ravel(), set_indices * n_bins + target_bin, values)
        is_incomplete[is_incomplete] = (sketches[is_incomplete] == _EMPTY_BIN).any(
            axis=1
        )
        is_active = is_incomplete[set_indices]
        elements = elements[is_active]
        set_indices = set_indices[is_active]
    return sketches


def compute_lsh_buckets(sketches: np.ndarray, n_bands: int) -> np.ndarray:
    """Split each sketch into ``n_bands`` equal bands and hash each band's index and values."""
    band_rows = sketches.reshape(len(sketches), n_bands, -1).transpose(2, 0, 1)
    return combine_hashes(mix_hash(np.arange(n_bands)), *mix_hash(band_rows)).view(
        np.int64
    )

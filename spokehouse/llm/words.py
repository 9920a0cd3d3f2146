"""Vectorized word tokenization and hashing for batches of texts, using NumPy.

A word is a maximal run of characters other than space, tab, line feed, vertical tab, form feed
and carriage return. Hashes are 64-bit and depend only on content, so they are stable across tasks.
"""

import string
from collections.abc import Sequence

import numpy as np
import xxhash

# SplitMix64 finalizer multipliers and the odd 64-bit golden ratio constant.
_MIX_FACTORS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
_GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15

# Maximum word size for vectorized hashing in 8-byte blocks. Longer words are hashed individually.
_SHORT_WORD_BYTES = 32

_PUNCTUATION_TABLE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)


def replace_punctuation(text: bytes) -> bytes:
    """Replace each ASCII punctuation character with a space."""
    return text.translate(_PUNCTUATION_TABLE)


def mix_hash(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Apply a bijective 64-bit mixing function. Each seed gives an independent hash function."""
    mixed = values.astype(np.uint64) + np.uint64((seed + 1) * _GOLDEN_RATIO_64 % 2**64)
    for shift, factor in zip((30, 27), _MIX_FACTORS):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    return mixed ^ (mixed >> np.uint64(31))


def combine_hashes(*parts: np.ndarray) -> np.ndarray:
    """Combine hash arrays element-wise. The result depends on argument order."""
    combined = parts[0]
    for part in parts[1:]:
        combined = combined * np.uint64(_GOLDEN_RATIO_64) + part
    return mix_hash(combined)


def spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Expand the ranges given by ``starts`` and ``lengths`` into a flat array of indices."""
    offsets = np.cumsum(lengths) - lengths
    return np.repeat(starts - offsets, lengths) + np.arange(lengths.sum())


def concat_with_source_indices(
    arrays: Sequence[np.ndarray],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the source array index of each value, and the concatenated values."""
    return np.repeat(np.arange(len(arrays)), list(map(len, arrays))), np.concatenate(
        arrays
    )


def window_coverage_mask(starts: np.ndarray, length: int, size: int) -> np.ndarray:
    """Return a mask of the positions covered by any window. ``starts`` must be distinct."""
    deltas = np.zeros(size + 1, np.int32)
    deltas[starts] += 1
    deltas[starts + length] -= 1
    return np.cumsum(deltas[:-1]) > 0


def is_repeated(values: np.ndarray) -> np.ndarray:
    """Return a mask of duplicated values, including their first occurrences."""
    _, inverse, counts = np.unique(values, return_inverse=True, return_counts=True)
    return counts[inverse] > 1


class RollingHash:
    """Polynomial rolling hash over a sequence of hashes, with constant-time range queries."""

    def __init__(self, hashes: np.ndarray):
        def compute_powers(base: int) -> np.ndarray:
            return np.cumprod(np.full(len(hashes) + 1, base, np.uint64))

        self._sums = np.zeros(len(hashes) + 1, np.uint64)
        np.cumsum(hashes * compute_powers(_GOLDEN_RATIO_64)[:-1], out=self._sums[1:])
        self._rewind = compute_powers(pow(_GOLDEN_RATIO_64, -1, 2**64))

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return the hash of each range from ``starts`` (inclusive) to ``ends`` (exclusive)."""
        return (self._sums[ends] - self._sums[starts]) * self._rewind[starts]


class WordBatch:
    """A batch of tokenized UTF-8 texts, with words indexed consecutively across texts.

    Word ``i`` is ``data[starts[i]:ends[i]]`` and belongs to text ``owners[i]``. Text ``t`` has
    ``counts[t]`` words, starting at word index ``bounds[t]``.
    """

    def __init__(self, texts: Sequence[bytes]):
        self.data = b"\n".join([b"", *texts, b" " * 8])
        self.codes = np.frombuffer(self.data, np.uint8)
        is_whitespace = (self.codes == 0x20) | (
            (self.codes >= 0x09) & (self.codes <= 0x0D)
        )
        word_boundaries = np.flatnonzero(is_whitespace[1:] != is_whitespace[:-1]) + 1
        self.starts = word_boundaries[0::2]
        self.ends = word_boundaries[1::2]
        text_starts = np.cumsum([0, *(len(text) + 1 for text in texts)])
        self.bounds = np.searchsorted(self.starts, text_starts)
        self.counts = np.diff(self.bounds)
        self.owners = np.repeat(np.arange(len(texts)), self.counts)

    def __len__(self) -> int:
        return len(self.starts)

    def hashes(self) -> np.ndarray:
        """Return the hash of each word."""
        lengths = self.ends - self.starts
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        hashes = mix_hash(lengths)
        pending = np.arange(len(self))
        for offset in range(0, _SHORT_WORD_BYTES, 8):
            remaining_bytes = lengths[pending] - offset
            excess_bits = (8 * np.maximum(8 - remaining_bytes, 0)).astype(np.uint64)
            block = uint64_view[self.starts[pending] + offset] << excess_bits
            hashes[pending] = mix_hash(hashes[pending] ^ block)
            pending = pending[remaining_bytes > 8]
        for i in pending:
            hashes[i] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[i] : self.ends[i]]
            )
        return hashes

    def window_starts(self, length: int) -> np.ndarray:
        """Return the start index of every window of ``length`` words within a single text."""
        return spread(self.bounds[:-1], np.maximum(self.counts - length + 1, 0))

    def characters(self) -> np.ndarray:
        """Return the number of code points in each word."""
        return self.ends - self.starts - self.count_bytes(bytes(range(0x80, 0xC0)))

    def count_bytes(self, wanted: bytes) -> np.ndarray:
        """Count the bytes of each word that are in ``wanted``, which must exclude whitespace."""
        mask = self.data.translate(bytes(code in wanted for code in range(256)))
        positions = np.flatnonzero(np.frombuffer(mask, bool))
        return np.bincount(
            np.searchsorted(self.ends, positions, "right"), minlength=len(self)
        )

    def line_starts(self) -> np.ndarray:
        """Return the index of the first word of each non-blank line."""
        is_line_start = np.zeros(len(self) + 1, bool)
        is_line_start[
            np.searchsorted(self.starts, np.flatnonzero(self.codes == 0x0A))
        ] = True
        return np.flatnonzero(is_line_start[:-1])

    def per_text(
        self, values: np.ndarray | None, indices: np.ndarray | slice = slice(None)
    ) -> np.ndarray:
        """Sum the integer ``values`` of the words at ``indices`` by text, or count them if None."""
        return np.bincount(self.owners[indices], values, len(self.counts)).astype(
            np.int64
        )

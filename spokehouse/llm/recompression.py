"""Recompression of word sequences, used to select an anchor for each sliding window of words.

Recompression (Jeż, "Recompression: a simple and powerful technique for word equations", 2016)
shortens a sequence in rounds. Each round replaces every run of one symbol with a new symbol,
partitions the symbols into left and right sets, and replaces every adjacent left-right pair with a
new symbol. A symbol's name and side are hashes of its content, so names are consistent across
tasks without a shared dictionary.

Equal passages compress identically except near their boundaries. To bound that effect exactly,
each symbol tracks its *context*: the range of words that determined it. The symbol occurs wherever
those words do, so equal windows share all symbols whose context lies within the window.
"""

from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

import numpy as np

from spokehouse.llm.words import combine_hashes, mix_hash

_UNBOUNDED_CONTEXT = 2**29


class Symbols(NamedTuple):
    """Symbol ``i`` spans words ``start[i]:end[i]`` and has the context ``low[i]:high[i]``."""

    name: np.ndarray
    start: np.ndarray
    end: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def take(self, indices: np.ndarray) -> "Symbols":
        """Return the symbols at the given indices."""
        return Symbols(*(values[indices] for values in self))


def build_compound_symbols(word_hashes: np.ndarray, max_context: int) -> Symbols:
    """Return all merged symbols whose context spans at most ``max_context`` words."""
    return Symbols(
        *map(np.concatenate, zip(*_iter_recompression_rounds(word_hashes, max_context)))
    )


def select_window_anchors(
    word_hashes: np.ndarray, starts: np.ndarray, window: int
) -> Symbols:
    """For each window, select the longest symbol whose context it contains, or its first word.

    The anchor depends only on the window's words. Contexts are limited to half a window so that
    many adjacent windows share an anchor.
    """
    symbols = build_compound_symbols(word_hashes, window // 2)
    # Rank by length, then name. The low bits hold the 1-based symbol index and break ties.
    rank = (symbols.end - symbols.start).astype(np.uint64) << np.uint64(52)
    rank |= symbols.name >> np.uint64(44) << np.uint64(32)
    rank |= np.arange(1, len(rank) + 1, dtype=np.uint64)

    # A symbol is a candidate for windows starting from high - window to low. Cover that range
    # with two overlapping intervals of length `span`, then take a sliding maximum.
    span = (window + 1) // 2
    best_rank = np.zeros(len(word_hashes) + window, np.uint64)
    np.maximum.at(best_rank, symbols.high, rank)
    np.maximum.at(best_rank, symbols.low + window - span + 1, rank)
    covered = 1
    while covered < span:
        step = min(covered, span - covered)
        best_rank[step:] = np.maximum(best_rank[step:], best_rank[:-step])
        covered += step

    anchor_indices = (best_rank[starts + window] & np.uint64(2**32 - 1)).astype(
        np.int64
    ) - 1
    fallback = starts[anchor_indices < 0]
    anchor_indices[anchor_indices < 0] = len(rank) + np.arange(len(fallback))
    first_words = Symbols(
        word_hashes[fallback], fallback, fallback + 1, fallback, fallback + 1
    )
    return Symbols(*map(np.concatenate, zip(symbols, first_words))).take(anchor_indices)


def _iter_recompression_rounds(
    word_hashes: np.ndarray, max_context: int
) -> Iterator[Symbols]:
    """Yield each step's new symbols within ``max_context``, until every context exceeds it."""
    # A sentinel at each end has an unbounded context, which propagates to dependent symbols.
    offsets = np.arange(-1, len(word_hashes) + 1, dtype=np.int32)
    symbols = Symbols(
        np.pad(word_hashes, 1), offsets, offsets + 1, offsets.copy(), offsets + 1
    )
    symbols.low[0], symbols.high[-1] = -_UNBOUNDED_CONTEXT, _UNBOUNDED_CONTEXT
    padded = np.pad(word_hashes, (0, 2))
    for step in count():
        symbols, is_new = (
            _merge_pairs(symbols, step) if step % 2 else _merge_runs(symbols, padded)
        )
        is_local = symbols.high - symbols.low <= max_context
        yield symbols.take(np.flatnonzero(is_new & is_local))
        if not is_local.any():
            return


def _merge_runs(
    symbols: Symbols, word_hashes: np.ndarray
) -> tuple[Symbols, np.ndarray]:
    """Merge each run of equal symbols into one, identified by the symbol and run length."""
    name, start, end, low, high = symbols
    # One adjacent word usually proves that a neighbour differs. The neighbour's full context is
    # only needed when it does not.
    needs_left = word_hashes[start - 1] == word_hashes[end - 1]
    needs_right = word_hashes[end] == word_hashes[start]
    widened = Symbols(
        name, start, end, np.minimum(low, start - 1), np.maximum(high, end + 1)
    )
    return _merge_adjacent(widened, name[:-1] == name[1:], needs_left, needs_right)


def _merge_pairs(symbols: Symbols, step: int) -> tuple[Symbols, np.ndarray]:
    """Merge adjacent left-right pairs. ``step`` selects the hash bit that assigns the sides."""
    is_left = (symbols.name >> np.uint64(step % 64) & np.uint64(1)).astype(bool)
    return _merge_adjacent(symbols, is_left[:-1] & ~is_left[1:], ~is_left, is_left)


def _merge_adjacent(
    symbols: Symbols,
    merge_with_next: np.ndarray,
    needs_left: np.ndarray,
    needs_right: np.ndarray,
) -> tuple[Symbols, np.ndarray]:
    """Merge adjacent symbols and return the result with a mask of the new ones.

    A symbol's context expands to include that of each neighbour it depends on, merged or not.
    """
    name, start, end, low, high = symbols
    first_indices = np.flatnonzero(np.append(True, ~merge_with_next))
    last_indices = np.append(first_indices[1:], len(name)) - 1

    def merge_bounds(bounds: np.ndarray, reducer: np.ufunc) -> np.ndarray:
        widened = bounds.copy()
        widened[1:] = reducer(
            bounds[1:], np.where(needs_left[1:], bounds[:-1], bounds[1:])
        )
        widened[:-1] = reducer(
            widened[:-1], np.where(needs_right[:-1], bounds[1:], bounds[:-1])
        )
        return reducer.reduceat(widened, first_indices)

    is_new = last_indices > first_indices
    names = name[first_indices]
    first = first_indices[is_new]
    last = last_indices[is_new]
    names[is_new] = combine_hashes(name[first], name[last], mix_hash(last - first))
    context_bounds = merge_bounds(low, np.minimum), merge_bounds(high, np.maximum)
    return (
        Symbols(names, start[first_indices], end[last_indices], *context_bounds),
        is_new,
    )

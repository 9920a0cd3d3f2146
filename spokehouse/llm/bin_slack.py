"""Bin packing over a histogram of item lengths, using the minimum bin slack heuristic.

See Gupta and Ho, "A new heuristic algorithm for the one-dimensional bin-packing problem" (1999),
and Fleszar and Hindi (2002) for seeding each bin with the longest item. The histogram has at most
one entry per possible length, so the running time does not depend on the number of items.
"""

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence


def pack_minimum_slack(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter[int], int]]:
    """Pack all items, yielding each pattern (item counts by length) and how many bins use it.

    Each pattern combines the longest remaining item with the subset that best fills the bin.
    The pattern is repeated as many times as the remaining items allow.
    """
    remaining = {length: count for length, count in histogram.items() if count}
    lengths = sorted(remaining)
    if lengths and not 0 < lengths[0] <= lengths[-1] <= capacity:
        raise ValueError(f"Lengths must be from 1 to {capacity}")
    while lengths:
        longest = lengths[-1]
        remaining[longest] -= 1
        pattern = solve_subset_sum(lengths, remaining, capacity - longest)
        remaining[longest] += 1
        pattern[longest] += 1
        num_bins = min(remaining[length] // count for length, count in pattern.items())
        for length, count in pattern.items():
            remaining[length] -= num_bins * count
            if not remaining[length]:
                del lengths[bisect_right(lengths, length) - 1]
        yield pattern, num_bins


def solve_subset_sum(
    lengths: Sequence[int], available: Mapping[int, int], capacity: int
) -> Counter[int]:
    """Return the subset with the largest sum within ``capacity``. ``lengths`` must be ascending.

    Bit s of the bitset ``reachable`` is set if a subset of the items so far sums to s. Long items
    are tried first and the search stops at the first exact fit, saving short items for later bins.
    """
    reachable = 1
    mask = (2 << capacity) - 1
    steps = []
    for length, count in _binary_split_items(lengths, available, capacity):
        steps.append((length, count, reachable))
        reachable |= (reachable << length * count) & mask
        if reachable >> capacity:
            break
    selected = Counter()
    total = reachable.bit_length() - 1
    for length, count, prev_reachable in reversed(steps):
        if not total:
            break
        if not prev_reachable >> total & 1:
            selected[length] += count
            total -= length * count
    return selected


def _binary_split_items(
    lengths: Sequence[int], available: Mapping[int, int], capacity: int
) -> Iterator[tuple[int, int]]:
    """Yield the usable items in groups of 1, 2, 4 and so on, which can combine into any count."""
    for length in reversed(lengths[: bisect_right(lengths, capacity)]):
        remaining = min(available[length], capacity // length)
        group_size = 1
        while remaining > 0:
            yield length, min(group_size, remaining)
            remaining -= group_size
            group_size *= 2

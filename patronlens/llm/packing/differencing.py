"""Bin packing into fixed-capacity windows using Karmarkar-Karp multiway differencing."""

import heapq
from bisect import insort
from collections.abc import Sequence
from math import ceil
from typing import NamedTuple


class Piece(NamedTuple):
    """A contiguous slice of an item: ``length`` units beginning at offset ``start``."""

    item: int
    start: int
    length: int


def partition_balanced(sizes: Sequence[int], n_subsets: int) -> list[list[int]]:
    """Partition the indices of ``sizes`` into at most ``n_subsets`` subsets with nearly equal sums.

    Each size starts as its own partition with one non-empty subset. The two partitions with the largest spread are
    repeatedly merged, pairing the heaviest subsets of one with the lightest of the other, until one remains. Partitions
    store only non-empty subsets, in ascending order of sum, so merge cost scales with the smaller partition rather
    than with ``n_subsets``.
    """
    heap = [(-size, item, [(size, [item])]) for item, size in enumerate(sizes)]
    heapq.heapify(heap)
    while len(heap) > 1:
        (_, tie_breaker, first), (_, _, second) = heapq.heappop(heap), heapq.heappop(
            heap
        )
        smaller, larger = sorted((first, second), key=len)
        n_pairs = max(0, len(smaller) + len(larger) - n_subsets)
        pairs = zip(smaller[:n_pairs], reversed(larger[:n_pairs]))
        smaller[:n_pairs] = [
            (sum_a + sum_b, items_a + items_b)
            for (sum_a, items_a), (sum_b, items_b) in pairs
        ]
        del larger[:n_pairs]
        for subset in smaller:
            insort(larger, subset)
        min_sum = larger[0][0] if len(larger) == n_subsets else 0
        heapq.heappush(heap, (min_sum - larger[-1][0], tie_breaker, larger))
    return [items for _, items in heap[0][2]] if heap else []


def pack_windows(
    lengths: Sequence[int], capacity: int, max_growth: float
) -> list[list[Piece]]:
    """Pack items into windows of at most ``capacity`` units, assigning every unit exactly once.

    Long items fill whole windows first. The remainders are balanced across the minimum number of windows that could
    hold them. Windows within capacity are finalised, and overfull ones are rebalanced with extra windows for their
    overflow. If the remainders still do not fit after the window count has grown by the fraction ``max_growth`` (for
    example, when all are just over half a window), they are split at the point of overflow.
    """
    full_windows, remainders = [], []
    for item, length in enumerate(lengths):
        remainder = length % capacity
        full_windows += (
            [Piece(item, start, capacity)]
            for start in range(0, length - remainder, capacity)
        )
        if remainder:
            remainders.append(Piece(item, length - remainder, remainder))
    n_windows = ceil(_load(remainders) / capacity)
    max_windows = ceil(n_windows * (1 + max_growth))
    finalised = []
    while True:
        overfull = []
        for indices in partition_balanced(
            [piece.length for piece in remainders], n_windows
        ):
            window = sorted(remainders[idx] for idx in indices)
            (overfull if _load(window) > capacity else finalised).append(window)
        if not overfull:
            return full_windows + finalised
        if len(finalised) + len(overfull) >= max_windows:
            return full_windows + _redistribute_overflow(finalised + overfull, capacity)
        remainders = [piece for window in overfull for piece in window]
        n_windows = min(
            max_windows - len(finalised), ceil(_load(remainders) / capacity)
        )


def _redistribute_overflow(
    windows: list[list[Piece]], capacity: int
) -> list[list[Piece]]:
    """Trim overfull windows in place and move the overflow into windows with spare capacity."""
    overflow = []
    for window in windows:
        overflow += _pop_units(window, _load(window) - capacity)
    for window in sorted(windows, key=_load):
        window += _pop_units(overflow, capacity - _load(window))
    return windows


def _pop_units(pieces: list[Piece], n_units: int) -> list[Piece]:
    """Remove and return up to ``n_units`` units from the end of ``pieces``, splitting a piece if needed."""
    popped = []
    while pieces and n_units > 0:
        item, start, length = pieces.pop()
        remaining = max(0, length - n_units)
        if remaining:
            pieces.append(Piece(item, start, remaining))
        popped.append(Piece(item, start + remaining, length - remaining))
        n_units -= length
    return popped


def _load(window: list[Piece]) -> int:
    return sum(piece.length for piece in window)

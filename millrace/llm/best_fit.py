"""Best-fit decreasing over a histogram of item lengths, with a segment tree over the bins' remaining capacities.

Items of equal length are interchangeable, as are bins with equal remaining capacity. A single tree lookup can
therefore assign a range of items to a range of bins, with the same result as placing them one by one. Runtime and
plan size are bounded by the capacity, regardless of the item count: each length splits at most a few bin ranges,
and a range's remaining capacity more than halves whenever it is filled.
"""

from collections.abc import Mapping
from typing import NamedTuple


class PlacementStep(NamedTuple):
    """Assignment of items `first_item` to `last_item` (in decreasing order), all of `length`, to consecutive bins.

    Starting at `first_bin`, each bin receives `per_bin` items, the first of them at `first_offset`.
    """

    length: int
    first_item: int
    last_item: int
    first_bin: int
    per_bin: int
    first_offset: int


class OpenBins:
    """Bin ranges indexed by remaining capacity. Each segment tree node stores the maximum in its subtree."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._greatest = [0] * (2 * self._leaves)
        self._runs: list[list[range]] = [[] for _ in range(capacity + 1)]

    def add(self, free_space: int, bins: range) -> None:
        if free_space and bins:
            self._runs[free_space].append(bins)
            self._refresh(free_space)

    def take_tightest(self, length: int) -> tuple[int, range] | None:
        """Remove and return a bin range with the least free space that fits `length`, in log2(capacity) steps."""
        if self._greatest[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node if self._greatest[2 * node] >= length else 2 * node + 1
        free_space = node - self._leaves
        bins = self._runs[free_space].pop()
        self._refresh(free_space)
        return free_space, bins

    def _refresh(self, free_space: int) -> None:
        node = self._leaves + free_space
        self._greatest[node] = free_space if self._runs[free_space] else 0
        while node := node // 2:
            self._greatest[node] = max(
                self._greatest[2 * node], self._greatest[2 * node + 1]
            )


def best_fit_decreasing(
    histogram: Mapping[int, int], capacity: int
) -> list[PlacementStep]:
    """Place `histogram[length]` items of each length, longest first, each in the fullest bin that still fits it."""
    if not all(length and 0 < length <= capacity for length in histogram):
        raise ValueError(f"lengths must be from 1 to {capacity}")
    open_bins = OpenBins(capacity)
    steps = []
    num_placed = num_bins = 0
    for length, num_pending in sorted(histogram.items(), reverse=True):
        while num_pending:
            if not (best_fit := open_bins.take_tightest(length)):
                num_new_bins = -(-num_pending // (capacity // length))
                best_fit = capacity, range(num_bins, num_bins + num_new_bins)
                num_bins += num_new_bins
            free_space, bins = best_fit
            per_bin = min(free_space // length, num_pending)
            filled_bins = bins[: num_pending // per_bin]
            num_items = len(filled_bins) * per_bin
            steps.append(
                PlacementStep(
                    length,
                    num_placed,
                    num_placed + num_items - 1,
                    filled_bins.start,
                    per_bin,
                    capacity - free_space,
                )
            )
            open_bins.add(free_space, bins[len(filled_bins) :])
            open_bins.add(free_space - per_bin * length, filled_bins)
            num_placed = num_placed + num_items
            num_pending = num_pending - num_items
    return steps

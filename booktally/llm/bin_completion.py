"""Bin packing on a histogram of item lengths, using bin completion (Korf, 2002 and 2003).

Items of equal length are interchangeable, so a packing is a short list of *patterns*, each with the
number of bins that use it. Its size depends on the capacity, not on the item count.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np

# The contents of one bin as (length, item count) pairs, in descending order of length.
BinPattern = tuple[tuple[int, int], ...]
Packing = list[tuple[BinPattern, int]]

_LENGTHS_PER_STEP = 64


def count_bins(packing: Packing) -> int:
    """Return the number of bins in the packing."""
    return sum(num_bins for _, num_bins in packing)


def best_fit_decreasing(counts: Mapping[int, int], capacity: int) -> Packing:
    """Assign each item, longest first, to the fullest bin it fits in."""
    bins_by_space: dict[int, Packing] = defaultdict(list)
    bins_by_space[capacity].append(((), sum(counts.values())))
    for length in sorted(counts, reverse=True):
        remaining = counts[length]
        while remaining:
            space = next(
                space for space in range(length, capacity + 1) if bins_by_space[space]
            )
            pattern, num_bins = bins_by_space[space].pop()
            per_bin = min(space // length, remaining)
            bins_used = min(num_bins, remaining // per_bin)
            if bins_used < num_bins:
                bins_by_space[space].append((pattern, num_bins - bins_used))
            bins_by_space[space - per_bin * length].append(
                ((*pattern, (length, per_bin)), bins_used)
            )
            remaining -= per_bin * bins_used
    return [
        (pattern, num_bins)
        for group in bins_by_space.values()
        for pattern, num_bins in group
        if pattern
    ]


class PackingResult(NamedTuple):
    """The best packing found and a lower bound on the optimal number of bins."""

    packing: Packing
    lower_bound: int


def solve_bin_packing(
    counts: Mapping[int, int], capacity: int, max_steps: int | None
) -> PackingResult:
    """Minimize the number of bins using branch and bound, stopping after ``max_steps`` if given.

    All items are always packed, in no more bins than best-fit decreasing needs. If the search
    finishes within its step budget, the packing is optimal and matches the lower bound.
    """
    return _BranchAndBoundSearch(
        counts, capacity, math.inf if max_steps is None else max_steps
    ).run()


class _BranchAndBoundSearch:
    """Depth-first search that branches on bin patterns containing the longest remaining item."""

    def __init__(
        self, counts: Mapping[int, int], capacity: int, max_steps: float
    ) -> None:
        self.capacity = capacity
        self.left = [counts.get(length, 0) for length in range(capacity + 1)]
        self.volume = sum(length * count for length, count in counts.items())
        self.incumbent = best_fit_decreasing(counts, capacity)
        self.incumbent_bins = count_bins(self.incumbent)
        self.steps_left = max_steps
        self.path: Packing = []
        self.waste = 0

    def run(self) -> PackingResult:
        lower_bound = -(-(self.volume + self._least_waste()) // self.capacity)
        stack = [self._branches()]
        while stack and self.steps_left > 0:
            branch = next(stack[-1], None)
            if branch is None:
                stack.pop()
                if self.path:
                    pattern, num_bins = self.path.pop()
                    self._take(pattern, -num_bins)
                continue
            self.path.append(branch)
            self._take(*branch)
            if not any(self.left) or len(self.path) % 64 == 0:
                self._finish_by_best_fit()
            stack.append(self._branches())
        return PackingResult(
            self.incumbent, self.incumbent_bins if self.steps_left > 0 else lower_bound
        )

    def _spend(self, lengths_visited: int) -> None:
        """Deduct steps in proportion to the work done, so they bound run time at any depth."""
        self.steps_left -= 1 + lengths_visited // _LENGTHS_PER_STEP

    def _take(self, pattern: BinPattern, num_bins: int) -> None:
        for length, per_bin in pattern:
            self.left[length] -= per_bin * num_bins
        self.waste += num_bins * (
            self.capacity - sum(length * per_bin for length, per_bin in pattern)
        )

    def _finish_by_best_fit(self) -> None:
        """Complete the current path with best fit; replace the incumbent if it uses fewer bins."""
        remaining = {length: count for length, count in enumerate(self.left) if count}
        self._spend(len(remaining) * _LENGTHS_PER_STEP)
        packing = self.path + best_fit_decreasing(remaining, self.capacity)
        if count_bins(packing) < self.incumbent_bins:
            self.incumbent, self.incumbent_bins = packing, count_bins(packing)

    def _spare_waste(self) -> int:
        """Return how much more space a packing can waste and still improve on the incumbent."""
        return (self.incumbent_bins - 1) * self.capacity - self.volume - self.waste

    def _least_waste(self) -> int:
        """Return a lower bound on waste: unfillable space next to items over half the capacity."""
        remaining = np.array(self.left)
        gaps = np.arange((self.capacity + 1) // 2)
        return int(
            np.cumsum(gaps * (remaining[self.capacity - gaps] - remaining[gaps])).max()
        )

    def _branches(self) -> Iterator[tuple[BinPattern, int]]:
        """Yield undominated patterns containing the longest item, fullest first, until pruned.

        Each pattern is tried in as many bins as the remaining items allow, then in a single bin,
        which keeps the search complete.
        """
        lengths = [length for length, count in enumerate(self.left) if count]
        self._spend(2 * self.capacity)
        min_waste = self._least_waste()
        if not lengths or min_waste > self._spare_waste():
            return
        longest = lengths[-1]
        space = self.capacity - longest
        available = self.left[: space + 1]
        if longest <= space:
            available[longest] -= 1
        subset_sums = _reachable_sums(available)
        for waste in range(space + 1):
            for completion in self._completions(
                available, subset_sums, space - waste, waste
            ):
                if max(waste, min_waste) > self._spare_waste():
                    return
                pattern = {longest: 0, **dict(completion)}
                pattern[longest] += 1
                max_bins = min(
                    self.left[length] // per_bin for length, per_bin in pattern.items()
                )
                for num_bins in dict.fromkeys([max_bins, 1]):
                    yield tuple(pattern.items()), num_bins
            if waste >= self._spare_waste():
                return

    def _completions(
        self,
        available: list[int],
        subset_sums: list[int],
        target: int,
        waste: int,
        selected: BinPattern = (),
    ) -> Iterator[BinPattern]:
        """Yield undominated extensions of ``selected`` with shorter items totaling ``target``."""
        self._spend(target)
        if not target:
            if not _is_dominated(selected, available, waste, 1):
                yield selected
            return
        for length in range(
            min(target, selected[-1][0] - 1 if selected else target), 0, -1
        ):
            if not subset_sums[length] >> target & 1 or self.steps_left <= 0:
                return
            for per_bin in range(min(available[length], target // length), 0, -1):
                remainder, extended = target - per_bin * length, (
                    *selected,
                    (length, per_bin),
                )
                if subset_sums[length - 1] >> remainder & 1:
                    self._spend(
                        sum(count for _, count in extended)
                        * (waste + _LENGTHS_PER_STEP)
                    )
                    if not _is_dominated(extended, available, waste, length):
                        yield from self._completions(
                            available, subset_sums, remainder, waste, extended
                        )


def _reachable_sums(available: list[int]) -> list[int]:
    """Return, for each length, a bitset of the subset sums of items up to that length."""
    max_sum = len(available) - 1
    mask = (2 << max_sum) - 1
    subset_sums = [1]
    for length in range(1, max_sum + 1):
        reachable = subset_sums[-1]
        for _ in range(min(available[length], max_sum // length)):
            extended = (reachable | reachable << length) & mask
            if extended == reachable:
                break
            reachable = extended
        subset_sums.append(reachable)
    return subset_sums


def _is_dominated(
    selected: BinPattern, available: list[int], waste: int, min_length: int
) -> bool:
    """Check whether an unused item can replace zero or more selected items without adding waste.

    Such a swap never makes the other bins harder to pack. Only items of at least ``min_length``
    are known to stay unused.
    """
    used = dict(selected)
    subset_sums, multi_item_sums = set(), set()
    for length, per_bin in selected:
        for _ in range(per_bin):
            multi_item_sums |= {total + length for total in subset_sums}
            subset_sums |= multi_item_sums | {length}
    swap_ranges = [(total, total + waste) for total in multi_item_sums]
    swap_ranges += [(length + 1, length + waste) for length in (0, *used)]
    return any(
        available[length] > used.get(length, 0)
        for low, high in swap_ranges
        for length in range(max(low, min_length), high + 1)
    )

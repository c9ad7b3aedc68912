"""Bin packing by bin completion (Korf, 2002), applied to the chunks of a single shard."""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Iterable, Iterator

Bin = tuple[int, ...]
_STEPS_PER_BATCH = 200


def best_fit_decreasing(sizes: Iterable[int], capacity: int) -> list[Bin]:
    """Place each item, largest first, in the fullest bin with enough remaining capacity."""
    bins: list[list[int]] = []
    open_bins: list[tuple[int, int]] = []
    for size in sorted(sizes, reverse=True):
        idx = bisect_left(open_bins, (size, 0))
        if idx < len(open_bins):
            free_space, bin_idx = open_bins.pop(idx)
        else:
            free_space, bin_idx = capacity, len(bins)
            bins.append([])
        bins[bin_idx].append(size)
        if free_space > size:
            insort(open_bins, (free_space - size, bin_idx))
    return [tuple(items) for items in bins]


def bin_count_lower_bound(sizes: list[int], capacity: int) -> int:
    """Compute a lower bound on the bin count from the total size plus unavoidable wasted space."""
    sorted_sizes = sorted(sizes)
    n_small = bisect_right(sorted_sizes, capacity // 2)
    waste = carry = n_used = 0
    for large_size in reversed(sorted_sizes[n_small:]):
        free_space = capacity - large_size
        while n_used < n_small and sorted_sizes[n_used] <= free_space:
            carry += sorted_sizes[n_used]
            n_used += 1
        waste += max(free_space - carry, 0)
        carry = max(carry - free_space, 0)
    return -(-(sum(sorted_sizes) + waste) // capacity)


def pack_bins(sizes: list[int], capacity: int, steps: int) -> list[Bin]:
    """Pack items of positive size into the fewest bins found within a search budget of ``steps``.

    The result is never worse than best fit, and is optimal if the search finishes within budget.
    """
    return _BranchAndBoundSearch(sizes, capacity, steps).run()


class _BranchAndBoundSearch:
    """Depth-first branch and bound. Each level completes the bin of the largest remaining item."""

    def __init__(self, sizes: list[int], capacity: int, steps: int):
        self.capacity = capacity
        self.steps = steps
        self.total = sum(sizes)
        self.stock = Counter(sizes)
        self.sizes = sorted(self.stock)
        self.incumbent = best_fit_decreasing(sizes, capacity)
        self.bound = bin_count_lower_bound(sizes, capacity)
        self.closed: list[Bin] = []
        self.waste = 0

    def run(self) -> list[Bin]:
        stack, deepest = [self._branches()], []
        while stack and self.steps > 0 and len(self.incumbent) > self.bound:
            if items := next(stack[-1], None):
                self._close(items)
                stack.append(self._branches())
                continue
            if not self.sizes:
                self.incumbent, deepest = list(self.closed), []
            elif len(self.closed) > len(deepest):
                deepest = list(self.closed)
            stack.pop()
            if self.closed:
                self._reopen()
        # Complete the deepest partial solution with best fit to get one more candidate.
        deepest = max(deepest, self.closed, key=len)
        if not deepest or len(self.incumbent) == self.bound:
            return self.incumbent
        remaining = Counter(size for items in self.incumbent for size in items)
        remaining.subtract(size for items in deepest for size in items)
        return min(
            self.incumbent,
            deepest + best_fit_decreasing(remaining.elements(), self.capacity),
            key=len,
        )

    def _slack(self) -> int:
        """Return how much more space a solution can waste and still beat the incumbent."""
        return (len(self.incumbent) - 1) * self.capacity - self.total - self.waste

    def _branches(self) -> Iterator[Bin]:
        """Yield the largest item's undominated completions within the waste bound, fullest first.

        The number of completions can be very large, so they are sorted one batch at a time.
        """
        if not self.sizes:
            return
        largest = self.sizes[-1]
        free_space = self.capacity - largest
        if self.stock[free_space] > (free_space == largest):
            yield largest, free_space
            return
        completions = self._fillings(largest)
        has_more = True
        while has_more and self.steps > 0 and self._slack() >= 0:
            batch, has_more = [], False
            for waste, items in completions:
                self.steps -= 1
                batch.append((waste, items))
                if waste == 0 or len(batch) == _STEPS_PER_BATCH:
                    has_more = True
                    break
            for waste, items in sorted(batch):
                if waste <= self._slack() and not self._dominated(items, waste):
                    yield items

    def _fillings(self, largest: int) -> Iterator[tuple[int, Bin]]:
        """Yield the free space and descending item sizes of each completion for ``largest``."""
        items = [largest]
        free_space = self.capacity - largest
        max_size = largest
        used = Counter(items)
        while True:
            idx = bisect_right(self.sizes, min(free_space, max_size)) - 1
            if idx >= 0 and used[self.sizes[idx]] == self.stock[self.sizes[idx]]:
                idx -= 1
            if idx >= 0:
                max_size = self.sizes[idx]
                items.append(max_size)
                used[max_size] += 1
                free_space -= max_size
                continue
            if max_size == items[-1]:
                yield free_space, tuple(items)
            if len(items) == 1:
                return
            last = items.pop()
            used[last] -= 1
            free_space, max_size = free_space + last, last - 1

    def _dominated(self, items: Bin, waste: int) -> bool:
        """Check whether an excluded item could extend the completion or replace a subset of it."""
        used = Counter(items)
        subset_sums, multi_item_sums = 0, 0
        for size in items[1:]:
            multi_item_sums |= subset_sums << size
            subset_sums |= (subset_sums | 1) << size
        size_ranges = [
            (1, waste),
            *((size + 1, size + waste) for size in set(items[1:])),
        ]
        while multi_item_sums:
            total = multi_item_sums.bit_length() - 1
            multi_item_sums ^= 1 << total
            size_ranges.append((total, total + waste))
        return any(
            self.stock[self.sizes[idx]] > used[self.sizes[idx]]
            for low, high in size_ranges
            for idx in range(
                bisect_left(self.sizes, low), bisect_right(self.sizes, high)
            )
        )

    def _close(self, items: Bin) -> None:
        self.closed.append(items)
        self.waste += self.capacity - sum(items)
        self.steps -= 1
        for size in items:
            self.stock[size] -= 1
            if not self.stock[size]:
                del self.sizes[bisect_left(self.sizes, size)]

    def _reopen(self) -> None:
        items = self.closed.pop()
        self.waste -= self.capacity - sum(items)
        for size in items:
            if not self.stock[size]:
                insort(self.sizes, size)
            self.stock[size] += 1

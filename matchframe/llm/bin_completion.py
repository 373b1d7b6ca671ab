"""Bin packing for one shard of item lengths, using bin completion (Korf, 2002 and 2003).

The branch-and-bound search fills one bin at a time, starting with the largest remaining item and
branching over its undominated completions. Best-fit decreasing provides the initial incumbent, and a
branch is pruned once it has wasted too much capacity to use fewer bins. The problem is NP-hard, so the
search has a step budget. When that is exhausted, best-fit decreasing completes the current branch and
the better of that packing and the incumbent is returned.
"""

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterable, Iterator

import numpy as np

Bins = list[list[int]]

# Number of candidate completions to evaluate for a bin before branching on the best of them.
COMPLETIONS_PER_BATCH = 200


def best_fit_decreasing(lengths: Iterable[int], capacity: int) -> Bins:
    """Pack items in descending order of length, placing each in the fullest bin that can hold it."""
    bins: Bins = []
    open_bins: list[tuple[int, int]] = []
    for length in sorted(lengths, reverse=True):
        position = bisect_left(open_bins, (length, 0))
        if position == len(open_bins):
            open_bins.append((capacity, len(bins)))
            bins.append([])
        free_space, bin_id = open_bins.pop(position)
        bins[bin_id].append(length)
        if free_space > length:
            insort(open_bins, (free_space - length, bin_id))
    return bins


def bin_count_lower_bound(lengths: list[int], capacity: int) -> int:
    """Return a lower bound on the number of bins.

    The bound uses the total length plus the space next to large items that smaller items can't fill.
    """
    sizes = np.arange(capacity + 1)
    counts = np.bincount(np.array(lengths, np.int64), minlength=capacity + 1)
    cumulative_waste = np.cumsum(
        ((counts[::-1] - counts) * sizes)[: (capacity + 1) // 2]
    )
    return -(-(sum(lengths) + int(cumulative_waste.max())) // capacity)


def is_dominated(completion: list[int], waste: int, remaining: list[int]) -> bool:
    """Check whether an unused item in the sorted ``remaining`` list could extend ``completion`` or replace a subset."""

    def has_unused_item(low: int, high: int) -> bool:
        num_in_range = bisect_right(remaining, high) - bisect_left(remaining, low)
        return num_in_range > 0 and num_in_range > sum(
            low <= length <= high for length in completion
        )

    if waste and any(
        has_unused_item(length + 1, length + waste) for length in {0, *completion}
    ):
        return True
    # Subset-sum bitsets: bit s is set if one item (single_sums) or several items (multi_sums) sum to s.
    single_sums = multi_sums = 0
    for length in completion:
        multi_sums |= (multi_sums | single_sums) << length
        single_sums |= 1 << length
    while multi_sums:
        subset_sum = multi_sums.bit_length() - 1
        if has_unused_item(subset_sum, subset_sum + waste):
            return True
        multi_sums ^= 1 << subset_sum
    return False


class BinCompletion:
    """Depth-first search over the unpacked items in ``stock``, with a budget of ``steps`` candidate completions."""

    def __init__(self, lengths: Iterable[int], capacity: int, steps: int):
        self.stock = sorted(lengths)
        self.capacity = capacity
        self.steps = steps

    def solve(self) -> Bins:
        """Return the packing with the fewest bins found, which is optimal unless the step budget was exhausted."""
        total = sum(self.stock)
        lower_bound = bin_count_lower_bound(self.stock, self.capacity)
        incumbent = best_fit_decreasing(self.stock, self.capacity)
        packed_bins: Bins = []
        waste, branches = 0, [self._completions()]
        while branches and len(incumbent) > lower_bound:
            if self.steps <= 0:
                return min(
                    incumbent,
                    packed_bins + best_fit_decreasing(self.stock, self.capacity),
                    key=len,
                )
            candidate = next(branches[-1], None) if self.stock else None
            if (
                candidate
                and waste + self.capacity - sum(candidate)
                <= (len(incumbent) - 1) * self.capacity - total
            ):
                for length in candidate:
                    del self.stock[bisect_right(self.stock, length) - 1]
                packed_bins.append(candidate)
                waste += self.capacity - sum(candidate)
                branches.append(self._completions())
                continue
            if not self.stock:
                incumbent = list(packed_bins)
            if candidate is None:
                branches.pop()
                if packed_bins:
                    waste -= self.capacity - sum(packed_bins[-1])
                    for length in packed_bins.pop():
                        insort(self.stock, length)
        return incumbent

    def _completions(self) -> Iterator[list[int]]:
        """Yield the undominated bins that contain the largest item.

        Full bins are yielded immediately. The rest are buffered and yielded in batches, least waste first.
        """
        largest, pending = self.stock[-1], []
        for num_seen, (waste, completion) in enumerate(
            self._fillings(self.capacity - largest), 1
        ):
            self.steps -= 1
            self.stock.pop()
            dominated = is_dominated(completion, waste, self.stock)
            self.stock.append(largest)
            if not dominated and waste:
                pending.append([largest, *completion])
            elif not dominated:
                yield [largest, *completion]
                if len(completion) <= 1:
                    return
            if num_seen % COMPLETIONS_PER_BATCH == 0:
                yield from sorted(pending, key=sum, reverse=True)
                pending = []
            if self.steps <= 0:
                break
        yield from sorted(pending, key=sum, reverse=True)

    def _fillings(self, free_space: int) -> Iterator[tuple[int, list[int]]]:
        """Yield (waste, lengths) for each way to fill ``free_space`` without the largest item, in greedy order."""
        remaining, selected = self.stock, []
        end = len(remaining) - 1
        while True:
            while (end := bisect_right(remaining, free_space, 0, end) - 1) >= 0:
                selected.append(remaining[end])
                free_space -= remaining[end]
            yield free_space, list(selected)
            while end <= 0:
                if not selected:
                    return
                # Replacing the last item with a smaller one only helps if another item then fits too.
                free_space += selected[-1]
                end = min(
                    bisect_left(remaining, selected.pop()),
                    bisect_right(remaining, free_space - remaining[0]),
                )

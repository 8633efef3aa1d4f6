"""Best-fit decreasing bin packing within a partition, and lower bounds on the bin count."""

from bisect import bisect_left, insort

import numpy as np

DUAL_FEASIBLE_PARAMS = range(1, 21)


def best_fit_decreasing(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pack items longest first into the fullest bin they fit, and return their bins and offsets."""
    bins, offsets = np.empty((2, len(lengths)), np.int64)
    free_capacities: list[int] = []
    bins_by_free_capacity: dict[int, list[int]] = {}
    num_bins = 0
    order = np.argsort(-lengths, kind="stable")
    for item, length in zip(order.tolist(), lengths[order].tolist()):
        best_fit_idx = bisect_left(free_capacities, length)
        if best_fit_idx == len(free_capacities):
            bin_id, free_capacity = num_bins, capacity
            num_bins += 1
        else:
            free_capacity = free_capacities[best_fit_idx]
            bin_id = bins_by_free_capacity[free_capacity].pop()
            if not bins_by_free_capacity[free_capacity]:
                del free_capacities[best_fit_idx], bins_by_free_capacity[free_capacity]
        bins[item], offsets[item] = bin_id, capacity - free_capacity
        if remaining := free_capacity - length:
            if remaining not in bins_by_free_capacity:
                insort(free_capacities, remaining)
            bins_by_free_capacity.setdefault(remaining, []).append(bin_id)
    return bins, offsets


def lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the number of bins needed to pack the items."""
    return histogram_lower_bound(*np.unique(lengths, return_counts=True), capacity)


def histogram_lower_bound(sizes: np.ndarray, counts: np.ndarray, capacity: int) -> int:
    """Compute ``lower_bound`` from a histogram of item sizes in ascending order.

    A dual-feasible function transforms sizes so that any items that fit in a bin still fit, making
    the transformed total divided by the capacity a lower bound. This returns the tightest bound
    from the functions of Fekete and Schepers (2001): drop items below a cutoff, count items above
    ``capacity - cutoff`` as a full bin, and either round the rest down with a staircase function
    or leave them unchanged.
    """
    cutoffs = np.concatenate([[0, (capacity + 1) // 2], sizes[2 * sizes <= capacity]])
    medium_start = np.searchsorted(sizes, cutoffs)
    large_start = np.searchsorted(sizes, capacity - cutoffs, side="right")
    num_large = counts.sum() - np.append(0, np.cumsum(counts))[large_start]

    def compute_bound(weights: np.ndarray, bin_capacity: int) -> int:
        totals = np.append(0, np.cumsum(weights * counts))
        return int(
            np.max(
                num_large - (totals[medium_start] - totals[large_start]) // bin_capacity
            )
        )

    def compute_staircase_bound(steps: int) -> int:
        level, rem = np.divmod(sizes * (steps + 1), capacity)
        return compute_bound(
            np.where(rem == 0, sizes * steps, level * capacity), capacity * steps
        )

    return max(
        compute_bound(sizes, capacity),
        *map(compute_staircase_bound, DUAL_FEASIBLE_PARAMS),
    )

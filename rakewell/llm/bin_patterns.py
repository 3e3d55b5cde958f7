"""Bin packing on a histogram of item lengths. Runtime depends on the bin capacity, not on the number of items."""

import bisect
from collections import Counter
from typing import NamedTuple

import numpy as np


class BinPattern(NamedTuple):
    """A group of ``n_bins`` identical bins, with their ``items`` given as (length, count) pairs."""

    items: tuple[tuple[int, int], ...]
    n_bins: int


def reduce_by_dominance(histogram: np.ndarray) -> tuple[list[BinPattern], np.ndarray]:
    """Apply Martello and Toth's (1990) reduction and return the fixed bins and the remaining histogram.

    ``histogram[n]`` is the number of items of length ``n``, up to the bin capacity. Bin A dominates bin B
    if B's items can be partitioned so that each group's total length is at most that of a distinct item
    in A. A bin that dominates all other bins containing the same item is part of an optimal packing.
    Removing items can only eliminate alternatives, so a dominant bin is repeated as many times as the
    item counts allow.
    """
    histogram = histogram.copy()
    fixed_patterns: list[BinPattern] = []
    while True:
        n_fixed = len(fixed_patterns)
        for length in np.flatnonzero(histogram)[::-1].tolist():
            while (
                histogram[length]
                and (other_items := _find_dominant_items(histogram, length)) is not None
            ):
                items = Counter([length, *other_items])
                n_bins = min(
                    int(histogram[size]) // count for size, count in items.items()
                )
                for size, count in items.items():
                    histogram[size] -= count * n_bins
                fixed_patterns.append(BinPattern(tuple(items.items()), n_bins))
        if len(fixed_patterns) == n_fixed:
            return fixed_patterns, histogram


def best_fit_decreasing(histogram: np.ndarray) -> list[BinPattern]:
    """Pack each item, longest first, into the fullest bin it fits in. Identical bins are filled as a batch.

    Each length adds at most two patterns, since only the last group of bins it is packed into is split.
    """
    capacity = len(histogram) - 1
    open_bins = [(capacity, BinPattern((), int(histogram.sum())))]
    for length in np.flatnonzero(histogram)[::-1].tolist():
        n_remaining = int(histogram[length])
        while n_remaining:
            free_space, pattern = open_bins.pop(
                bisect.bisect_left(open_bins, (length,))
            )
            # The best-fit bin stays the best fit for this length until it runs out of space.
            n_per_bin = min(free_space // length, n_remaining)
            n_filled = min(pattern.n_bins, n_remaining // n_per_bin)
            bisect.insort(
                open_bins,
                (
                    free_space - n_per_bin * length,
                    BinPattern((*pattern.items, (length, n_per_bin)), n_filled),
                ),
            )
            if n_filled < pattern.n_bins:
                bisect.insort(
                    open_bins,
                    (free_space, BinPattern(pattern.items, pattern.n_bins - n_filled)),
                )
            n_remaining -= n_per_bin * n_filled
    return [pattern for _, pattern in open_bins if pattern.items]


def _find_dominant_items(histogram: np.ndarray, length: int) -> list[int] | None:
    """Return up to two items that form a dominant bin with an item of ``length``, or None if dominance is unproven."""
    free_space = len(histogram) - 1 - length
    other_counts = histogram[: free_space + 1] - (np.arange(free_space + 1) == length)
    sizes = np.flatnonzero(other_counts)
    # Three items per length are enough to determine which single items, pairs and triples fit.
    candidates = np.repeat(sizes, np.minimum(other_counts[sizes], 3))
    if not len(candidates):
        return []
    largest = int(candidates[-1])
    if largest == free_space:
        return [largest]
    if len(candidates) >= 3 and candidates[:3].sum() <= free_space:
        return None

    # No triple fits, so only compare pairs: each item with the longest preceding item that fits alongside it.
    pair_indices = (
        np.minimum(
            np.searchsorted(candidates, free_space - candidates, "right"),
            np.arange(len(candidates)),
        )
        - 1
    )
    longer = candidates[pair_indices >= 0]
    shorter = candidates[pair_indices[pair_indices >= 0]]
    if (longer + shorter <= largest).all():
        return [largest]
    if longer[-1] == largest and shorter[-1] == shorter.max():
        return [largest, int(shorter[-1])]
    return None

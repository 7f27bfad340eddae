"""Bin packing on a histogram of item lengths: dominance reduction followed by best-fit decreasing.

Items of equal length are interchangeable, so a solution is a list of patterns, each with a repeat count. Time and
memory depend on the bin capacity, not on the number of items.

The reduction follows Martello and Toth, "Lower bounds and reduction procedures for the bin packing problem", 1990.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np


class Pattern(NamedTuple):
    """A layout shared by `repeats` bins. `runs` holds (length, item count) pairs; `room` is the residual capacity."""

    room: int
    runs: tuple[tuple[int, int], ...]
    repeats: int

    def adding(self, length: int, n_items: int, repeats: int) -> "Pattern":
        """Return a pattern for `repeats` of these bins, each with `n_items` more items of the given length."""
        return Pattern(
            self.room - length * n_items, (*self.runs, (length, n_items)), repeats
        )


def plan_bins(histogram: Mapping[int, int], capacity: int) -> list[Pattern]:
    """Return patterns that pack exactly the items in `histogram`, with at most a few patterns per distinct length."""
    fixed_patterns, remaining_counts = fix_dominant_sets(histogram, capacity)
    return fixed_patterns + best_fit_decreasing(remaining_counts, capacity)


def fix_dominant_sets(
    histogram: Mapping[int, int], capacity: int
) -> tuple[list[Pattern], dict[int, int]]:
    """Return bins of up to three items that belong to an optimal packing, and the histogram of the remaining items.

    A dominant set stays dominant when other items are removed, so each is fixed as many times as the counts allow.
    Removing items can make other sets dominant, so the search repeats until it finds no more.
    """
    counts = np.zeros(capacity + 1, np.int64)
    counts[list(histogram)] = list(histogram.values())
    fixed_patterns, n_fixed = [], None
    while n_fixed != len(fixed_patterns):
        n_fixed = len(fixed_patterns)
        for length in np.flatnonzero(counts)[::-1].tolist():
            while counts[length] and (
                dominant_set := _find_dominant_set(counts, length, capacity)
            ):
                runs = tuple(Counter(dominant_set).items())
                repeats = int(min(counts[size] // n_items for size, n_items in runs))
                np.subtract.at(counts, dominant_set, repeats)
                fixed_patterns.append(
                    Pattern(capacity - sum(dominant_set), runs, repeats)
                )
    return fixed_patterns, {
        int(length): int(counts[length]) for length in np.flatnonzero(counts)
    }


def best_fit_decreasing(histogram: Mapping[int, int], capacity: int) -> list[Pattern]:
    """Pack each item, longest first, into the fullest bin that can hold it.

    The chosen bin remains the best fit for that length until no more fit, so identical bins are filled in bulk.
    """
    bins: list[Pattern] = []
    for length, n_remaining in sorted(histogram.items(), reverse=True):
        while n_remaining:
            index = bisect_left(bins, (length,))
            best_fit = (
                bins.pop(index)
                if index < len(bins)
                else Pattern(capacity, (), n_remaining)
            )
            items_per_bin = min(best_fit.room // length, n_remaining)
            n_filled = min(best_fit.repeats, n_remaining // items_per_bin)
            insort(bins, best_fit.adding(length, items_per_bin, n_filled))
            if best_fit.runs and n_filled < best_fit.repeats:
                insort(bins, best_fit._replace(repeats=best_fit.repeats - n_filled))
            n_remaining -= items_per_bin * n_filled
    return bins


def _find_dominant_set(counts: np.ndarray, length: int, capacity: int) -> list[int]:
    """Return the lengths in a dominant set containing an item of `length`, or an empty list if none can be proven.

    A set is dominant if the contents of any other feasible bin with that item fit into the slots its items occupy.
    """
    residual = capacity - length
    other_counts = counts[: residual + 1].copy()
    if length <= residual:
        other_counts[length] -= 1
    if other_counts[residual]:
        return [length, residual]
    candidates = np.repeat(np.arange(residual + 1), np.minimum(other_counts, 3))
    if not len(candidates):
        return [length]
    if len(candidates) >= 3 and candidates[:3].sum() <= residual:
        return []

    # At most two more items fit. Treat each candidate as the longer of a pair and find the longest second item.
    pair_idx = (
        np.minimum(
            np.searchsorted(candidates, residual - candidates, "right"),
            np.arange(len(candidates)),
        )
        - 1
    )
    second_lengths = np.where(pair_idx >= 0, candidates[pair_idx], 0)
    longest = int(candidates[-1])
    if (candidates + second_lengths).max() == longest:
        return [length, longest]
    return (
        [length, longest, int(second_lengths[-1])]
        if second_lengths[-1] == second_lengths.max()
        else []
    )

"""Equal-average nearest-neighbour search in a codebook (Guan and Kamel, 1992).

Two d-dimensional vectors whose sums differ by g have a squared distance of at least g * g / d.
Entries are sorted by sum. Each search starts at the query point's sum and scans outward until
this lower bound exceeds the best distance found.
"""

from typing import NamedTuple

import numpy as np


class NearestResult(NamedTuple):
    """Each point's nearest entry and squared distance, and the number of distances computed."""

    indexes: np.ndarray
    distances: np.ndarray
    comparisons: int


def nearest_entries(points: np.ndarray, entries: np.ndarray) -> NearestResult:
    """Find each point's nearest integer codebook entry, vectorized over `points`.

    Ties go to the lower index, so the search continues when the lower bound equals the best
    distance: a remaining entry could still tie.
    """
    num_entries, dim = entries.shape
    order = np.argsort(entries.sum(axis=1), kind="stable")
    entry_sums = entries.sum(axis=1)[order]
    point_sums = points.sum(axis=1)
    next_high = np.searchsorted(entry_sums, point_sums)
    next_low = next_high - 1
    best_indices = np.full(len(points), num_entries)
    best_distances = np.zeros(len(points), points.dtype)

    active, comparisons = np.arange(len(points)), 0
    for step in range(num_entries):
        low = next_low[active]
        high = next_high[active]
        active_sums = point_sums[active]
        gap_below = active_sums - entry_sums[low]
        gap_above = entry_sums[high % num_entries] - active_sums
        use_low = (high == num_entries) | ((low >= 0) & (gap_below < gap_above))
        next_low[active], next_high[active] = low - use_low, high + ~use_low

        gap = np.where(use_low, gap_below, gap_above)
        still_active = (step == 0) | (gap * gap <= dim * best_distances[active])
        active = active[still_active]
        candidates = order[np.where(use_low, low, high)[still_active]]
        if not len(active):
            break
        diffs = points[active] - entries[candidates]
        distances = (diffs * diffs).sum(axis=1)
        current_best = best_distances[active]
        is_better = (
            (step == 0)
            | (distances < current_best)
            | (distances == current_best) & (candidates < best_indices[active])
        )
        best_indices[active[is_better]], best_distances[active[is_better]] = (
            candidates[is_better],
            distances[is_better],
        )
        comparisons += len(active)
    return NearestResult(best_indices, best_distances, comparisons)

"""Pivot-distance index over the vectors of a single task.

Each vector is keyed by its nearest pivot and its distance to it, so the sorted keys form rings
around the pivots. By the triangle inequality, the gap between a ring and the query's distance to
the pivot is a lower bound on the distance to any vector in that ring. A search expands its radius
until the k-th best vector lies within it (Jagadish et al., "iDistance", TODS 30, 2005).
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from gameform.llm.batches import runs
from gameform.llm.vector_blocks import augment_to_norm, max_l2_norm

ROWS_PER_PIVOT = 512
PIVOT_ITERATIONS = 5
RING_ROWS = 128

# Widen every bound by this fraction of the vector norms to allow for floating-point error.
ROUNDING_TOLERANCE = 1e-6

NO_SCORE = np.iinfo(np.int64).min + 1


class Rings(NamedTuple):
    """Each ring's pivot index and its minimum and maximum distance from that pivot."""

    pivots: np.ndarray
    inner: np.ndarray
    outer: np.ndarray

    def gaps(self, pivot_distances: np.ndarray) -> np.ndarray:
        """Return a lower bound on the distance from each query to each ring."""
        distances = pivot_distances[:, self.pivots]
        return np.maximum(self.inner - distances, distances - self.outer).clip(min=0)


@dataclass(frozen=True)
class Pivots:
    """Reference points for vectors augmented to a common norm, `length`."""

    centres: np.ndarray
    length: float

    @classmethod
    def fit(cls, vectors: np.ndarray, num_pivots: int, target_norm: float) -> "Pivots":
        """Fit pivots by k-means with farthest-first seeding. Search is exact for any pivots."""
        points = augment_to_norm(vectors, target_norm)
        centres = points[:1]
        min_distances = np.full(len(points), np.inf)
        while len(centres) < min(num_pivots, len(points)):
            min_distances = np.minimum(
                min_distances, _pairwise_distances(points, centres[-1:])[:, 0]
            )
            centres = np.vstack([centres, points[min_distances.argmax()]])
        for _ in range(PIVOT_ITERATIONS):
            labels = _pairwise_distances(points, centres).argmin(axis=1)
            centres = np.array(
                [points[labels == label].mean(axis=0) for label in np.unique(labels)]
            )
        return cls(centres[_nearest_neighbour_order(centres)], target_norm)

    def keys(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's nearest pivot and its distance to that pivot."""
        distances = _pairwise_distances(
            augment_to_norm(vectors, self.length), self.centres
        )
        return distances.argmin(axis=1), distances.min(axis=1)

    def distances(self, queries: np.ndarray) -> np.ndarray:
        """Return the distance from each query to each pivot."""
        return _pairwise_distances(
            np.column_stack([queries, np.zeros(len(queries))]), self.centres
        )

    def reach(self, queries: np.ndarray, scores: np.ndarray) -> np.ndarray:
        """Return the radius around each query covering all vectors with at least the given score."""
        norms = np.linalg.norm(queries, axis=1)
        distances = np.sqrt((norms**2 + self.length**2 - 2.0 * scores).clip(min=0))
        return distances + ROUNDING_TOLERANCE * (norms + self.length)


class PivotIndex:
    """A block of integer vectors, sorted by nearest pivot and distance and partitioned into rings.

    `rings_opened` counts the rings scanned across all searches, once per query.
    """

    def __init__(self, vectors: np.ndarray) -> None:
        self._pivots = Pivots.fit(
            vectors, -(-len(vectors) // ROWS_PER_PIVOT), max_l2_norm(vectors)
        )
        self._lengths = np.linalg.norm(vectors, axis=1)
        pivot_ids, distances = self._pivots.keys(vectors)
        self._rows = np.lexsort((distances, pivot_ids))
        self._vectors = vectors[self._rows]
        self.rings = [
            slice(start, min(start + RING_ROWS, run_end))
            for run_start, run_end in runs(pivot_ids[self._rows])
            for start in range(run_start, run_end, RING_ROWS)
        ]
        first_rows, last_rows = self._rows[
            [(ring.start, ring.stop - 1) for ring in self.rings]
        ].T
        self._extents = Rings(
            pivot_ids[first_rows], distances[first_rows], distances[last_rows]
        )
        self.rings_opened = 0

    def search(
        self, queries: np.ndarray, excluded_rows: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's top `k` rows and scores, best first, skipping its excluded row."""
        *_, second_max_norm, max_norm = np.sort(np.append(self._lengths, 0))
        max_other_norms = np.where(
            excluded_rows == self._lengths.argmax(), second_max_norm, max_norm
        )
        if (
            np.linalg.norm(queries, axis=1) * max_other_norms * (1 + ROUNDING_TOLERANCE)
            >= 2.0**63
        ).any():
            raise OverflowError(
                "these vectors' inner products might not fit 64-bit integers"
            )
        score_bound = max_l2_norm(queries) * max_norm * (1 + ROUNDING_TOLERANCE)
        # float64 multiplication is much faster, and is exact for integers up to 2**53.
        queries = queries.astype(np.float64 if score_bound < 2.0**53 else np.int64)
        top_rows = np.full((len(queries), k), -1)
        top_scores = np.full((len(queries), k), NO_SCORE)

        def scan_ring(ring: slice, query_indices: np.ndarray) -> None:
            self.rings_opened += len(query_indices)
            rows = self._rows[ring]
            vectors = self._vectors[ring].astype(queries.dtype)
            products = (queries[query_indices] @ vectors.T).astype(np.int64)
            products[excluded_rows[query_indices, None] == rows] = NO_SCORE
            can_improve = products.max(axis=1) >= top_scores[query_indices, -1]
            query_indices = query_indices[can_improve]
            products = products[can_improve]

            all_rows = np.hstack(
                [top_rows[query_indices], np.broadcast_to(rows, products.shape)]
            )
            all_scores = np.hstack([top_scores[query_indices], products])
            top_indices = np.lexsort((all_rows, -all_scores))[:, :k]
            top_rows[query_indices] = np.take_along_axis(all_rows, top_indices, axis=1)
            top_scores[query_indices] = np.take_along_axis(
                all_scores, top_indices, axis=1
            )

        lower_bounds = self._extents.gaps(self._pivots.distances(queries))
        radius = lower_bounds.min(axis=1)
        while (in_radius := lower_bounds <= radius[:, None]).any():
            for ring_id in np.flatnonzero(in_radius.any(axis=0)):
                scan_ring(self.rings[ring_id], np.flatnonzero(in_radius[:, ring_id]))
            lower_bounds[in_radius] = np.inf
            expanded_radius = np.maximum(2 * radius, lower_bounds.min(axis=1))
            radius = np.minimum(
                expanded_radius, self._pivots.reach(queries, top_scores[:, -1])
            )
        return top_rows, top_scores


def _nearest_neighbour_order(points: np.ndarray) -> list[int]:
    """Return a greedy nearest-neighbour ordering, so that nearby points sort together."""
    distances = _pairwise_distances(points, points)
    order = [0]
    while len(order) < len(points):
        distances[:, order[-1]] = np.inf
        order.append(distances[order[-1]].argmin())
    return order


def _pairwise_distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squared_norm_sums = np.square(points).sum(axis=1)[:, None] + np.square(pivots).sum(
        axis=1
    )
    return np.sqrt((squared_norm_sums - 2 * points @ pivots.T).clip(min=0))

"""Approximate nearest-neighbour search using LSH collision counting.

Vectors are projected onto random directions, and each projection is stored as a sorted array. A
vector collides with a query if it falls in the window centred on the query's projection. Vectors
that reach the collision threshold are scored exactly. If too few are close enough, the windows
widen. This virtual rehashing increases the radius without rebuilding the index (Huang et al.,
"Query-aware locality-sensitive hashing for approximate nearest neighbor search", VLDB 2015).
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from gameform.llm.vector_blocks import (
    BLOCK_ROWS,
    augment_to_norm,
    max_l2_norm,
    clean_vectors,
)
from gameform.llm.vector_routing import routed_search

# Number of rows sampled from a block as queries to estimate the initial radius.
RADIUS_SAMPLE = 32
SMALLEST_RADIUS = 1e-3

# Number of random offsets simulated to estimate the collision threshold.
THRESHOLD_TRIALS = 2000

# Batch sizes for collision counting (query-row pairs) and dot products (vector components).
# Both keep the working arrays within the CPU cache.
PAIRS_AT_ONCE = 1 << 18
COMPONENTS_AT_ONCE = 1 << 15

# Parallel arrays of query index, row index and score for verified pairs.
Pairs = tuple[np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class LshSettings:
    """LSH parameters that control the trade-off between speed and recall.

    `window` is the window half-width, in standard deviations of the projection of an offset whose
    length equals the radius. `miss_rate` is the probability that a vector exactly at the radius
    misses the collision threshold; closer vectors miss less often. The radius grows by a factor
    of `growth` per iteration.
    """

    projections: int = 64
    window: float = 1.8
    miss_rate: float = 0.1
    growth: float = 1.15
    seed: int = 0


def nearest_neighbours(
    rows: DataFrame,
    queries: DataFrame,
    k: int,
    hashing: LshSettings = LshSettings(),
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Find the approximate top `k` neighbours of each query by inner product.

    Both inputs have `vec_id` and `embedding`; the output has `query_id`, `rank`, `vec_id` and
    `score`. Scores are exact in double precision, and ties go to the smaller id. A query never
    matches its own id, and returns fewer than `k` rows only if no more vectors share its dimension.
    Rows with a null id are dropped, as are vectors that are null, empty, zero, or contain a null or
    non-finite component. Ids are deduplicated, keeping the smallest vector. If either input is
    empty, so is the result.

    Nearby vectors are partitioned into the same block. After its first block, a query probes only
    those that could improve its results.
    """
    if k < 1:
        raise ValueError("k must be at least 1")

    def search_block(
        vectors: np.ndarray, query_vectors: np.ndarray, own: np.ndarray
    ) -> Pairs:
        return CollisionIndex(vectors, k, hashing).search(query_vectors, own)

    def prepare_vectors(df: DataFrame) -> DataFrame:
        cast_df = df.selectExpr(
            "vec_id", "CAST(embedding AS array<double>) AS embedding"
        )
        return clean_vectors(cast_df.filter("exists(embedding, x -> x != 0)"))

    return routed_search(
        prepare_vectors(rows),
        prepare_vectors(queries),
        k,
        search_block,
        "double",
        block_rows,
    )


class CollisionIndex:
    """Index of sorted projections for one block of vectors, augmented to unit norm."""

    def __init__(self, vectors: np.ndarray, k: int, hashing: LshSettings) -> None:
        self._vectors = vectors
        self._k = k
        self._growth = hashing.growth
        rng = np.random.default_rng(hashing.seed)
        scaled = vectors / np.abs(vectors).max()
        points = augment_to_norm(scaled / max_l2_norm(scaled), 1.0)
        self._directions = _sample_orthogonal_directions(
            rng, hashing.projections, points.shape[1]
        )
        self._reach = hashing.window / np.sqrt(points.shape[1])

        # Projections lie in [-1, 1], so offsetting each array into a disjoint range lets a single
        # binary search cover all of them.
        self._lanes = 8.0 * np.arange(hashing.projections)
        projected = self._directions @ points.T + self._lanes[:, None]
        order = np.argsort(projected, axis=1)
        self._values = np.take_along_axis(projected, order, axis=1).ravel()
        self._array_starts = np.arange(hashing.projections) * len(vectors)
        self._places = np.empty(order.shape, np.min_scalar_type(len(vectors)))
        np.put_along_axis(self._places, order, np.arange(len(vectors)), axis=1)

        offsets = _l2_normalize(rng.normal(size=(THRESHOLD_TRIALS, points.shape[1])))
        collisions = (np.abs(offsets @ self._directions.T) <= self._reach).sum(axis=1)
        self._threshold = max(
            1, np.quantile(collisions, hashing.miss_rate, method="lower")
        )

        sample_queries = _l2_normalize(
            vectors[rng.integers(len(vectors), size=RADIUS_SAMPLE)]
        )
        cosines = np.sort(sample_queries @ points[:, :-1].T, axis=1)[
            :, -min(k + 1, len(vectors))
        ]
        self._first_radius = max(
            SMALLEST_RADIUS, _cosine_to_euclidean(np.median(cosines))
        )
        self._points = points[:, :-1]
        self.pairs_verified = 0

    def search(self, queries: np.ndarray, own: np.ndarray) -> Pairs:
        """Return each query's neighbours by descending score, excluding its `own` row index."""
        batch_size = max(1, PAIRS_AT_ONCE // len(self._vectors))
        results = []
        for batch in np.split(
            np.arange(len(queries)), range(batch_size, len(queries), batch_size)
        ):
            query, row, score = self._search_in_step(queries[batch], own[batch])
            results.append((batch[query], row, score))
        return tuple(map(np.concatenate, zip(*results)))

    def _search_in_step(self, queries: np.ndarray, own: np.ndarray) -> Pairs:
        """Search a batch of queries, expanding each radius until it covers the k-th best match."""
        unit_queries = _l2_normalize(queries)
        centres = unit_queries @ self._directions[:, :-1].T + self._lanes
        unverified = np.arange(len(self._vectors)) != own[:, None]
        active = np.arange(len(queries))
        radii = np.full(len(queries), self._first_radius)
        top_k = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)

        while len(active):
            is_candidate = unverified & (
                self._collisions(centres[active], radii) >= self._threshold
            )
            unverified ^= is_candidate
            active_pos, row, score = self._verified(queries[active], is_candidate)
            merged = map(np.concatenate, zip(top_k, (active[active_pos], row, score)))
            top_k = query, row, _ = _top_k_per_query(*merged, self._k)

            kth_distances = np.full(len(queries), np.inf)
            is_kth = _rank_within_groups(query) == self._k - 1
            kth_distances[query[is_kth]] = _cosine_to_euclidean(
                _rowwise_dot(self._points[row[is_kth]], unit_queries[query[is_kth]])
            )
            still_active = (kth_distances[active] > radii) & unverified.any(axis=1)
            active = active[still_active]
            unverified = unverified[still_active]
            radii = np.minimum(
                kth_distances[active], radii[still_active] * self._growth
            )
        return top_k

    def _collisions(self, centres: np.ndarray, radii: np.ndarray) -> np.ndarray:
        """For each query-row pair, count how many of the query's windows contain the row."""
        half_widths = np.minimum(self._reach * radii, 3.0)[:, None]
        lower, upper = np.searchsorted(
            self._values, [centres - half_widths, centres + half_widths]
        )
        starts, widths = np.array(
            [lower - self._array_starts, upper - lower], self._places.dtype
        )
        counts = np.zeros(
            (len(centres), len(self._vectors)), np.min_scalar_type(len(self._places))
        )
        for ranks, start, width in zip(self._places, starts.T, widths.T):
            # Ranks are unsigned, so any rank below the start wraps around and exceeds the width.
            counts += (ranks - start[:, None] < width[:, None]).view(np.uint8)
        return counts

    def _verified(self, queries: np.ndarray, is_candidate: np.ndarray) -> Pairs:
        """Score the pairs marked in `is_candidate` and keep each query's top k, including ties."""
        query, row = np.divmod(np.flatnonzero(is_candidate), len(self._vectors))
        self.pairs_verified += len(query)
        score = np.empty(len(query))
        batch_size = -(-COMPONENTS_AT_ONCE // queries.shape[1])
        for start in range(0, len(query), batch_size):
            batch = slice(start, start + batch_size)
            score[batch] = _rowwise_dot(
                self._vectors[row[batch]], queries[query[batch]]
            )

        ranks = _rank_within_groups(query)
        scores_by_query = np.full(
            (len(queries), ranks.max(initial=self._k) + 1), -np.inf
        )
        scores_by_query[query, ranks] = score
        below_top_k = score < np.partition(scores_by_query, -self._k)[query, -self._k]
        return query[~below_top_k], row[~below_top_k], score[~below_top_k]


def _top_k_per_query(
    query: np.ndarray, row: np.ndarray, score: np.ndarray, k: int
) -> Pairs:
    """Return each query's top `k` pairs by descending score. Ties go to the lower row index."""
    order = np.lexsort((row, -score, query))
    top_indices = order[_rank_within_groups(query[order]) < k]
    return query[top_indices], row[top_indices], score[top_indices]


def _rank_within_groups(sorted_ids: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its group, given ascending group ids."""
    counts = np.bincount(sorted_ids)
    return np.arange(len(sorted_ids)) - np.repeat(np.cumsum(counts) - counts, counts)


def _rowwise_dot(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute row-wise dot products. Unlike matmul, equal vectors round identically and tie."""
    return np.einsum("ij,ij->i", left, right)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=-1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=-1, keepdims=True)


def _cosine_to_euclidean(cosines: np.ndarray) -> np.ndarray:
    """Convert cosine similarities to Euclidean distances between unit vectors."""
    return np.sqrt(np.maximum(0.0, 2 - 2 * cosines))


def _sample_orthogonal_directions(
    rng: np.random.Generator, count: int, dim: int
) -> np.ndarray:
    """Sample unit vectors, orthogonal in groups of `dim`, to reduce collision count variance."""
    shape = (dim, min(count, dim))
    bases = [np.linalg.qr(rng.normal(size=shape)).Q.T for _ in range(-(-count // dim))]
    return np.concatenate(bases)[:count]

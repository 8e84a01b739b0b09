"""Query routing and block pruning for maximum inner product search.

Vectors are sorted by nearest pivot and distance, then split into blocks, so each block covers a few
rings (distance ranges around a pivot). A query first searches its nearest block. The k-th score
there bounds the distance to any better match, so the query is then routed only to blocks with a
ring in that radius. The bound is exact, so routing loses no recall with any block search method.
"""

from collections.abc import Callable, Iterator
from dataclasses import astuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gameform.llm.batches import list_array, lengths_to_offsets
from gameform.llm.offsets import with_offsets
from gameform.llm.pivot_index import Pivots, Rings
from gameform.llm.vector_blocks import (
    BlockSearch,
    top_k_per_query,
    block_count,
    search_blocks,
)
from gameform.operators.frames import aggregate
from gameform.sources.scratch import materialize

# Pivots for the full dataset are fitted on a sample of at most MAX_PIVOTS * SAMPLE_PER_PIVOT rows.
PIVOTS_PER_BLOCK = 4
MAX_PIVOTS = 1024
SAMPLE_PER_PIVOT = 16

BOUNDS_AT_ONCE = 1 << 22


def routed_search(
    rows: DataFrame,
    queries: DataFrame,
    k: int,
    search: BlockSearch,
    kind: str,
    block_rows: int,
) -> DataFrame:
    """Return each query's top `k` matches from `search`, with scores of SQL type `kind`."""
    layout = BlockLayout(rows, block_rows)
    routed_df = materialize(queries.withColumn("blocks", layout.nearest()), "queries")
    first_pass_df = materialize(
        search_blocks(layout.rows, routed_df, search, kind, block_rows), "found"
    )

    kth_score_expr = f"IF(count(*) = {k}, min(score), NULL)"
    thresholds_df = aggregate(first_pass_df, ["query_id"], kth_score_expr).toDF(
        "vec_id", "kth"
    )
    other_blocks = F.array_except(
        layout.within_reach("coalesce(kth, double('-inf'))"), "blocks"
    )
    rerouted_df = materialize(
        routed_df.join(thresholds_df, "vec_id", "left").withColumn(
            "blocks", other_blocks
        ),
        "queries",
    )
    second_pass_df = search_blocks(layout.rows, rerouted_df, search, kind, block_rows)
    return top_k_per_query(first_pass_df.union(second_pass_df), k)


class BlockLayout:
    """Assigns each of `rows` to a `block` and tracks the rings that each block covers.

    Pivots are fitted separately for each vector dimension. There is at most one ring per block plus
    one per pivot, so the ring count is bounded by `MAX_BLOCKS` and `MAX_PIVOTS`.
    """

    def __init__(self, rows: DataFrame, block_rows: int) -> None:
        sc = rows.sparkSession.sparkContext
        rows = materialize(rows.selectExpr("*", "size(embedding) AS width"), "vectors")
        n_rows = rows.count()
        n_blocks = block_count(n_rows, block_rows)
        pivots = sc.broadcast(
            _fit_pivots(rows, min(MAX_PIVOTS, PIVOTS_PER_BLOCK * n_blocks))
        )

        @F.arrow_udf("pivot_no bigint, distance double")
        def assign_pivot(embeddings: pa.Array) -> pa.Array:
            nearest = np.empty(len(embeddings), np.int64)
            distance = np.empty(len(embeddings))
            for indices, vectors in _batch_by_dimension(
                embeddings, BOUNDS_AT_ONCE // MAX_PIVOTS
            ):
                batch_pivots = Pivots(*pivots.value[vectors.shape[1]])
                nearest[indices], distance[indices] = batch_pivots.keys(vectors)
            return pa.record_batch(
                {"pivot_no": nearest, "distance": distance}
            ).to_struct_array()

        keyed_df = rows.withColumn("key", assign_pivot("embedding")).select(
            *rows.columns, "key.*"
        )
        sorted_df = with_offsets(
            keyed_df, ["width", "pivot_no", "distance", "vec_id"], row_no="1"
        )
        self.rows = sorted_df.selectExpr(
            "*", f"int(row_no * {n_blocks} DIV {max(n_rows, 1)}) AS block"
        )

        bounds = "min(distance)", "max(distance)"
        rings = (
            aggregate(self.rows, ["width", "block", "pivot_no"], *bounds)
            .toArrow()
            .to_pandas()
        )
        self._pivots = pivots
        self._ring_count = max(len(rings), 1)
        self._rings = sc.broadcast(
            {
                dim: [group[column].to_numpy() for column in group.columns[1:]]
                for dim, group in rings.sort_values(["block", "pivot_no"]).groupby(
                    "width"
                )
            }
        )

    def nearest(self) -> Column:
        """Return an array column with the block nearest to `embedding`, empty if there is none."""

        def select_rings(
            pivots: Pivots, rings: Rings, queries: np.ndarray, _: np.ndarray
        ) -> tuple:
            distances = pivots.distances(queries)
            nearest_rings = (distances[:, rings.pivots] + rings.gaps(distances)).argmin(
                axis=1
            )
            return np.arange(len(queries)), nearest_rings

        return self._blocks(select_rings, "0L")

    def within_reach(self, score: str) -> Column:
        """Return the blocks that may hold a vector scoring at least `score` against `embedding`."""

        def select_rings(
            pivots: Pivots, rings: Rings, queries: np.ndarray, scores: np.ndarray
        ) -> tuple:
            radii = pivots.reach(queries, scores)
            return np.nonzero(rings.gaps(pivots.distances(queries)) <= radii[:, None])

        return self._blocks(select_rings, score)

    def _blocks(self, select_rings: Callable[..., tuple], score: str) -> Column:
        """Map the (query, ring) pairs from `select_rings` to each query's distinct blocks."""
        pivots = self._pivots
        rings = self._rings
        batch_size = -(-BOUNDS_AT_ONCE // self._ring_count)

        @F.arrow_udf("array<int>")
        def route_queries(embeddings: pa.Array, scores: pa.Array) -> pa.Array:
            pairs = [np.empty((2, 0), np.int32)]
            for indices, queries in _batch_by_dimension(embeddings, batch_size):
                if (dim := queries.shape[1]) in rings.value:
                    blocks, *ring_fields = rings.value[dim]
                    pivot_index = Pivots(*pivots.value[dim]), Rings(*ring_fields)
                    query, ring = select_rings(
                        *pivot_index, queries, scores.to_numpy()[indices]
                    )
                    pairs.append(np.array([indices[query], blocks[ring]], np.int32))
            query, block = np.hstack(pairs)
            offsets = lengths_to_offsets(np.bincount(query, minlength=len(embeddings)))
            return list_array(block[np.argsort(query, kind="stable")], offsets)

        return F.array_distinct(route_queries("embedding", F.expr(score)))


def _fit_pivots(rows: DataFrame, count: int) -> dict[int, tuple[np.ndarray, float]]:
    """Return fitted `Pivots` fields by dimension. Unsampled dimensions get a single pivot."""
    squared_norm_expr = "aggregate(embedding, 0D, (total, x) -> total + double(x) * x)"
    max_norms = dict(
        aggregate(rows, ["width"], f"sqrt(max({squared_norm_expr}))").collect()
    )
    sample = (
        rows.orderBy(F.xxhash64("vec_id")).limit(count * SAMPLE_PER_PIVOT).toArrow()
    )
    pivots_by_dim = {
        dim: (np.zeros((1, dim + 1)), norm) for dim, norm in max_norms.items()
    }
    for _, vectors in _batch_by_dimension(
        sample["embedding"].combine_chunks(), len(sample)
    ):
        dim, n_pivots = vectors.shape[1], -(-len(vectors) // SAMPLE_PER_PIVOT)
        pivots_by_dim[dim] = astuple(Pivots.fit(vectors, n_pivots, max_norms[dim]))
    return pivots_by_dim


def _batch_by_dimension(
    embeddings: pa.Array, at_once: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (row indices, matrix) batches of up to `at_once` vectors of the same dimension."""
    dims = embeddings.value_lengths().to_numpy()
    for dim in np.unique(dims):
        group_indices = np.flatnonzero(dims == dim)
        for indices in np.split(
            group_indices, range(at_once, len(group_indices), at_once)
        ):
            yield indices, embeddings.take(indices).flatten().to_numpy().reshape(
                len(indices), dim
            )

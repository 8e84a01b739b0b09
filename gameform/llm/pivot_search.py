"""Exact top-k inner product search using a two-level pivot-distance index.

Coarse rings around pivots route each query to blocks (see `vector_routing`). Within a block,
`PivotIndex` applies the same pruning with finer rings.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gameform.llm.pivot_index import NO_SCORE, PivotIndex
from gameform.llm.vector_blocks import BLOCK_ROWS, clean_vectors
from gameform.llm.vector_routing import routed_search

QUERY_BATCH_SIZE = 4096


def quantize_embeddings(rows: DataFrame, scale: int) -> DataFrame:
    """Return `vec_id` and `embedding` with each value x as floor(scale * x), or null if not finite."""
    component_expr = (
        f"IF(abs(double(x)) < double('inf'), floor({scale} * double(x)), NULL)"
    )
    return rows.selectExpr(
        "vec_id", f"transform(embedding, x -> {component_expr}) AS embedding"
    )


def exact_top_k(
    rows: DataFrame, queries: DataFrame, k: int, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return `query_id`, `rank`, `vec_id` and `score` for each query's `k` largest inner products.

    Both inputs need `vec_id` and an integer `embedding`, e.g. from `quantize_embeddings`. Ties are
    broken by the smaller id. A query never matches its own id, and returns fewer than `k` rows only
    if too few vectors share its dimension. Zero and empty vectors score 0. Rows with a null id,
    vector or component are dropped, and ids are deduplicated by keeping the smallest vector. The
    result is empty if either input is. Raises `OverflowError` if the vector norms are so large that
    a score might not fit in 63 bits.
    """
    if k < 1:
        raise ValueError("k must be at least 1")

    def search_block(
        vectors: np.ndarray, query_vectors: np.ndarray, excluded_rows: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        index = PivotIndex(vectors)
        batches = [
            slice(i, i + QUERY_BATCH_SIZE)
            for i in range(0, len(query_vectors), QUERY_BATCH_SIZE)
        ]
        results = [
            index.search(query_vectors[batch], excluded_rows[batch], k)
            for batch in batches
        ]
        top_rows, scores = map(np.concatenate, zip(*results))
        has_score = scores != NO_SCORE
        return np.nonzero(has_score)[0], top_rows[has_score], scores[has_score]

    rows = _to_integer_vectors(rows)
    queries = _to_integer_vectors(queries)
    return routed_search(rows, queries, k, search_block, "bigint", block_rows)


def _to_integer_vectors(rows: DataFrame) -> DataFrame:
    if not dict(rows.dtypes)["embedding"].endswith("int>"):
        raise TypeError("exact search needs integer vectors; see `quantized`")
    return clean_vectors(
        rows.select("vec_id", F.col("embedding").cast("array<bigint>"))
    )

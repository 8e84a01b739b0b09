"""Block-partitioned vector search, with one block of rows and one batch of queries per task."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from gameform.llm.batches import lengths_to_offsets
from gameform.operators.dedup import first_per_key
from gameform.operators.frames import aggregate, create_small_dataframe, union_all
from gameform.operators.joins import broadcast_if_small

# Upper bound on the average number of rows, and of queries, per task.
BLOCK_ROWS = 32_768

# The block count is capped because per-block metadata is collected and broadcast.
MIN_BLOCKS, MAX_BLOCKS = 6, 1 << 20

# Takes a block's vectors, the queries, and each query's own row index in the block (-1 if absent).
# Returns query index, row index and score for each query's top matches; ties go to the earlier row.
BlockSearch = Callable[[np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, ...]]


def clean_vectors(rows: DataFrame) -> DataFrame:
    """Return `vec_id` and `embedding` for rows with a non-null id and only finite components.

    Rows are deduplicated by id, keeping the smallest vector in sort order.
    """
    is_finite = "forall(embedding, x -> abs(double(x)) < double('inf'))"
    valid_df = rows.filter(f"vec_id IS NOT NULL AND {is_finite}")
    typed_df = valid_df.selectExpr("bigint(vec_id) AS vec_id", "embedding")
    return first_per_key(typed_df, ["vec_id"], "embedding")


def block_count(rows: int, block_rows: int) -> int:
    """Return the number of blocks to use for the given row count."""
    if rows > MAX_BLOCKS * block_rows:
        raise ValueError(f"{rows} rows need blocks of more than {block_rows}")
    return max(MIN_BLOCKS, -(-rows // block_rows))


def search_blocks(
    rows: DataFrame,
    queries: DataFrame,
    search: BlockSearch,
    score_type: str,
    lot_queries: int,
) -> DataFrame:
    """Run `search` on each query's `blocks` and return `query_id`, `vec_id` and `score`.

    Every row must have a `block`. A block's queries are hashed by id into batches (`lots`), and the
    block is replicated so each batch runs in its own task. This keeps a heavily queried block from
    becoming a hot key. Queries are compared only with vectors of the same dimension.
    """
    probes_df = queries.selectExpr("vec_id", "embedding", "explode(blocks) AS block")
    n_batches = dict(
        aggregate(probes_df, ["block"], f"ceil(count(*) / {lot_queries})").collect()
    )
    offsets = lengths_to_offsets(list(n_batches.values())).tolist()
    partition_map_df = create_small_dataframe(
        rows.sparkSession,
        zip(n_batches, n_batches.values(), offsets),
        "block int, lots int, first int",
    )
    partition_map_df = broadcast_if_small(partition_map_df)

    def assign_partitions(
        df: DataFrame, is_query: bool, partition_expr: str
    ) -> DataFrame:
        return df.join(partition_map_df, "block").selectExpr(
            f"{partition_expr} AS meeting",
            "size(embedding) AS width",
            f"{is_query} AS is_query",
            "vec_id",
            "embedding",
        )

    def search_group(group: pa.Table) -> pa.Table:
        is_query = group["is_query"].to_numpy()
        row_ids, row_vecs = _to_sorted_matrix(
            group.filter(~is_query), group["width"][0].as_py()
        )
        query_ids, query_vecs = _to_sorted_matrix(
            group.filter(is_query), group["width"][0].as_py()
        )
        if not (len(row_ids) and len(query_ids)):
            return pa.table({})
        pos = np.searchsorted(row_ids, query_ids).clip(max=len(row_ids) - 1)
        query, row, score = search(
            row_vecs, query_vecs, np.where(row_ids[pos] == query_ids, pos, -1)
        )
        return pa.table(
            {"query_id": query_ids[query], "vec_id": row_ids[row], "score": score}
        )

    combined_df = union_all(
        [
            assign_partitions(
                rows, False, "explode(sequence(first, first + lots - 1))"
            ),
            assign_partitions(probes_df, True, "first + pmod(hash(vec_id), lots)"),
        ]
    )
    return (
        combined_df.repartitionById(max(offsets[-1], 1), "meeting")
        .groupBy("meeting", "width")
        .applyInArrow(
            search_group, f"query_id bigint, vec_id bigint, score {score_type}"
        )
    )


def top_k_per_query(matches_df: DataFrame, k: int) -> DataFrame:
    """Return each query's top `k` scores with their `rank`; ties go to the smaller `vec_id`."""
    rank_expr = (
        "row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS rank"
    )
    return matches_df.selectExpr("query_id", rank_expr, "vec_id", "score").filter(
        f"rank <= {k}"
    )


def max_l2_norm(vectors: np.ndarray) -> float:
    """Return the largest L2 norm among the vectors."""
    return np.linalg.norm(vectors, axis=1).max()


def augment_to_norm(vectors: np.ndarray, target_norm: float) -> np.ndarray:
    """Append one component to each vector so that its L2 norm equals `target_norm`.

    Among vectors of equal norm, a query's nearest neighbour has the largest inner product with it
    (Bachrach et al., RecSys 2014). A query's extra component is 0.
    """
    squared_padding = target_norm**2 - np.square(vectors, dtype=np.float64).sum(axis=1)
    return np.column_stack([vectors, np.sqrt(squared_padding.clip(min=0))])


def _to_sorted_matrix(rows: pa.Table, dim: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids in ascending order and the corresponding vectors as a matrix."""
    rows = rows.sort_by("vec_id")
    components = rows["embedding"].combine_chunks().flatten().to_numpy()
    return rows["vec_id"].to_numpy(), components.reshape(len(rows), dim)

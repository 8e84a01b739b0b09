"""Deduplication and top-N selection per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: str, limit: int = 1
) -> DataFrame:
    """Return the first `limit` rows per key, ranked by the SQL ORDER BY list `order_by`.

    Spark applies the rank limit in each input task before the shuffle, so even a heavily skewed
    key shuffles at most `limit` rows per task.
    """
    rank = f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order_by})"
    return (
        df.selectExpr("*", f"{rank} AS _rank").filter(f"_rank <= {limit}").drop("_rank")
    )

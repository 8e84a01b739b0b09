"""Small helpers for assembling DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Approximate maximum rows per task. Larger inputs count as bulk and are repartitioned to match.
TASK_ROWS_SETTING = "spark.gameform.taskRows"
DEFAULT_TASK_ROWS = 400_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_tagged(dfs: Mapping[str, DataFrame], tag_col: str) -> DataFrame:
    """Union DataFrames by column name, prepending `tag_col` with the name of each row's source."""
    return union_all(
        df.select(F.lit(name).alias(tag_col), "*") for name, df in dfs.items()
    )


def aggregate(rows: DataFrame, keys: Sequence[str], *agg_exprs: str) -> DataFrame:
    """Group by `keys` and apply SQL aggregate expressions."""
    return rows.groupBy(*keys).agg(*map(F.expr, agg_exprs))


def unpivot_columns(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot columns into `place` (index) and `value`, so one narrow aggregation covers all."""
    values = ", ".join(f"double({column})" for column in columns)
    return rows.selectExpr("*", f"posexplode(array({values})) AS (place, value)")


def with_pushdown_barrier(rows: DataFrame, **expressions: str) -> DataFrame:
    """Add expensive columns that are evaluated once per row, at this point in the plan.

    Predicate pushdown copies a regular column's expression into any filter on it. Producing the
    columns with a generator prevents this.
    """
    fields = ", ".join(
        f"{expression} AS {name}" for name, expression in expressions.items()
    )
    return rows.selectExpr("*", f"inline(array(struct({fields})))")


def spread(df: DataFrame, key: str) -> DataFrame:
    """Repartition a scan with too few input splits across all cores before expensive per-row work.

    Highly compressed data can fit in one split and still be slow to process. A table with enough
    splits is not shuffled.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, key)
        if 2 * df.rdd.getNumPartitions() <= parallelism
        else df
    )


def estimate_task_count(rows: DataFrame) -> int | None:
    """Count the rows and return the number of tasks needed, or `None` if they fit in one task.

    Adaptive query execution sizes tasks by compressed bytes, a poor estimate of the memory needed
    by consecutive sorts. The result is a multiple of the core count to avoid idle cores in the
    last wave of tasks.
    """
    spark, row_count = rows.sparkSession, rows.count()
    rows_per_task = int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))
    parallelism = spark.sparkContext.defaultParallelism
    return (
        parallelism * -(-row_count // (parallelism * rows_per_task))
        if row_count > rows_per_task
        else None
    )


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame via Arrow, so reading it does not require Python workers."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )

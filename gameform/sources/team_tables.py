"""Read and write team-game datasets that are partitioned by team and have differing schemas."""

from collections.abc import Callable

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from gameform.operators.frames import union_all
from gameform.schema import Columns, to_ddl
from gameform.sources.folders import glob
from gameform.sources.layouts import BUCKET, BUCKETS, HashBucketLayout

# A merged schema and the paths it covers. Their files agree on the type of every shared column.
SchemaGroup = tuple[Columns, list[str]]


def store_by_team(
    df: DataFrame, folder: str, source: str, num_buckets: int = BUCKETS
) -> None:
    """Append rows to the dataset `source`, bucketed by team."""
    layout = HashBucketLayout("team", num_buckets)
    bucketed_df = layout.arranged(
        df.selectExpr("*", *layout.places(df)), [BUCKET, "team"]
    )
    bucketed_df.write.mode("append").partitionBy(BUCKET).parquet(f"{folder}/{source}")


def discover_sources(
    spark: SparkSession, folder: str, normalize_types: Callable[[DataFrame], DataFrame]
) -> dict[str, DataFrame]:
    """Return a DataFrame of all teams' rows for each dataset in `folder`, keyed by dataset name.

    A dataset is a folder of Parquet partitions, such as the output of `store_by_team` or one
    `team=CODE` per team. Its schema is the union by name of its files' columns. Files with
    conflicting types are read separately, and `normalize_types` casts each group to common types.
    """
    paths_by_source: dict[str, list[str]] = {}
    for partition_path in glob(spark, f"{folder}/*/*=*"):
        paths_by_source.setdefault(partition_path.split("/")[-2], []).append(
            partition_path
        )

    def read_group(source: str, columns: Columns, paths: list[str]) -> DataFrame:
        # Partition type inference would otherwise read a team code such as 007 as a number.
        reader = spark.read.schema(to_ddl(columns | {"team": "string"}))
        return normalize_types(
            reader.option("basePath", f"{folder}/{source}").parquet(*paths).drop(BUCKET)
        )

    return {
        source: union_all(
            read_group(source, *group) for group in _group_by_schema(spark, paths)
        )
        for source, paths in paths_by_source.items()
    }


def _group_by_schema(spark: SparkSession, paths: list[str]) -> list[SchemaGroup]:
    """Group paths by compatible schema, merging footers on executors and bisecting on conflict."""
    try:
        return [
            (dict(spark.read.option("mergeSchema", True).parquet(*paths).dtypes), paths)
        ]
    except Py4JJavaError as error:
        if "CANNOT_MERGE" not in str(error):
            raise
    paths = paths if len(paths) > 1 else glob(spark, f"{paths[0]}/[!_.]*")
    middle = len(paths) // 2
    groups = _group_by_schema(spark, paths[:middle])
    for new_columns, new_paths in _group_by_schema(spark, paths[middle:]):
        for group_columns, group_paths in groups:
            if group_columns | new_columns == new_columns | group_columns:
                group_columns.update(new_columns)
                group_paths.extend(new_paths)
                break
        else:
            groups.append((new_columns, new_paths))
    return groups

"""Table partitioning layouts that enable partition pruning on read."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gameform.functions.dates import month_number
from gameform.functions.numbers import array

MONTH = "month"
BUCKET, BUCKET_COUNT = "bucket", "buckets"

# Default number of buckets for `HashBucketLayout`.
BUCKETS = 8


class Layout:
    """The unpartitioned base layout, which writes rows as they are.

    Subclasses list their partition columns in `folders` and any clustering columns in `together`.
    """

    folders: tuple[str, ...] = ()
    together: tuple[str, ...] = ()

    def places(self, df: DataFrame) -> list[str]:
        """Return the SQL expressions that derive the partition columns for writing `df`."""
        return []

    def arranged(self, df: DataFrame, sort_columns: Iterable[str]) -> DataFrame:
        """Rebalance and sort `df` for a partitioned write. It must include the partition columns.

        Unlike a repartition, a rebalance splits a skewed partition across several write tasks.
        """
        if not self.folders:
            return df
        return df.hint(
            "rebalance", *self.together or self.folders
        ).sortWithinPartitions(*sort_columns)


FLAT = Layout()


@dataclass(frozen=True)
class HashBucketLayout(Layout):
    """Hash-partition by one column into a fixed number of `buckets`, which must never change.

    This co-locates each team's rows without the partition count growing with the number of teams.
    """

    column: str
    buckets: int = BUCKETS
    folders = (BUCKET,)

    @property
    def together(self) -> tuple[str, ...]:
        return (self.column,)

    def places(self, df: DataFrame) -> list[str]:
        return [f"pmod(hash({self.column}), {self.buckets}) AS {BUCKET}"]

    def holds(self, value: str | None) -> Column:
        """Return a null-safe equality filter for `value` that lets Spark prune to one bucket."""
        literal = F.lit(value).cast("string")
        in_bucket = F.col(BUCKET) == F.pmod(F.hash(literal), self.buckets)
        return in_bucket & F.col(self.column).eqNullSafe(literal)


@dataclass(frozen=True)
class MonthlyLayout(Layout):
    """Partition by the month of a date column, for jobs that process short date ranges."""

    column: str
    folders = (MONTH,)

    def places(self, df: DataFrame) -> list[str]:
        return [f"coalesce({month_number(self.column)}, 0) AS {MONTH}"]


@dataclass(frozen=True)
class KeyBucketLayout(Layout):
    """Hash-partition by `keys` for point lookups.

    Each write uses enough buckets to average at most `bucket_rows` rows each, and records the
    bucket count as the parent partition. This keeps bucket size bounded as the table grows.
    """

    keys: tuple[str, ...]
    bucket_rows: int = 2_000_000
    least_buckets: int = 16
    folders = (BUCKET_COUNT, BUCKET)

    def places(self, df: DataFrame) -> list[str]:
        bucket_count = max(self.least_buckets, -(-df.count() // self.bucket_rows))
        return [
            f"{bucket_count} AS {BUCKET_COUNT}",
            f"{self._bucket(bucket_count)} AS {BUCKET}",
        ]

    def folders_of(self, wanted: DataFrame, bucket_counts: Iterable[int]) -> list[str]:
        """Return the partition paths that the `wanted` keys hash to for each bucket count."""
        path_exprs = (
            f"concat('{BUCKET_COUNT}={n}/{BUCKET}=', {self._bucket(n)})"
            for n in bucket_counts
        )
        paths_df = wanted.selectExpr(f"explode({array(path_exprs)})").distinct()
        return [path for (path,) in paths_df.collect()]

    def _bucket(self, bucket_count: int) -> str:
        return f"pmod(xxhash64({', '.join(self.keys)}), {bucket_count})"

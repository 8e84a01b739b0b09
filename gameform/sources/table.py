"""Keyed Parquet tables that support job reruns and concurrent writers.

Every write adds one numbered folder, `commit_no=N`, and never modifies earlier ones. It is staged
under a hidden name and renamed when complete, so a failed job leaves nothing visible. Concurrency
is optimistic: if two writers claim the same number, the loser recomputes its changes against the
winner's commit. This requires a file system with atomic folder renames, such as HDFS or a POSIX
mount.

A compaction is also a commit. It contains the rows of the commits it replaces, sorted by key.
"""

from collections.abc import Callable, Container, Iterable
from dataclasses import dataclass
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gameform.operators.batch import Batch
from gameform.operators.frames import aggregate, create_small_dataframe
from gameform.operators.joins import Lookup
from gameform.schema import Columns, to_ddl
from gameform.sources.folders import ManagedFolder, glob, get_folder_size
from gameform.sources.layouts import BUCKET_COUNT, FLAT, MONTH, KeyBucketLayout, Layout
from gameform.sources.scratch import observe_metric, scratch_scope

# Partition column for a row's change type: 'insert', 'update', 'delete', 'snapshot' (replaces all
# earlier rows) or 'compacted_after_N' (rewritten from the commits after commit N).
CHANGE_COLUMN = "change"
MUTATION_TYPES = {"update", "delete"}
COMPACTION_PREFIX = "compacted_after_"

# A write that leaves more active commits than this triggers a compaction of the latest ones.
MAX_COMMITS = 32

# Maps each commit number to the change types in that commit.
Commits = dict[int, set[str]]


@dataclass(frozen=True)
class Table:
    """A Parquet table, unique on `keys` if it has any, with each commit partitioned by `layout`.

    With `gathers` set, a write shuffles rows by output partition. A job whose tasks each hold many
    rows can disable it to write one sorted file per task and partition.
    """

    spark: SparkSession
    path: str
    columns: Columns
    keys: tuple[str, ...] = ()
    layout: Layout = FLAT
    gathers: bool = True

    def is_empty(self) -> bool:
        """Return True if the table has no commits."""
        return not self._numbers()

    def last_commit(self) -> int:
        """Return the number of the latest non-compaction commit, or 0 if there is none."""
        return next(
            (
                n
                for n in reversed(self._numbers())
                if not _is_compaction(self._kinds(n))
            ),
            0,
        )

    def writes_after(self, commit_no: int) -> Commits:
        """Return the non-compaction commits after `commit_no`."""
        later_commits = {n: self._kinds(n) for n in self._numbers() if n > commit_no}
        return {
            n: kinds for n, kinds in later_commits.items() if not _is_compaction(kinds)
        }

    def read(self, months: Container[int] | None = None) -> DataFrame:
        """Read a snapshot of the table. Later writes do not affect the returned DataFrame.

        Given `months`, a table with a `MonthlyLayout` lists and reads only those partitions.
        """
        commits, partitions = self._commits(), None
        if months is not None:
            partitions = [
                f"{MONTH}={month}"
                for month in self._values(commits, MONTH)
                if month in months
            ]
        return self._standing(commits, partitions).selectExpr(*self.columns)

    def read_for(self, value: str | None) -> DataFrame:
        """Read the rows for `value` from a `HashBucketLayout` table, scanning only its bucket."""
        current_df = self._standing(self._commits())
        return current_df.filter(self.layout.holds(value)).selectExpr(*self.columns)

    def matching(self, batch_df: DataFrame) -> DataFrame:
        """Return the rows whose key occurs in the materialized `batch_df`, filtering at the scan.

        A table with a `KeyBucketLayout` lists and reads only the buckets for those keys.
        """
        commits = self._commits()
        return self._matching(
            commits, Batch.of(batch_df, *self.keys) if commits else None
        )

    def changes_between(self, after: int, through: int) -> DataFrame:
        """Return changes in (`after`, `through`], compacted or not, with `commit_no` and `change`."""
        commits = {
            n: kinds for n, kinds in self.writes_after(after).items() if n <= through
        }
        return self._log(commits).select(*self.columns, "commit_no", CHANGE_COLUMN)

    def append(self, df: DataFrame, token: str | None = None) -> int:
        """Append all rows and return the row count. Reusing an idempotency `token` is a no-op."""
        return self._commit(
            lambda _: df.withColumn(CHANGE_COLUMN, F.lit("insert")), token
        )

    def overwrite(self, df: DataFrame) -> int:
        """Replace the table's contents with `df`. An empty `df` leaves the table unchanged."""
        return self._commit(lambda _: df.withColumn(CHANGE_COLUMN, F.lit("snapshot")))

    def merge(self, changes_df: DataFrame) -> int:
        """Apply rows whose `change` column is 'insert', 'update' or 'delete'."""
        return self._commit(lambda _: changes_df)

    @scratch_scope()
    def insert_absent(self, df: DataFrame, after_commit: int = 0) -> int:
        """Insert rows with new keys and return the row count. `df` must be unique on the key.

        If the keys are known to be absent as of `after_commit`, only later commits are searched.
        """

        def find_inserts(source_df: DataFrame, target_df: DataFrame) -> DataFrame:
            return source_df.join(target_df, list(self.keys), "left_anti").withColumn(
                CHANGE_COLUMN, F.lit("insert")
            )

        return self.revise(df, find_inserts, after_commit)

    @scratch_scope()
    def upsert(self, df: DataFrame, replace_if: str = "true") -> int:
        """Insert new keys, fully replace matched rows, and return the number of rows written.

        `df` must be unique on the key. An existing row is replaced only if it satisfies
        `replace_if`, a SQL predicate over the aliases `new` and `old`.
        """

        def find_changes(source_df: DataFrame, target_df: DataFrame) -> DataFrame:
            join_condition = F.expr(
                " AND ".join(f"new.{key} = old.{key}" for key in self.keys)
            )
            is_new = f"old.{self.keys[0]} IS NULL"
            return (
                source_df.alias("new")
                .join(target_df.alias("old"), join_condition, "left")
                .filter(f"{is_new} OR ({replace_if})")
                .selectExpr(
                    "new.*", f"IF({is_new}, 'insert', 'update') AS {CHANGE_COLUMN}"
                )
            )

        return self.revise(df, find_changes)

    def revise(
        self,
        df: DataFrame,
        compare: Callable[[DataFrame, DataFrame], DataFrame],
        after_commit: int = 0,
    ) -> int:
        """Merge the changes that `compare` finds between `df` and existing rows with its keys."""
        get_batch = cache(lambda: Batch.stored(df, "batch", *self.keys))

        def build_changes(commits: Commits) -> DataFrame:
            commits_to_scan = {
                n: kinds for n, kinds in commits.items() if n > after_commit
            }
            batch = get_batch() if commits_to_scan else None
            return compare(
                batch.rows if batch else df, self._matching(commits_to_scan, batch)
            )

        return self._commit(build_changes)

    def compact(self, whole: bool = True) -> None:
        """Rewrite the table into a few files, range-partitioned by key, without changing any row.

        Unless `whole` is set, the oldest commits are skipped as long as each is larger than all
        later ones combined, so a row is rewritten a logarithmic number of times. Replaced commits
        are no longer read, but are retained for in-flight readers and for `changes_between`.
        """

        def build_compacted_rows(commits: Commits) -> DataFrame:
            base_commit = 0 if whole else self._last_worth_keeping(commits)
            df = self._standing(
                {n: kinds for n, kinds in commits.items() if n > base_commit}
            )
            return df.withColumn(
                CHANGE_COLUMN, F.lit(f"{COMPACTION_PREFIX}{base_commit}")
            )

        commits = self._commits()
        if len(commits) > 1 or not all(map(_is_compaction, commits.values())):
            self._commit(build_compacted_rows, in_key_ranges=True)

    def _numbers(self) -> list[int]:
        return sorted(map(int, self._names("commit_no=*")))

    def _kinds(self, commit_no: int) -> set[str]:
        return self._names(f"commit_no={commit_no}/{CHANGE_COLUMN}=*")

    def _values(self, commits: Commits, column: str) -> set[int]:
        """Return the values in `commits` of `column`, the layout's first partition column."""
        if column not in self.layout.folders:
            raise ValueError(f"{self.path} has no folders by {column}")
        patterns = (f"commit_no={n}/{CHANGE_COLUMN}=*/{column}=*" for n in commits)
        return {int(value) for pattern in patterns for value in self._names(pattern)}

    def _names(self, pattern: str) -> set[str]:
        return {
            path.rpartition("=")[2]
            for path in glob(self.spark, f"{self.path}/{pattern}")
        }

    def _commits(self) -> Commits:
        """Return the active commits: those not superseded by a later snapshot or compaction."""
        commit_numbers, commits = self._numbers(), {}
        commit_no = max(commit_numbers, default=0)
        while commit_no:
            commits[commit_no] = kinds = self._kinds(commit_no)
            if _is_compaction(kinds):
                commit_no = int(min(kinds).removeprefix(COMPACTION_PREFIX))
            else:
                commit_no = 0 if "snapshot" in kinds else commit_no - 1
        return commits

    def _last_worth_keeping(self, commits: Commits) -> int:
        """Return the last commit a partial compaction skips, or 0 if any has updates or deletes."""
        if any(kinds & MUTATION_TYPES for kinds in commits.values()):
            return 0
        sizes = {
            n: get_folder_size(self.spark, f"{self.path}/commit_no={n}")
            for n in commits
        }
        base_commit = 0
        for commit_no in sorted(commits)[:-2]:
            if sizes.pop(commit_no) <= sum(sizes.values()):
                break
            base_commit = commit_no
        return base_commit

    def _log(
        self, commits: Commits, partitions: Iterable[str] | None = None
    ) -> DataFrame:
        """Read all rows written by `commits`, optionally pruned to the given layout `partitions`."""
        partition_columns = {
            "commit_no": "int",
            CHANGE_COLUMN: "string",
        } | dict.fromkeys(self.layout.folders, "int")
        schema = to_ddl(self.columns | partition_columns)
        paths = [
            f"{self.path}/commit_no={n}/{CHANGE_COLUMN}={k}"
            for n in commits
            for k in commits[n]
        ]
        if partitions is not None:
            patterns = [
                f"{path}/{{{','.join(partitions)}}}" for path in paths if partitions
            ]
            paths = [path for pattern in patterns for path in glob(self.spark, pattern)]
        if not paths:
            return create_small_dataframe(self.spark, [], schema).limit(0)
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.path)
            .parquet(*sorted(paths))
        )

    def _matching(self, commits: Commits, batch: Batch | None) -> DataFrame:
        partitions = None
        if batch and isinstance(self.layout, KeyBucketLayout):
            keys_df = batch.rows.selectExpr(*map(self._typed, self.keys))
            partitions = self.layout.folders_of(
                keys_df, self._values(commits, BUCKET_COUNT)
            )
        key_lookup = batch and batch.lookup(self.keys)
        return self._standing(commits, partitions, key_lookup).selectExpr(*self.columns)

    def _standing(
        self,
        commits: Commits,
        partitions: list[str] | None = None,
        wanted: Lookup | None = None,
    ) -> DataFrame:
        """Return the current rows of `commits`, optionally filtered by `partitions` and `wanted`."""
        log_df = self._log(commits, partitions)
        log_df = wanted.matching(log_df) if wanted else log_df
        mutations = {n: kinds & MUTATION_TYPES for n, kinds in commits.items()}
        if not any(mutations.values()):
            return log_df
        # Read updates and deletes from their own partitions so the planner sees how small they are.
        # One may be in a different month than the row it replaces, but never a different key bucket.
        mutations_df = self._log(
            mutations, partitions if isinstance(self.layout, KeyBucketLayout) else None
        )
        last_mutation_df = aggregate(mutations_df, self.keys, "max(commit_no) AS last")
        join_conditions = [
            *(f"held.{key} = revised.{key}" for key in self.keys),
            "commit_no < last",
        ]
        log_df = log_df.filter(f"{CHANGE_COLUMN} != 'delete'").alias("held")
        return log_df.join(
            last_mutation_df.alias("revised"),
            F.expr(" AND ".join(join_conditions)),
            "left_anti",
        )

    def _commit(
        self,
        build_changes: Callable[[Commits], DataFrame],
        token: str | None = None,
        in_key_ranges: bool = False,
    ) -> int:
        """Commit the result of `build_changes` on the active commits, retrying on conflict."""
        while True:
            commits = self._commits()
            if token and glob(self.spark, f"{self.path}/commit_no=*/_{token}"):
                return 0
            staging_folder = ManagedFolder(self.spark, self.path, "_staged")
            try:
                rows_written = self._write(
                    build_changes(commits), staging_folder.path, in_key_ranges
                )
                if token:
                    staging_folder.mark(f"_{token}")
                commit_path = f"{self.path}/commit_no={max(commits, default=0) + 1}"
                if not rows_written or staging_folder.publish(commit_path):
                    break
            finally:
                staging_folder.discard()
        if (
            rows_written
            and len(commits) >= MAX_COMMITS
            and len(self._commits()) > MAX_COMMITS
        ):
            self.compact(whole=False)
        return rows_written

    def _write(self, changes_df: DataFrame, path: str, in_key_ranges: bool) -> int:
        changes_df = changes_df.selectExpr(
            *map(self._typed, self.columns), CHANGE_COLUMN
        )
        output_df, get_row_count = observe_metric(
            changes_df.selectExpr("*", *self.layout.places(changes_df)), "count(*)"
        )
        partition_columns = (CHANGE_COLUMN, *self.layout.folders)
        sort_columns = (*partition_columns, *self.layout.together, *self.keys)
        if in_key_ranges:
            output_df = output_df.repartitionByRange(
                *sort_columns
            ).sortWithinPartitions(*sort_columns)
        elif self.gathers:
            output_df = self.layout.arranged(output_df, sort_columns)
        else:
            output_df = output_df.sortWithinPartitions(*sort_columns)
        output_df.write.partitionBy(*partition_columns).parquet(path)
        return get_row_count() if glob(self.spark, f"{path}/{CHANGE_COLUMN}=*") else 0

    def _typed(self, column: str) -> str:
        return f"CAST({column} AS {self.columns[column]}) AS {column}"


def _is_compaction(kinds: set[str]) -> bool:
    return any(kind.startswith(COMPACTION_PREFIX) for kind in kinds)

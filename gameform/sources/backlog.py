"""Track changes to a table or feed since an incremental job's last completed run."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Row

from gameform.operators.frames import aggregate, create_small_dataframe
from gameform.schema import to_ddl
from gameform.sources.folders import glob, touch
from gameform.sources.table import Table

DAILY_CHECKSUM_COLUMNS = {"day": "date", "entries": "bigint", "checksum": "bigint"}


@dataclass(frozen=True)
class Backlog:
    """A table's pending commits, from `done` (exclusive) to `reached` (inclusive).

    Progress is checkpointed with marker files in `folder`. If a job stops before calling `finish`,
    its next run sees the same commits again, plus any new ones.
    """

    table: Table
    folder: str
    done: int
    reached: int

    @classmethod
    def of(cls, table: Table, checkpoint_dir: str) -> "Backlog":
        """Return the backlog between the last checkpoint and the table's latest commit."""
        markers = glob(table.spark, f"{checkpoint_dir}/through=*")
        last_processed = max(
            (int(marker.rpartition("=")[2]) for marker in markers), default=0
        )
        return cls(table, checkpoint_dir, last_processed, table.last_commit())

    def __bool__(self) -> bool:
        return self.reached > self.done

    def revises(self) -> bool:
        """Return True if any pending commit is not insert-only."""
        return any(
            operations != {"insert"}
            for operations in self.table.writes_after(self.done).values()
        )

    def rows(self) -> DataFrame:
        """Return the rows written by the pending commits."""
        return self.table.changes_between(self.done, self.reached)

    def finish(self) -> None:
        """Mark the pending commits as processed."""
        touch(self.table.spark, f"{self.folder}/through={self.reached}")


@dataclass(frozen=True)
class FeedBacklog:
    """A feed's `entries` (`game_id`, `day`) for the days that changed since a job last ran.

    Feeds have no commits and may arrive out of order, so the job stores a row count and checksum
    per day in `marks`. Computing them scans two columns and shuffles only partial aggregates.
    """

    entries: DataFrame
    marks: Table
    done: set[Row]
    reached: set[Row]

    @classmethod
    def of(cls, df: DataFrame, day_expr: str, checkpoint_dir: str) -> "FeedBacklog":
        """Return the current backlog. `day_expr` is SQL; null results are grouped as one day."""
        entries_df = df.selectExpr(
            "game_id", f"coalesce({day_expr}, DATE '1970-01-01') AS day"
        )
        checksums_df = aggregate(entries_df, ["day"], "count(*)", "sum(hash(game_id))")
        state_table = Table(df.sparkSession, checkpoint_dir, DAILY_CHECKSUM_COLUMNS)
        return cls(
            entries_df,
            state_table,
            set(state_table.read().collect()),
            set(checksums_df.collect()),
        )

    def __bool__(self) -> bool:
        return self.reached != self.done

    def rows(self) -> DataFrame:
        """Return all entries for the days that have changed."""
        changed_days = sorted(row.day for row in self.reached - self.done)
        return self.entries.filter(self.entries.day.isin(changed_days))

    def finish(self) -> None:
        """Mark the changed days as processed by saving the current checksums."""
        if self:
            checksums_df = create_small_dataframe(
                self.marks.spark, sorted(self.reached), to_ddl(DAILY_CHECKSUM_COLUMNS)
            )
            self.marks.overwrite(checksums_df.coalesce(1))

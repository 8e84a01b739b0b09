"""A batch of rows with column statistics for partition pruning and data skipping."""

import json
from collections.abc import Callable, Container, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from gameform.functions.dates import month_number
from gameform.operators.joins import Lookup, fits_broadcast
from gameform.sources.scratch import materialize, observe_metric

# Reads only the given months of a table, or every month if passed `None`.
Reader = Callable[[Container[int] | None], DataFrame]


@dataclass(frozen=True)
class Batch:
    """A DataFrame that is cheap to re-read, with column statistics collected in a single pass.

    `fits` is true if the profiled columns are small enough to broadcast. `ranges` holds their
    min/max predicates as literals, which Spark can push down to Parquet statistics. `months` holds
    the distinct months of `game_date`, if that column was profiled.
    """

    rows: DataFrame
    fits: bool
    ranges: Mapping[str, str]
    months: frozenset[int]

    @classmethod
    def of(cls, df: DataFrame, *columns: str) -> "Batch":
        """Collect statistics for `columns` (all by default) in a separate job."""
        selected_df = df.select(*columns or "*")
        return cls._described(
            df, selected_df.selectExpr(_extent_json(selected_df)).first()[0]
        )

    @classmethod
    def stored(cls, df: DataFrame, label: str, *columns: str) -> "Batch":
        """Materialize `df` and collect statistics for `columns` (all by default) in one job."""
        observed_df, get_stats_json = observe_metric(
            df, _extent_json(df.select(*columns or "*"))
        )
        return cls._described(materialize(observed_df, label), get_stats_json())

    def within(self, *columns: str) -> str:
        """Build a SQL predicate for the batch's ranges, ignoring columns without statistics."""
        return " AND ".join(self.ranges.get(column, "true") for column in columns)

    def lookup(self, keys: Sequence[str], *extra_cols: str) -> Lookup:
        """Build a lookup on the batch's keys that skips files and pages outside their ranges."""
        return Lookup(
            self.rows.select(*keys, *extra_cols),
            keys,
            self.fits,
            bounds=self.within(*keys),
        )

    @classmethod
    def _described(cls, df: DataFrame, stats_json: str) -> "Batch":
        stats = json.loads(stats_json)
        dtypes = dict(df.dtypes)

        def build_range_predicate(column: str, bounds: list[str | None]) -> str:
            literals = (
                f"CAST(string(X'{bound}') AS {dtypes[column]})" for bound in bounds
            )
            return (
                "false"
                if None in bounds
                else f"{column} BETWEEN {' AND '.join(literals)}"
            )

        ranges = {
            column: build_range_predicate(column, bounds)
            for column, bounds in stats["ends"].items()
        }
        return cls(df, stats["fits"], ranges, frozenset(stats.get("months", ())))


def _extent_json(df: DataFrame) -> str:
    """Build a SQL aggregate of batch statistics as JSON, hex-encoding bounds to avoid quoting."""
    bounds = (
        f"array(hex(string(min({c}))), hex(string(max({c})))) AS {c}"
        for c in df.columns
    )
    fields = [f"{fits_broadcast(df)} AS fits", f"struct({', '.join(bounds)}) AS ends"]
    if "game_date" in df.columns:
        fields.append(f"collect_set({month_number('game_date')}) AS months")
    return f"to_json(struct({', '.join(fields)}))"

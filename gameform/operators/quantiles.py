"""Compute exact percentiles for many columns at once, without sorting or collecting their values.

Spark's exact `percentile` holds all distinct values of a column in one task. This module instead
counts values per grid cell (histogram bin) using a `groupBy` with partial aggregation. The counts
locate the cell containing a target rank, and each further scan subdivides that cell until it holds
one distinct value. Only cell counts are collected, and their number is bounded for any input size.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import zip_longest
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from gameform.functions.numbers import doubles, finite_or_null, is_finite
from gameform.operators.frames import aggregate, unpivot_columns

CELLS_PER_GRID = 8192

# A low-cardinality column, such as a mean of counts, can only populate a few cells. Its initial
# grid can therefore be fine enough to separate all values in one pass.
FEW_VALUES = 50_000
CELLS_FOR_FEW_VALUES = 2**40

# Equal means can differ by floating-point rounding, depending on summation order.
EQUALITY_TOLERANCE = 1e-14


class Grid(NamedTuple):
    """Equal-width cells from `low` to `high`, plus an underflow and an overflow cell."""

    low: float = 0.0
    high: float = math.inf
    cells: int = CELLS_PER_GRID


@dataclass(frozen=True)
class Histogram:
    """Cell IDs, value bounds and counts for one column, in ascending order."""

    cells: np.ndarray
    lows: np.ndarray
    highs: np.ndarray
    sizes: np.ndarray

    @property
    def total(self) -> int:
        """The total number of values."""
        return int(self.sizes.sum())

    def without(self, subset: "Histogram") -> "Histogram":
        """Subtract the counts of `subset`, which must use the same grids."""
        counts = self.sizes.copy()
        counts[np.searchsorted(self.cells, subset.cells)] -= subset.sizes
        return Histogram(
            *(arr[counts > 0] for arr in (self.cells, self.lows, self.highs, counts))
        )

    def percentile(self, quantile: float) -> float | None:
        """Return the linearly interpolated percentile. Coarse cells bias it towards the tails."""
        if not self.total:
            return None
        lower, upper = (self.lows if quantile < 0.5 else self.highs)[
            self._cells_around(quantile)
        ]
        weight = quantile * (self.total - 1) % 1
        return float(lower if lower == upper else (1 - weight) * lower + weight * upper)

    def may_separate(self, threshold_a: float, threshold_b: float) -> bool:
        """Return False if both thresholds are guaranteed to split the values identically."""
        low, high = sorted((threshold_a, threshold_b))
        return low < high and bool(((self.highs >= low) & (self.lows <= high)).any())

    def finer_grids(
        self, grids: list[Grid], quantiles: Sequence[float], rank_error: float
    ) -> list[Grid] | None:
        """Return grids for the next scan, or `None` if the cells at `quantiles` are fine enough."""
        if not self.total:
            return None
        indices = np.unique([self._cells_around(quantile) for quantile in quantiles])
        lows = self.lows[indices]
        highs = self.highs[indices]
        new_grids = [
            Grid(low, high)
            for low, high, count in zip(lows, highs, self.sizes[indices])
            if count > rank_error * self.total
            and not math.isclose(low, high, rel_tol=EQUALITY_TOLERANCE, abs_tol=1e-300)
        ]
        active_grids = [
            grid for grid in grids if ((grid.low <= highs) & (lows <= grid.high)).any()
        ]
        return active_grids + new_grids if new_grids else None

    def _cells_around(self, quantile: float) -> np.ndarray:
        position = quantile * (self.total - 1)
        ranks = [math.floor(position), math.ceil(position)]
        return np.searchsorted(self.sizes.cumsum(), ranks, side="right")


@dataclass(frozen=True)
class Distribution:
    """Per-column histograms of finite values.

    `rows` is rescanned on every refinement, so it should be a materialized table.
    """

    rows: DataFrame
    columns: Sequence[str]
    grids: Sequence[list[Grid]]
    histograms: Sequence[Histogram] = ()

    @classmethod
    def of(
        cls, df: DataFrame, columns: Sequence[str], exact: bool = True
    ) -> "Distribution":
        """Build histograms in two scans: one for the column ranges and one for the cell counts.

        `exact` percentiles do not depend on the grid. Approximate ones do, so they use the same
        grid resolution regardless of data size.
        """

        def bounds_expr(column: str) -> str:
            value = finite_or_null(f"double({column})")
            is_small = (
                f"approx_count_distinct({value}, 0.15) <= {FEW_VALUES}"
                if exact
                else "false"
            )
            return f"struct(min({value}), max({value}), {is_small})"

        bounds = df.selectExpr(*map(bounds_expr, columns)).first()
        grids = [[Grid()] for _ in columns]
        for index, (low, high, is_low_cardinality) in enumerate(bounds):
            if low is not None and low / 2 < high / 2:
                num_cells = (
                    CELLS_FOR_FEW_VALUES if is_low_cardinality else CELLS_PER_GRID
                )
                grids[index] = [Grid(low, high, num_cells)]
        return cls(df, columns, grids)._counted()

    def percentiles(self, quantiles: Sequence[float]) -> list[tuple[float | None, ...]]:
        """Return each column's exact percentiles, which are `None` if it has no values."""
        current = self
        while refined := current.finer(current.histograms, quantiles):
            current = refined
        return [
            tuple(map(histogram.percentile, quantiles))
            for histogram in current.histograms
        ]

    def finer(
        self,
        subsets: Sequence[Histogram],
        quantiles: Sequence[float],
        rank_error: float = 0.0,
    ) -> "Distribution | None":
        """Recount on grids refined around the percentiles of `subsets` of these histograms.

        Return `None` if every percentile lies in a cell that holds one distinct value, or at most
        a `rank_error` fraction of the values.
        """
        grids = [
            hist.finer_grids(old, quantiles, rank_error)
            for hist, old in zip(subsets, self.grids)
        ]
        if not any(grids):
            return None
        return replace(
            self, grids=[new or old for new, old in zip(grids, self.grids)]
        )._counted()

    def count(self, df: DataFrame, *conditions: str) -> list[list[Histogram]]:
        """Compute histograms of `df` on the same grids, one set per condition, in a single scan.

        A condition may use the row's columns and `place`, the index of the column being counted.
        """
        values_df = unpivot_columns(df, self.columns).filter(is_finite("value"))
        cells_df = aggregate(
            values_df.selectExpr("*", f"{self._cell()} AS cell"),
            ["place", "cell"],
            "min(value)",
            "max(value)",
            *(f"count_if({condition})" for condition in conditions),
        )
        col_indices, *stats = (
            col.to_numpy() for col in cells_df.toArrow().sort_by("cell").columns
        )
        masks = [col_indices == index for index in range(len(self.columns))]
        return [
            [
                Histogram(*(stat[mask] for stat in (*stats[:3], counts)))
                for mask in masks
            ]
            for counts in stats[3:]
        ]

    def _counted(self) -> "Distribution":
        return replace(self, histograms=self.count(self.rows, "true")[0])

    def _cell(self) -> str:
        """Build SQL for the cell ID of `value`. Each grid adds a step function, preserving order."""
        steps = []
        for level in zip_longest(*self.grids, fillvalue=Grid()):
            # Halve the bounds so that the width of a finite interval cannot overflow.
            start = doubles(grid.low / 2 for grid in level)
            width = doubles(grid.high / 2 - grid.low / 2 for grid in level)
            num_cells = f"{doubles(grid.cells for grid in level)}[place]"
            step = f"(value / 2 - {start}[place]) / {width}[place] * {num_cells}"
            steps.append(f"floor(least(greatest({step}, -1D), {num_cells} + 1))")
        return " + ".join(steps)

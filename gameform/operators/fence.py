"""Outlier detection using Tukey's fences on the 5th and 95th percentiles."""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from gameform.functions.numbers import TOLERANCE, array, double, doubles, snap_to_zero
from gameform.operators.frames import with_pushdown_barrier
from gameform.operators.quantiles import Distribution, Histogram

# A fence extends beyond these quantiles by FENCE_MULTIPLIER times the range between them.
FENCE_QUANTILES = (0.05, 0.95)
FENCE_MULTIPLIER = 1.5


@dataclass(frozen=True)
class Fence:
    """Outlier bounds for one column, derived from its lower and upper percentiles."""

    feature: str
    lo: float = -math.inf
    hi: float = math.inf

    @classmethod
    def between(cls, feature: str, percentiles: Sequence[float | None]) -> "Fence":
        """Build a fence from two percentiles, or an unbounded one if the column had no values."""
        return cls(feature) if None in percentiles else cls(feature, *percentiles)

    @property
    def bounds(self) -> tuple[float, float]:
        """The lower and upper bounds."""
        margin = FENCE_MULTIPLIER * (self.hi - self.lo)
        return self.lo - margin, self.hi + margin

    @property
    def limits(self) -> tuple[float, float]:
        """The bounds, widened so that floating-point error cannot cause a row to be rejected."""
        lower, upper = self.bounds
        return lower - TOLERANCE, upper + TOLERANCE

    @property
    def admits(self) -> str:
        """A SQL predicate that is true for rows within the limits."""
        lower, upper = map(double, self.limits)
        return f"({self.feature} >= {lower} AND {self.feature} <= {upper})"


@dataclass(frozen=True)
class FenceStep:
    """The fence and row counts for one column of the sequential outlier filter."""

    fence: Fence
    rows_in: int
    removed: int


@dataclass(frozen=True)
class FenceResult:
    """The steps, combined predicate and before/after distributions of a sequential filter."""

    steps: list[FenceStep]
    admits: str
    before: Distribution
    after: Distribution


def apply_sequential_fence(
    df: DataFrame, columns: Sequence[str], rank_error: float = 0.0
) -> FenceResult:
    """Remove outliers column by column, computing each fence over the remaining rows.

    The columns must contain finite numbers, and `df` should be materialized. Percentiles are exact
    unless `rank_error` is set; row counts are always exact. Empty input produces no steps.

    Processing columns one at a time would take several scans each. Instead, every iteration
    recomputes all fences, each over the rows that pass the preceding columns' fences from the last
    iteration. This only requires counting the few rejected rows. Once every new fence accepts the
    same rows as the one it replaces, the result matches sequential filtering. Convergence is
    guaranteed because the first fence is correct immediately and each correct fence fixes the
    next. It is also fast, since outliers have little effect on percentiles.
    """
    distribution = Distribution.of(df, columns, exact=not rank_error)
    fences = unbounded = [Fence(column) for column in columns]
    while True:
        # Per-column histograms of the rows entering that step and of the rows passing all steps.
        input_hists = retained_hists = distribution.histograms
        if any(map(_fences_may_disagree, input_hists, unbounded, fences)):
            removed_earlier, removed = distribution.count(
                _find_rejected_rows(df, fences), "place > stop", "true"
            )
            input_hists = list(
                map(Histogram.without, distribution.histograms, removed_earlier)
            )
            retained_hists = list(
                map(Histogram.without, distribution.histograms, removed)
            )
        previous_fences, fences = fences, list(map(_build_fence, columns, input_hists))
        if refined := distribution.finer(input_hists, FENCE_QUANTILES, rank_error):
            distribution = refined
        elif not any(map(_fences_may_disagree, input_hists, previous_fences, fences)):
            break

    counts = [histogram.total for histogram in (*input_hists, retained_hists[0])]
    steps = [
        FenceStep(fence, n_in, n_in - n_out)
        for fence, n_in, n_out in zip(fences, counts, counts[1:])
        if n_in
    ]
    predicate = " AND ".join(fence.admits for fence in fences)
    filtered_distribution = replace(
        distribution, rows=df.filter(predicate), histograms=retained_hists
    )
    return FenceResult(
        steps, predicate, before=distribution, after=filtered_distribution
    )


def find_outliers(
    df: DataFrame, id_cols: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return one row per outlier value, computing each column's fence over the full input."""
    percentiles = Distribution.of(df, columns).percentiles(FENCE_QUANTILES)
    fences = list(map(Fence.between, columns, percentiles))
    lower, upper = (
        f"{doubles(bounds)}[place]"
        for bounds in zip(*(fence.bounds for fence in fences))
    )
    feature_names = array(f"'{column}'" for column in columns)
    outlier_values = array(
        f"IF({fence.admits}, NULL, double({fence.feature}))" for fence in fences
    )
    return (
        df.selectExpr(*id_cols, f"posexplode({outlier_values}) AS (place, value)")
        .filter("value IS NOT NULL")
        .selectExpr(
            *id_cols,
            f"{feature_names}[place] AS feature",
            "value",
            f"{snap_to_zero(lower)} AS lower_bound",
            f"{snap_to_zero(upper)} AS upper_bound",
        )
    )


def _find_rejected_rows(df: DataFrame, fences: Sequence[Fence]) -> DataFrame:
    """Return the rows outside any fence, with the index of the first such fence in `stop`.

    Limits are passed as columns rather than literals so that all iterations reuse the same
    generated code.
    """
    lower, upper = map(doubles, zip(*(fence.limits for fence in fences)))
    when_clauses = " ".join(
        f"WHEN {fence.feature} < _lower[{index}] OR {fence.feature} > _upper[{index}] THEN {index}"
        for index, fence in enumerate(fences)
    )
    with_limits_df = with_pushdown_barrier(df, _lower=lower, _upper=upper)
    return with_pushdown_barrier(
        with_limits_df, stop=f"CASE {when_clauses} END"
    ).filter("stop IS NOT NULL")


def _build_fence(column: str, values: Histogram) -> Fence:
    return Fence.between(
        column, [values.percentile(quantile) for quantile in FENCE_QUANTILES]
    )


def _fences_may_disagree(values: Histogram, one: Fence, other: Fence) -> bool:
    return any(map(values.may_separate, one.limits, other.limits))

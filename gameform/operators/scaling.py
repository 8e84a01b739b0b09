"""Min-max scaling using global or per-group ranges."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from gameform.functions.numbers import array, double, min_max_scale, min_max_scale_array
from gameform.operators.frames import aggregate
from gameform.operators.quantiles import Distribution


@dataclass(frozen=True)
class Scaler:
    """Per-feature min and max, in input order. Both are `None` if fitted on an empty dataset."""

    features: tuple[str, ...]
    lows: tuple[float | None, ...]
    highs: tuple[float | None, ...]

    @classmethod
    def fit(cls, distribution: Distribution, features: Sequence[str]) -> "Scaler":
        """Fit a scaler to the min and max of the given columns of `distribution`."""
        bounds = dict(zip(distribution.columns, distribution.percentiles((0, 1))))
        return cls(tuple(features), *zip(*(bounds[feature] for feature in features)))

    def scaled(self, input_exprs: Sequence[str] | None = None) -> list[str]:
        """Build SQL expressions that scale the features, or `input_exprs` in their place."""
        return [
            min_max_scale(expr, double(low), double(high))
            for expr, low, high in zip(
                input_exprs or self.features, self.lows, self.highs, strict=True
            )
        ]


def group_ranges(
    df: DataFrame, keys: Sequence[str], array_sizes: Mapping[str, int]
) -> DataFrame:
    """Compute the element-wise min and max of the given array columns per key, ignoring nulls."""
    agg_exprs = [
        f"{array(f'{agg_fn}({column}[{index}])' for index in range(size))} AS _{agg_fn}_{column}"
        for column, size in array_sizes.items()
        for agg_fn in ("min", "max")
    ]
    return aggregate(df, keys, *agg_exprs)


def scale_by_group(
    df: DataFrame, ranges_df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Replace array columns with their values scaled by `group_ranges`.

    Joining to the ranges, unlike using a window, avoids processing a whole group in one task.
    """
    return df.join(ranges_df, list(keys)).selectExpr(
        *(name for name in df.columns if name not in columns),
        *(
            f"{min_max_scale_array(name, f'_min_{name}', f'_max_{name}')} AS {name}"
            for name in columns
        ),
    )

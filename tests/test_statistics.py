"""Test percentiles, outlier fences, profiles and least squares against NumPy on edge cases."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from gameform.operators.fence import find_outliers, apply_sequential_fence
from gameform.operators.quantiles import FEW_VALUES, Distribution
from gameform.plans.training_data import TrainingData
from gameform.schema import ATTACK
from gameform.sources.scratch import materialize
from tests.samples import lookup

# Enough distinct values that percentiles have to be narrowed down over several scans.
HIGH_CARDINALITY = 2 * FEW_VALUES


def create_materialized_df(spark, **columns):
    arrays = {name: np.asarray(values, float) for name, values in columns.items()}
    return materialize(spark.createDataFrame(pa.table(arrays)), "columns")


def generate_edge_case_columns(size, seed):
    rng = np.random.default_rng(seed)
    heavy_tailed = rng.standard_cauchy(size)
    return {
        "heavy": heavy_tailed,
        "follower": heavy_tailed + rng.standard_cauchy(size),
        "counts": rng.poisson(4, size) / 5,
        "mostly_zero": np.where(rng.random(size) < 0.04, rng.normal(size=size), 0),
        "constant": np.full(size, 0.25),
        "wide": rng.lognormal(0, 8, size),
    }


@pytest.mark.parametrize("size", [1, 2, HIGH_CARDINALITY])
def test_percentiles_are_exact(spark, size):
    columns = generate_edge_case_columns(size, seed=size)
    columns["extreme"] = np.resize([-1.7e308, 1.0, 2.0, 3.0, 1.7e308], size)
    probabilities = (0, 0.05, 0.5, 0.95, 1)
    actual = Distribution.of(
        create_materialized_df(spark, **columns), list(columns)
    ).percentiles(probabilities)
    for percentiles, values in zip(actual, columns.values()):
        assert percentiles == pytest.approx(
            np.quantile(values, probabilities), rel=1e-11
        )


def test_percentiles_ignore_non_finite_values(spark):
    df = create_materialized_df(spark, some=[1, np.nan, 3, np.inf], none=[np.nan] * 4)
    assert Distribution.of(df, ["some", "none"]).percentiles([0.5]) == [(2.0,), (None,)]


@pytest.mark.parametrize("size", [1, 3, 40, 5_000, HIGH_CARDINALITY])
def test_sequential_fence_matches_column_by_column_filtering(spark, size):
    columns = generate_edge_case_columns(size, seed=size)
    result = apply_sequential_fence(
        create_materialized_df(spark, **columns), list(columns)
    )

    keep_mask = np.ones(size, bool)
    for step, values in zip(result.steps, columns.values(), strict=True):
        lo, hi = np.quantile(values[keep_mask], [0.05, 0.95])
        in_bounds = (values >= lo - 1.5 * (hi - lo) - 1e-9) & (
            values <= hi + 1.5 * (hi - lo) + 1e-9
        )
        assert (step.fence.lo, step.fence.hi) == pytest.approx((lo, hi), rel=1e-11)
        assert (step.rows_in, step.removed) == (
            keep_mask.sum(),
            (keep_mask & ~in_bounds).sum(),
        )
        keep_mask &= in_bounds
    assert result.after.rows.count() == keep_mask.sum()
    for actual, values in zip(result.after.percentiles([0, 0.5, 1]), columns.values()):
        assert actual == pytest.approx(
            np.quantile(values[keep_mask], [0, 0.5, 1]), rel=1e-11
        )


def test_approximate_fence_stays_within_rank_error_with_exact_counts(spark):
    columns = generate_edge_case_columns(HIGH_CARDINALITY, seed=1)
    steps = apply_sequential_fence(
        create_materialized_df(spark, **columns), list(columns), rank_error=0.001
    ).steps

    keep_mask = np.ones(HIGH_CARDINALITY, bool)
    for step, values in zip(steps, columns.values(), strict=True):
        for probability, actual in ((0.05, step.fence.lo), (0.95, step.fence.hi)):
            assert (
                np.quantile(values[keep_mask], probability - 0.001, method="lower")
                <= actual
            )
            assert actual <= np.quantile(
                values[keep_mask], probability + 0.001, method="higher"
            )
        in_bounds = (values >= step.fence.limits[0]) & (values <= step.fence.limits[1])
        assert (step.rows_in, step.removed) == (
            keep_mask.sum(),
            (keep_mask & ~in_bounds).sum(),
        )
        keep_mask &= in_bounds


def test_column_order_affects_only_sequential_fence(spark):
    df = create_materialized_df(spark, a=[*range(1, 21), 1000], b=[0] * 19 + [100, 100])
    a_first_steps = apply_sequential_fence(df, ["a", "b"]).steps
    assert [step.fence.bounds for step in a_first_steps] == [
        (-25, 47),
        pytest.approx((-7.5, 12.5)),
    ]
    assert [step.removed for step in a_first_steps] == [1, 1]
    assert [step.removed for step in apply_sequential_fence(df, ["b", "a"]).steps] == [
        0,
        1,
    ]
    assert lookup(find_outliers(df, [], ["a", "b"]), "feature", "value") == {"a": 1000}


def test_training_data_scales_only_complete_rows_before_cutoff(spark):
    df = create_materialized_df(
        spark, runs_avg=[2, 4, 6, np.nan, 5, 8], label=[1, 2, 3, 1, np.inf, 1]
    )
    features_df = df.selectExpr(
        "'AAA' AS team",
        "try_cast(runs_avg AS bigint) AS game_id",
        "IF(runs_avg = 8, DATE '2023-01-01', DATE '2022-12-31') AS game_date",
        "*",
    )
    data = TrainingData(
        features_df, replace(ATTACK, stats=("runs",)), cutoff="2023-01-01"
    )
    assert lookup(data.scaled, "game_id", "runs_scaled") == {2: 0, 4: 0.5, 6: 1}
    assert data.size == 3

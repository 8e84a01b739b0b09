"""Prepare training data from a feature table: apply a date cutoff, remove outliers and scale."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame

from gameform.functions.dates import Day, date_literal
from gameform.functions.numbers import TOLERANCE, array, double, is_finite, snap_to_zero
from gameform.models.linear import RowSummary, linear_model, summarise_rows
from gameform.operators.fence import FenceResult, apply_sequential_fence
from gameform.operators.frames import create_small_dataframe
from gameform.operators.sampling import BATCH_SIZE, TEST_FRACTION, with_split
from gameform.operators.scaling import Scaler
from gameform.schema import GAME_KEY, TRAINING_CUTOFF, Family

# Minimum number of training rows from earlier seasons required to backtest a season.
MIN_BACKTEST_ROWS = 100


@dataclass(frozen=True)
class TrainingData:
    """One family's features at each preprocessing stage.

    `features` is scanned several times, so it should be a materialized table. The outlier fence and
    the scaler are fitted lazily.
    """

    features: DataFrame
    family: Family
    cutoff: Day = TRAINING_CUTOFF
    rank_error: float = 0.0

    @property
    def history(self) -> DataFrame:
        """The rows dated before the cutoff, excluding any with a missing or non-finite value."""
        all_finite = is_finite(" + ".join(self.family.measures))
        return self.features.filter(
            f"game_date < {date_literal(self.cutoff)} AND {all_finite}"
        )

    @property
    def later(self) -> DataFrame:
        """The holdout rows, dated on or after the cutoff and never used for training."""
        return self.features.filter(f"game_date >= {date_literal(self.cutoff)}")

    @cached_property
    def fenced(self) -> FenceResult:
        """The result of filtering outliers from `history` on each feature, then on the label."""
        return apply_sequential_fence(
            self.history, self.family.measures, self.rank_error
        )

    @property
    def cleaned(self) -> DataFrame:
        """The unscaled `history` rows with outliers removed."""
        return self.fenced.after.rows

    @property
    def size(self) -> int:
        """The number of cleaned rows."""
        return self.fenced.after.histograms[0].total

    @cached_property
    def scaler(self) -> Scaler:
        """The min-max scaler fitted on the cleaned rows."""
        return Scaler.fit(self.fenced.after, self.family.means)

    @property
    def scaled(self) -> DataFrame:
        """The cleaned rows with features scaled to [0, 1], used for model training."""
        return self.prepare(self.history)

    @property
    def split(self) -> DataFrame:
        """The scaled rows, each assigned to the 'train' or 'test' split."""
        return with_split(self.scaled, GAME_KEY)

    def prepare(self, df: DataFrame) -> DataFrame:
        """Apply the outlier fence and scaler fitted on `history` to the given feature rows."""
        scaled_exprs = map("{} AS {}".format, self.scaler.scaled(), self.family.scaled)
        return df.filter(self.fenced.admits).selectExpr(
            *GAME_KEY, "game_date", *scaled_exprs, "label"
        )


def fence_trace(data: TrainingData) -> DataFrame:
    """Return one row per outlier fence step with its percentiles, bounds and removed row count."""
    step_rows = [
        (step_number, step.fence.feature, step.rows_in, step.fence.lo, step.fence.hi)
        + (*step.fence.bounds, step.removed)
        for step_number, step in enumerate(data.fenced.steps, 1)
    ]
    schema = (
        "step int, feature string, rows_in bigint, lo double, hi double, "
        "lower_bound double, upper_bound double, removed bigint"
    )
    return create_small_dataframe(
        data.features.sparkSession, step_rows, schema
    ).selectExpr(
        "* EXCEPT (lower_bound, upper_bound, removed)",
        *(
            f"{snap_to_zero(bound)} AS {bound}"
            for bound in ("lower_bound", "upper_bound")
        ),
        "removed",
    )


def count_out_of_range(data: TrainingData) -> DataFrame:
    """Return each feature's training range and the number of holdout rows below and above it."""
    scaler = data.scaler
    range_check_exprs = (
        f"struct('{feature}' AS feature, {double(low)} AS min_value, {double(high)} AS max_value, "
        f"count(*) AS later_rows, count_if({feature} < {double(low)} - {TOLERANCE}) AS below, "
        f"count_if({feature} > {double(high)} + {TOLERANCE}) AS above)"
        for feature, low, high in zip(scaler.features, scaler.lows, scaler.highs)
    )
    return data.later.selectExpr(f"inline({array(range_check_exprs)})").filter(
        "min_value IS NOT NULL"
    )


def summarise_run_size(data: TrainingData) -> DataFrame:
    """Return one row with the row count at each stage, planned split sizes and steps per epoch."""
    pre_cutoff_count = data.fenced.before.histograms[0].total
    test_count_expr = f"ceil({data.size}L * {double(TEST_FRACTION)})"
    return data.features.selectExpr(
        "count(*) AS feature_rows",
        f"{pre_cutoff_count}L AS before_cutoff",
        f"{data.size}L AS fenced_rows",
        f"{data.size}L - {test_count_expr} AS train_rows",
        f"{test_count_expr} AS test_rows",
    ).selectExpr(
        "*",
        f"train_rows DIV {BATCH_SIZE} AS train_steps",
        f"ceil(test_rows / {BATCH_SIZE}) AS validation_steps",
    )


def walk_forward_backtest(features: DataFrame, family: Family) -> DataFrame:
    """Compute each season's MSE for a linear model fitted on all earlier seasons and two baselines.

    The baselines predict the mean training label and the target's rolling mean. A single scan
    summarises every season, and all fits and errors are derived from those summaries.
    """
    season_summaries = summarise_rows(features, family.means, "year(game_date)")
    form_baseline = linear_model(
        [feature == family.target_mean for feature in family.means], 0
    )
    results = []
    for season, test in list(season_summaries.items())[1:]:
        train = RowSummary.merged(
            summary for year, summary in season_summaries.items() if year < season
        )
        if train.rows >= MIN_BACKTEST_ROWS:
            mean_baseline = linear_model([0] * len(family.means), train.mean_label)
            mse_values = map(
                test.mean_squared_error, (train.fit(), mean_baseline, form_baseline)
            )
            results.append((season, train.rows, test.rows, *mse_values))
    schema = (
        "season int, train_rows bigint, test_rows bigint, "
        "model_mse double, mean_mse double, form_mse double"
    )
    return create_small_dataframe(features.sparkSession, results, schema)

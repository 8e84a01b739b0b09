"""Queries that prepare and profile the training data."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gameform.jobs.training import store_scaler
from gameform.operators.fence import find_outliers
from gameform.operators.profile import (
    approximate_percentiles,
    correlations,
    describe_fenced,
)
from gameform.operators.sampling import assign_batches
from gameform.plans.training_data import (
    TrainingData,
    fence_trace,
    count_out_of_range,
    summarise_run_size,
)
from gameform.queries import inputs
from gameform.schema import ATTACK, DEFENCE, GAME_KEY
from gameform.sources.warehouse import Warehouse

# Maximum rank error of an approximate percentile, as a fraction of the row count.
RANK_ERROR = 0.001


def attack_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scaled runs-scored training set: pre-cutoff rows with outliers removed."""
    return inputs.build_training_data(
        inputs.load_history(spark, data_dir), ATTACK
    ).scaled


def defence_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scaled runs-allowed training set: pre-cutoff rows with outliers removed."""
    return inputs.build_training_data(
        inputs.load_history(spark, data_dir), DEFENCE
    ).scaled


def fence_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each column's bounds and removed row count in the sequential outlier filter."""
    return inputs.report_by_family(spark, data_dir, fence_trace)


def fence_bounds_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sequential outlier bounds using approximate percentiles to limit the scan count."""
    return inputs.report_by_family(
        spark, data_dir, lambda data: fence_trace(replace(data, rank_error=RANK_ERROR))
    )


def fence_one_pass(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all outlier values, computing each column's bounds over all training rows."""
    return inputs.report_by_family(
        spark,
        data_dir,
        lambda data: find_outliers(data.history, GAME_KEY, data.family.measures),
    )


def describe_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics of the features and label before and after outlier removal."""
    summary_df = inputs.report_by_family(
        spark, data_dir, lambda data: describe_fenced(data.fenced, "label")
    )
    return summary_df.drop("correlation")


def feature_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the quartiles and 5th/95th percentiles of the features and label by season."""
    probabilities = (0.05, 0.25, 0.5, 0.75, 0.95)
    reports = {
        family: approximate_percentiles(
            features_df.withColumn("season", F.year("game_date")),
            ["season"],
            family.measures,
            probabilities,
            RANK_ERROR,
        )
        for family, features_df in inputs.load_features(spark, data_dir).items()
    }
    return inputs.union_by_family(reports)


def label_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's correlation with the label on the cleaned training rows."""
    return inputs.report_by_family(
        spark,
        data_dir,
        lambda data: correlations(data.cleaned, data.family.measures, "label"),
    )


def scaler_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store each feature's training range and count the post-cutoff values outside it."""
    warehouse = Warehouse.temporary(spark)

    def store_and_check_scaler(data: TrainingData) -> DataFrame:
        store_scaler(warehouse, data)
        return count_out_of_range(data)

    return inputs.report_by_family(spark, data_dir, store_and_check_scaler)


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the training rows to a reproducible random 75/25 train/test split."""
    return inputs.report_by_family(
        spark,
        data_dir,
        lambda data: data.split.select(*GAME_KEY, "game_date", "label", "split"),
    )


def shuffle_batches(
    spark: SparkSession, data_dir: str, epochs: int = 2, shards: int = 8
) -> DataFrame:
    """Assign the attack training rows to batches within each shard, reshuffling every epoch."""
    data = inputs.build_training_data(inputs.load_history(spark, data_dir), ATTACK)
    return assign_batches(data.cleaned, GAME_KEY, epochs, shards)


def dataset_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per stage, steps per epoch and registered model versions for each family."""
    versions_df = inputs.load_registry(spark, data_dir).versions

    def summarise_counts(data: TrainingData) -> DataFrame:
        family_versions_df = versions_df.filter(
            F.col("model_name") == data.family.model_name
        )
        return summarise_run_size(data).withColumn(
            "model_versions", family_versions_df.selectExpr("count(*)").scalar()
        )

    return inputs.report_by_family(spark, data_dir, summarise_counts)

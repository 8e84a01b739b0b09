"""Evaluation metrics for the models and their forecasts."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gameform.functions.numbers import TOLERANCE, array
from gameform.models.registry import Model, Registry
from gameform.models.scoring import prediction, score_by_id
from gameform.operators.frames import aggregate, union_tagged
from gameform.operators.scaling import Scaler
from gameform.plans.training_data import TrainingData
from gameform.schema import GAME_KEY, SIDES

# Predicted margins range from -1 to 1 and are grouped into buckets of width 0.1.
BUCKETS_PER_UNIT = 10


def predict_rows(features: DataFrame, scaler: Scaler, model: Model) -> DataFrame:
    """Score every feature row with one model, returning its label and `prediction`."""
    prediction_col = prediction(
        features.sparkSession, model.network, array(scaler.scaled())
    )
    return features.select(
        *GAME_KEY,
        "game_date",
        F.lit(model.model_id).alias("model_id"),
        "label",
        prediction_col.alias("prediction"),
    )


def evaluate_versions(training_data: TrainingData, registry: Registry) -> DataFrame:
    """Evaluate each usable version of a family's model on the holdout rows (cutoff onward)."""
    spark = training_data.features.sparkSession
    family_filter = f"model_name = '{training_data.family.model_name}'"
    model_ids = [
        row.model_id
        for row in registry.usable().filter(family_filter).select("model_id").collect()
    ]
    holdout_df = training_data.later.selectExpr(
        "label", f"{array(training_data.scaler.scaled())} AS inputs"
    )
    inputs_df = holdout_df.withColumn(
        "model_id", F.explode(F.lit(model_ids).cast("array<string>"))
    )
    scored_df = score_by_id(
        inputs_df, registry.load_in_lots(model_ids), "model_id", "inputs", "prediction"
    )
    metrics_df = aggregate(
        scored_df,
        ["model_id"],
        "count(*) AS n",
        "avg(pow(prediction - label, 2)) AS mse",
        "avg(prediction) AS mean_prediction",
        "avg(label) AS mean_label",
    )
    return (
        registry.versions.filter(F.col("model_id").isin(model_ids))
        .select("model_id", "model_name", "inserted_time")
        .join(
            registry.latest().selectExpr("model_id", "true AS is_latest"),
            "model_id",
            "left",
        )
        .join(metrics_df, "model_id", "left")
        .fillna({"is_latest": False, "n": 0})
    )


def compute_unit_checksums(versions: DataFrame) -> DataFrame:
    """Compute checksums per version, layer and unit to detect changed or reordered weights."""
    id_columns = ("model_id", "model_name", "inserted_time")
    # With the bias as row 0, kernel row i gets the factor i + 1 and the bias drops out of the sum.
    weights_df = (
        versions.selectExpr(*id_columns, "posexplode(layers) AS (layer, stored)")
        .selectExpr(
            *id_columns,
            "layer",
            "array_size(stored.kernel) AS inputs",
            "posexplode(concat(array(stored.bias), coalesce(stored.kernel, array()))) AS (i, row)",
        )
        .selectExpr("*", "posexplode(row) AS (unit, weight)")
    )
    checksums_df = aggregate(
        weights_df,
        ["model_id", "layer", "unit", "model_name", "inserted_time", "inputs"],
        "max(IF(i = 0, double(weight), NULL)) AS bias",
        "sum(IF(i > 0, double(weight), 0D)) AS weight_sum",
        "sum(IF(i > 0, i * double(weight), 0D)) AS position_sum",
        "min(i) = 0 AS has_bias",
    )
    return checksums_df.filter("has_bias").drop("has_bias")


def compute_monthly_accuracy(forecasts: DataFrame) -> DataFrame:
    """Compute monthly pick counts, winner accuracy and the MSE of runs scored and allowed."""

    def mse_expr(predicted: str, actual: str) -> str:
        home_error, away_error = (
            f"pow({side}_{predicted} - {side}_{actual}, 2)" for side in SIDES
        )
        return f"avg({home_error} + {away_error}) / 2"

    is_decided = "winner IS NOT NULL AND real_winner != 0"
    is_correct = f"{is_decided} AND (winner >= 0) = (real_winner > 0)"
    return aggregate(
        forecasts.selectExpr("*", "trunc(slate_date, 'month') AS month"),
        ["month"],
        "count(*) AS games",
        "count_if(winner >= 0) AS home_picks",
        "count_if(winner < 0) AS away_picks",
        "count_if(winner IS NULL) AS no_picks",
        f"count_if({is_decided}) AS decided",
        f"count_if({is_correct}) AS correct",
        f"try_divide(count_if({is_correct}), count_if({is_decided})) AS accuracy",
        f"{mse_expr('pred_score', 'runs')} AS score_mse",
        f"{mse_expr('pred_loss', 'runs_allowed')} AS loss_mse",
    )


def compute_calibration(forecasts_by_method: Mapping[str, DataFrame]) -> DataFrame:
    """Aggregate home team results by method and predicted margin bucket.

    Only games with a margin from every method are included, so the methods are comparable.
    """
    margins_by_method = {
        method: df.selectExpr("game_id", "winner", "double(real_winner) AS real_winner")
        for method, df in forecasts_by_method.items()
    }
    bucket_expr = f"least(floor((winner + {TOLERANCE}) * {BUCKETS_PER_UNIT}), {BUCKETS_PER_UNIT - 1})"
    common_games_df = (
        union_tagged(margins_by_method, "method")
        .selectExpr("*", "count(winner) OVER (PARTITION BY game_id) AS methods")
        .filter(f"methods = {len(forecasts_by_method)}")
        .selectExpr("*", f"int({bucket_expr}) AS bucket")
    )
    return aggregate(
        common_games_df,
        ["method", "bucket"],
        "count(*) AS games",
        "count_if(real_winner > 0) AS home_wins",
        "count_if(real_winner = 0) AS ties",
        "try_divide(count_if(real_winner > 0), count_if(real_winner != 0)) AS home_win_share",
        "avg(winner) AS mean_winner",
        "avg(real_winner) AS mean_real_winner",
    )

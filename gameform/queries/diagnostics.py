"""Diagnostic queries that check the assumptions behind the forecasts."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from gameform.concurrency import together
from gameform.jobs.forecasting import newest_models
from gameform.operators.history import first_loads
from gameform.plans import diagnostics as plans
from gameform.plans import documents
from gameform.plans.slates import picked_forms
from gameform.queries import inputs
from gameform.queries.games import season_pythagorean
from gameform.sources.feeds import BOX_SCORE, FETCHES, Feeds
from gameform.sources.scratch import materialize


def scorer_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each game's latest document with its stored rows, reporting mismatches by stat."""
    feeds = Feeds(spark, data_dir)
    latest_fetches = documents.get_latest_usable_fetches(
        documents.with_stats(feeds.read(FETCHES))
    )
    stored_df = first_loads(feeds.read(BOX_SCORE))
    return plans.summarize_source_mismatches(
        stored_df, documents.team_games(latest_fetches)
    )


def form_window_sweep(
    spark: SparkSession, data_dir: str, spans: tuple[int, ...] = (3, 5, 10, 20)
) -> DataFrame:
    """Measure how well the rolling mean of runs predicts the next game's runs, per window size."""
    return plans.compute_errors_by_span(Feeds(spark, data_dir).read(BOX_SCORE), spans)


def feature_reliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute feature importance for the latest models on the holdout games."""
    models = newest_models(inputs.load_registry(spark, data_dir))
    return inputs.report_by_family(
        spark,
        data_dir,
        lambda data: plans.compute_feature_importance(data, models[data.family]),
    )


def forecast_scaling_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the picks that differ between per-slate and training-set scaling, by slate size."""
    (features, scalers), games = together(
        spark,
        lambda: inputs.build_features_and_scalers(spark, data_dir),
        lambda: materialize(inputs.matchups_in(spark, data_dir), "matchups"),
    )
    get_forms = partial(picked_forms, features=features)
    slate_scaled_df, training_scaled_df = together(
        spark,
        lambda: inputs.build_forecast_table(spark, data_dir, get_forms, games=games),
        lambda: inputs.build_forecast_table(
            spark, data_dir, get_forms, scalers=scalers, games=games
        ),
    )
    return plans.compute_scaling_gap(slate_scaled_df, training_scaled_df)


def pythagorean_exponent_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a Pythagorean exponent to each season's records and compare it with the standard one."""
    return plans.fit_pythagorean_exponents(season_pythagorean(spark, data_dir))

"""Shared helpers that build query inputs from a directory of feeds."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from gameform.concurrency import map_concurrently, together
from gameform.functions.dates import ALL_DATES, DateRange
from gameform.jobs.features import build_features
from gameform.jobs.forecasting import Forms, forecast_games
from gameform.models.registry import Registry
from gameform.operators.frames import union_tagged
from gameform.operators.history import History
from gameform.operators.scaling import Scaler
from gameform.plans.features import (
    Features,
    feature_rows,
    select_game_forms,
    with_forms,
)
from gameform.plans.schedule import matchups
from gameform.plans.training_data import TrainingData
from gameform.schema import FAMILIES, Family
from gameform.sources.feeds import BOX_SCORE, FETCHES, SCHEDULE, Feeds
from gameform.sources.scratch import materialize
from gameform.sources.warehouse import Warehouse


def load_history(spark: SparkSession, data_dir: str) -> History:
    """Load the game history from the box-score table."""
    return History.of_loads(Feeds(spark, data_dir).read(BOX_SCORE))


def load_features(spark: SparkSession, data_dir: str) -> Features:
    """Return both feature tables as lazy DataFrames, for queries that read each only once."""
    history = load_history(spark, data_dir)
    return {family: feature_rows(history, family) for family in FAMILIES}


def forms_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute both families' form for every game in a single pass over the box-score table."""
    return select_game_forms(with_forms(load_history(spark, data_dir)))


def matchups_in(
    spark: SparkSession, data_dir: str, dates: DateRange = ALL_DATES
) -> DataFrame:
    """Return the completed regular-season games in a date range, with their teams."""
    feeds = Feeds(spark, data_dir)
    return matchups(feeds.read(SCHEDULE), feeds.read(FETCHES), dates)


def load_registry(spark: SparkSession, data_dir: str) -> Registry:
    """Load the model registry from the feeds."""
    return Registry.of_feeds(Feeds(spark, data_dir))


def build_training_data(history: History, family: Family) -> TrainingData:
    """Build a family's training data, materializing the features to avoid recomputation."""
    return TrainingData(materialize(feature_rows(history, family), "features"), family)


def map_training_data[Result](
    spark: SparkSession, data_dir: str, fn: Callable[[TrainingData], Result]
) -> dict[Family, Result]:
    """Apply `fn` to each family's training data concurrently and return the results by family."""
    history = load_history(spark, data_dir)
    return map_concurrently(
        spark, lambda family: fn(build_training_data(history, family)), FAMILIES
    )


def build_features_and_scalers(
    spark: SparkSession, data_dir: str
) -> tuple[Features, dict[Family, Scaler]]:
    """Return both materialized feature tables and the scalers fitted on their training rows."""
    results = map_training_data(
        spark, data_dir, lambda data: (data.features, data.scaler)
    )
    features, scalers = zip(*results.values())
    return dict(zip(results, features)), dict(zip(results, scalers))


def create_seeded_warehouse(
    spark: SparkSession, data_dir: str, *families: Family
) -> Warehouse:
    """Create a temporary warehouse with features for `families` and a copy of the registry."""
    warehouse = Warehouse.temporary(spark)
    together(
        spark,
        lambda: build_features(warehouse, load_history(spark, data_dir), families),
        lambda: warehouse.models.adopt(load_registry(spark, data_dir)),
    )
    return warehouse


def build_forecast_table(
    spark: SparkSession,
    data_dir: str,
    forms: Forms,
    dates: DateRange = ALL_DATES,
    scalers: dict[Family, Scaler] | None = None,
    games: DataFrame | None = None,
) -> DataFrame:
    """Run the forecast job over a date range and return the new forecast table.

    Pass `games` to reuse precomputed matchups for those dates.
    """
    forecasts = Warehouse.temporary(spark).forecasts
    games = matchups_in(spark, data_dir, dates) if games is None else games
    forecast_games(
        forecasts, games, forms, load_registry(spark, data_dir), scalers and scalers.get
    )
    return forecasts.read()


def union_by_family(dfs: dict[Family, DataFrame]) -> DataFrame:
    """Union the DataFrames, adding a leading `family` column."""
    return union_tagged({family.name: df for family, df in dfs.items()}, "family")


def report_by_family(
    spark: SparkSession, data_dir: str, report_fn: Callable[[TrainingData], DataFrame]
) -> DataFrame:
    """Run `report_fn` on each family's training data and union the results."""
    return union_by_family(map_training_data(spark, data_dir, report_fn))

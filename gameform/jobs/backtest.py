"""Walk-forward backtest on historical games, with weekly retraining and daily forecasts."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame

from gameform.concurrency import map_concurrently
from gameform.functions.dates import date_literal, utc_date
from gameform.jobs.training import DEFAULT_SETTINGS, train_model
from gameform.models.scoring import score_by_id
from gameform.models.trainer import TrainingSettings
from gameform.operators.frames import create_small_dataframe
from gameform.operators.joins import broadcast_if_small
from gameform.plans import forecasts, slates
from gameform.plans.features import select_feature_table_forms
from gameform.schema import FAMILIES, Family
from gameform.sources.scratch import materialize
from gameform.sources.warehouse import Warehouse

WEEK_START = "trunc(slate_date, 'week')"


def rolling_backtest(
    warehouse: Warehouse,
    matchups: DataFrame,
    settings: TrainingSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Forecast historical matchups, retraining the models before each week.

    Each forecast includes its `cutoff`, the Monday of its week. The full production training job
    runs for both networks every week, so a backtest costs one weekly run per week covered. Weeks
    with no earlier games to train on get no forecasts. The warehouse is left unchanged.
    """
    spark = warehouse.spark
    forms = select_feature_table_forms(warehouse.read_features())
    matchups = materialize(matchups, "matchups")
    sides = slates.scaled_within_slates(slates.slate_sides(matchups, forms))
    sides = sides.filter("defence IS NOT NULL").selectExpr(
        "*", f"{WEEK_START} AS cutoff"
    )
    cutoffs = sorted(
        cutoff for (cutoff,) in sides.select("cutoff").distinct().collect()
    )

    backtest_warehouse = _create_backtest_warehouse(
        warehouse, min(cutoffs, default=date.min)
    )
    versions_by_family = map_concurrently(
        spark,
        lambda family: train_weekly_versions(
            backtest_warehouse, family, cutoffs, settings
        ),
        FAMILIES,
    )
    for family, versions in versions_by_family.items():
        model_lookup = create_small_dataframe(
            spark, versions.items(), "cutoff date, model_id string"
        )
        model_batches = backtest_warehouse.models.registry().load_in_lots(
            versions.values()
        )
        sides = sides.join(broadcast_if_small(model_lookup), "cutoff")
        sides = score_by_id(
            sides, model_batches, "model_id", family.name, family.prediction
        )
        sides = sides.drop("model_id")
    return forecasts.results(sides, ("cutoff",))


def train_weekly_versions(
    warehouse: Warehouse,
    family: Family,
    cutoffs: Sequence[date],
    settings: TrainingSettings,
) -> dict[date, str]:
    """Run the training job once per cutoff and return the registered model ids by cutoff."""
    runs = (
        (cutoff, train_model(warehouse, family, cutoff, settings)) for cutoff in cutoffs
    )
    return {cutoff: run.model_id for cutoff, run in runs if run}


def _create_backtest_warehouse(warehouse: Warehouse, start_date: date) -> Warehouse:
    """Create a temporary warehouse with the same features and the models predating `start_date`."""
    backtest_warehouse = Warehouse.temporary(warehouse.spark)
    backtest_warehouse.features = warehouse.features
    registry = warehouse.models.registry()
    prior_versions = registry.versions.filter(
        f"{utc_date('inserted_time')} < {date_literal(start_date)}"
    )
    backtest_warehouse.models.adopt(replace(registry, versions=prior_versions))
    return backtest_warehouse

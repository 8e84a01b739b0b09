"""Point lookups of team-game features, at a cost independent of history size.

The feature tables are partitioned by month, which suits date-based jobs. Lookup requests have no
date, so they are served from copies that are bucketed by key and synced incrementally.
"""

import logging
from collections.abc import Iterable

from pyspark.sql import DataFrame

from gameform.concurrency import map_concurrently
from gameform.operators.dedup import first_per_key
from gameform.operators.frames import create_small_dataframe
from gameform.plans.features import answers
from gameform.schema import FAMILIES, GAME_KEY, Family
from gameform.sources.scratch import materialize, scratch_scope
from gameform.sources.table import CHANGE_COLUMN
from gameform.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def look_up_games(
    warehouse: Warehouse, keys: DataFrame | Iterable[tuple[str, int]]
) -> DataFrame:
    """Return one row per distinct `team` and `game_id`, with values from both feature tables.

    Unknown keys do not raise an error: `has_attack` and `has_defence` indicate what was found.
    Pending changes are published first, then only the buckets for the requested keys are read.
    """
    if isinstance(keys, DataFrame):
        requests = materialize(keys.select(*GAME_KEY).distinct(), "requests")
    else:
        requests = create_small_dataframe(
            warehouse.spark, set(keys), "team string, game_id bigint"
        )
    publish_features(warehouse)
    lookup_tables = warehouse.features_by_key
    matches = map_concurrently(
        warehouse.spark,
        lambda family: lookup_tables[family].matching(requests),
        lookup_tables,
    )
    return answers(requests, matches)


@scratch_scope()
def publish_features(warehouse: Warehouse) -> None:
    """Apply pending changes from the feature tables to the lookup tables."""

    def publish(family: Family) -> None:
        backlog = warehouse.backlog("lookups", warehouse.features[family])
        if backlog:
            latest_changes = backlog.rows()
            # Duplicate keys can only occur if the backlog contains a revision.
            if backlog.revises():
                latest_changes = first_per_key(
                    latest_changes, GAME_KEY, "commit_no DESC"
                )
            num_changed = warehouse.features_by_key[family].revise(
                latest_changes, _build_changeset
            )
            log.info("%s features: %d rows published", family.name, num_changed)
            backlog.finish()

    map_concurrently(warehouse.spark, publish, FAMILIES)


def _build_changeset(new: DataFrame, old: DataFrame) -> DataFrame:
    """Classify each `new` row as an insert, update or delete against `old`. Safe to replay."""
    change_type = f"""CASE WHEN {CHANGE_COLUMN} = 'delete' THEN 'delete'
                      WHEN is_held THEN 'update' ELSE 'insert' END"""
    joined = new.join(
        old.selectExpr(*GAME_KEY, "true AS is_held"), list(GAME_KEY), "left"
    )
    return joined.selectExpr(
        f"* EXCEPT ({CHANGE_COLUMN})", f"{change_type} AS {CHANGE_COLUMN}"
    )

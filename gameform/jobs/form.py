"""Incremental job that keeps each team's current form in sync with the games table."""

from pyspark.sql import DataFrame

from gameform.operators.form import packed
from gameform.operators.frames import aggregate, union_all
from gameform.operators.joins import games_of
from gameform.plans.games import current_form
from gameform.schema import GAME_KEY, STATS
from gameform.sources.scratch import materialized
from gameform.sources.warehouse import Warehouse


def update_current_form(warehouse: Warehouse) -> None:
    """Merge games written since the last run into each team's game count and last five games.

    A team's history is reread only if one of those games has been replaced, possibly by a load with
    an older date. The state records the last processed commit, so reruns are idempotent.
    """
    state = warehouse.form_state.read()
    latest_commit = warehouse.games.last_commit()
    (processed_commit,) = state.selectExpr("coalesce(max(games_commit), 0)").first()
    if processed_commit == latest_commit:
        return
    changes = warehouse.games.changes_between(processed_commit, latest_commit)
    count_deltas = changes.selectExpr("team", "bigint(change = 'insert') AS games")
    counts = aggregate(
        state.select("team", "games").union(count_deltas),
        ["team"],
        "sum(games) AS games",
    )

    games = union_all(
        [state.selectExpr("team", "inline(recent)"), _select_packed_stats(changes)]
    )
    replaced_games = aggregate(games, GAME_KEY, "count(*) AS versions").filter(
        "versions > 1"
    )
    with materialized(
        replaced_games.select("team").distinct(), "teams"
    ) as teams_to_recompute:
        if not teams_to_recompute.isEmpty():
            history = games_of(
                _select_packed_stats(warehouse.games.read()), teams_to_recompute
            )
            games = union_all(
                [games.join(teams_to_recompute, "team", "left_anti"), history]
            )
        forms = current_form(games).join(counts, "team")
        warehouse.form_state.overwrite(
            forms.selectExpr("*", f"{latest_commit} AS games_commit")
        )


def _select_packed_stats(games: DataFrame) -> DataFrame:
    return games.selectExpr(*GAME_KEY, "game_date", f"{packed(STATS)} AS stats")

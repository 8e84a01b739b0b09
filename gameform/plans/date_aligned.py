"""Feature tables that match form to games by date only, for comparison with legacy tables.

The form after each game is assigned the date of the next game, and every game on that date uses the
earliest such form. This differs from `plans.features` only on doubleheaders, where the form can
include a game from the same day or belong to the other game's starter.
"""

from pyspark.sql import DataFrame

from gameform.operators.form import with_preceding_form
from gameform.operators.history import History, TeamSubset
from gameform.plans.features import select_labelled_rows
from gameform.schema import ATTACK, DEFENCE, GAME_KEY

ID_COLUMNS = (*GAME_KEY, "game_date", "sp_id")


def build_attack_rows_by_date(history: History) -> DataFrame:
    """Build attack rows with each form's last source game and a same-day leakage flag, `leaks`."""

    def add_source(subset: TeamSubset) -> DataFrame:
        df = with_preceding_form(subset.games, subset.teams, ATTACK.block, "stamped")
        return subset.with_least(df, "game_date", "stamped", "source")

    forms_df = history.apply(add_source).selectExpr(
        "*",
        "source.form",
        "source.game_id AS source_game_id",
        "source.game_date = game_date AS leaks",
    )
    return select_labelled_rows(
        forms_df, ATTACK, *ID_COLUMNS, "source_game_id", "leaks"
    )


def build_defence_rows_by_date(history: History) -> DataFrame:
    """Build defence rows where a date's games share the form of the starter who debuted first."""

    def add_source(subset: TeamSubset) -> DataFrame:
        df = with_preceding_form(subset.games, subset.teams, DEFENCE.block, "of_team")
        df = with_preceding_form(df, subset.starters, DEFENCE.block, "of_starter")
        df = subset.with_least(df, "sp_id", "struct(game_date, game_id)", "debut")
        # Candidates sort field by field: 'starter' before 'team', then by debut, then by source.
        candidate_expr = """CASE
            WHEN sp_id IS NOT NULL AND of_starter IS NOT NULL
                THEN struct('starter' AS form_source, debut, of_starter AS source, sp_id)
            WHEN of_team IS NOT NULL
                THEN struct('team' AS form_source, NULL AS debut, of_team AS source, NULL AS sp_id)
            END"""
        return subset.with_least(df, "game_date", candidate_expr, "best")

    forms_df = history.apply(add_source).selectExpr(
        *GAME_KEY,
        "game_date",
        DEFENCE.target,
        "coalesce(best.sp_id, sp_id) AS sp_id",
        "best.form_source",
        "best.source.game_id AS source_game_id",
        "best.source.form",
    )
    return select_labelled_rows(
        forms_df, DEFENCE, *ID_COLUMNS, "form_source", "source_game_id"
    )

"""Views of the game history: game order, starters, rolling form, opponents and season records."""

from pyspark.sql import DataFrame

from gameform.functions.win_rate import win_rate
from gameform.operators.form import (
    get_latest_form,
    expand_form_columns,
    with_trailing_form,
)
from gameform.operators.frames import aggregate
from gameform.operators.history import History, TeamSubset
from gameform.plans.schedule import get_eligible_listings, filter_to_listed_games
from gameform.schema import PITCHING, SIDES, STATS

GAME_IDS = ("team", "game_id", "game_date")


def sequence_games(history: History) -> DataFrame:
    """Return each game's sequence number and the next game's date, per team and per starter."""

    def add_sequence_numbers(subset: TeamSubset) -> DataFrame:
        games = subset.games.select(*GAME_IDS, "sp_id")
        team_sequence_df = subset.teams.sequence(games, "game_no", "next_game_date")
        return subset.starters.sequence(team_sequence_df, "start_no", "next_start_date")

    return history.apply(add_sequence_numbers).selectExpr(
        *GAME_IDS,
        "sp_id",
        "game_no",
        "next_game_date",
        "nvl2(sp_id, start_no, NULL) AS start_no",
        "nvl2(sp_id, next_start_date, NULL) AS next_start_date",
    )


def rank_starters_by_debut(history: History) -> DataFrame:
    """Rank each team's starters by their first start for that team."""

    def rank_starters(subset: TeamSubset) -> DataFrame:
        starters = aggregate(
            subset.games.filter("sp_id IS NOT NULL"),
            ["team", "sp_id"],
            "min(struct(game_date, game_id)) AS debut",
            "max(game_date) AS last_date",
            "count(*) AS starts",
        )
        return subset.teams.sequence(
            starters.select("*", "debut.*"), "debut_no", "next_debut"
        )

    return history.apply(rank_starters).selectExpr(
        "team",
        "sp_id",
        "debut_no",
        "game_id AS first_game_id",
        "game_date AS first_date",
        "last_date",
        "starts",
    )


def compute_team_form(history: History) -> DataFrame:
    """Compute each team's rolling mean of every statistic as of the end of each game."""

    def add_form(subset: TeamSubset) -> DataFrame:
        games = subset.games.selectExpr("*", "concat(batting, pitching) AS stats")
        return with_trailing_form(games, subset.teams, "stats")

    return expand_form_columns(history.apply(add_form), GAME_IDS, STATS)


def compute_starter_form(history: History) -> DataFrame:
    """Compute rolling pitching means per team and starter as of the end of each start."""

    def add_form(subset: TeamSubset) -> DataFrame:
        return with_trailing_form(
            subset.games.filter("sp_id IS NOT NULL"), subset.starters, "pitching"
        )

    return expand_form_columns(history.apply(add_form), (*GAME_IDS, "sp_id"), PITCHING)


def current_form(games: DataFrame) -> DataFrame:
    """Return one row per team with its latest game, its `recent` games and their mean `stats`."""
    last_game_exprs = (
        f"element_at(recent, -1).{column} AS last_{column}"
        for column in ("game_id", "game_date")
    )
    return expand_form_columns(
        get_latest_form(games, "stats"), ("team", "recent", *last_game_exprs), STATS
    )


def pair_opponents(games: DataFrame, *fields: str) -> DataFrame:
    """Pivot `fields` into `home` and `away` structs for games with exactly one row per side."""
    row_struct = f"struct({', '.join(fields)})"
    pivoted_df = aggregate(
        games,
        ["game_id"],
        *(f"count_if(side = '{side}') AS {side}_rows" for side in SIDES),
        *(
            f"any_value(IF(side = '{side}', {row_struct}, NULL), true) AS {side}"
            for side in SIDES
        ),
    )
    return pivoted_df.filter("home_rows = 1 AND away_rows = 1").select(
        "game_id", *SIDES
    )


def compare_game_sides(games: DataFrame) -> DataFrame:
    """Combine both sides of each game in one row, with the actual margin and a consistency flag."""
    column_aliases = {"sp_id": "sp_id", "runs": "runs", "runs_p": "runs_allowed"}
    scores_match = "home.runs = away.runs_p AND away.runs = home.runs_p"
    return pair_opponents(games, "team", "game_date", *column_aliases).selectExpr(
        "game_id",
        "home.game_date",
        *(f"{side}.team AS {side}" for side in SIDES),
        *(
            f"{side}.{column} AS {side}_{alias}"
            for side in SIDES
            for column, alias in column_aliases.items()
        ),
        "home.runs - away.runs AS real_winner",
        f"coalesce(home.game_date = away.game_date AND {scores_match}, false) AS consistent",
    )


def compute_season_records(games: DataFrame, schedule: DataFrame) -> DataFrame:
    """Compute the regular-season record and Pythagorean win rate per team and season."""
    games_with_scores = games.filter("runs IS NOT NULL AND runs_p IS NOT NULL")
    eligible_games = filter_to_listed_games(
        games_with_scores, get_eligible_listings(schedule)
    )
    return aggregate(
        eligible_games.selectExpr("*", "year(game_date) AS season"),
        ["team", "season"],
        "count_if(runs > runs_p) AS wins",
        "count_if(runs < runs_p) AS losses",
        "count_if(runs = runs_p) AS ties",
        "sum(runs) AS scored",
        "sum(runs_p) AS allowed",
    ).selectExpr(
        "*",
        f"{win_rate('scored', 'allowed')} AS win_rate",
        "try_divide(wins, wins + losses) AS real_win_rate",
    )

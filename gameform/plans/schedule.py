"""Filter schedule listings and join them to fetched documents and stored games."""

from pyspark.sql import DataFrame

from gameform.functions.dates import ALL_DATES, DateRange
from gameform.operators.frames import aggregate, union_all
from gameform.operators.joins import Lookup
from gameform.plans.documents import (
    get_latest_usable_fetches,
    prevent_broadcast,
    with_teams,
)

# Types and statuses are matched exactly: 'final', 'Final ' and 'Final: Tied' do not match 'Final'.
IS_FINAL = "status <=> 'Final'"
IS_ELIGIBLE = f"game_type <=> 'R' AND {IS_FINAL}"
IS_UPCOMING = "game_type <=> 'R' AND status <=> 'Scheduled'"


def with_eligibility(schedule: DataFrame) -> DataFrame:
    """Add `eligible`, which is true for finished regular-season games and never null."""
    return schedule.selectExpr("*", f"{IS_ELIGIBLE} AS eligible")


def get_eligible_listings(
    schedule: DataFrame, date_range: DateRange = ALL_DATES
) -> DataFrame:
    """Return the `game_id` and `slate_date` of every listing of a finished regular-season game."""
    eligible_listings = schedule.filter(
        f"{IS_ELIGIBLE} AND {date_range.holds('game_date')}"
    )
    return eligible_listings.selectExpr("game_id", "game_date AS slate_date")


def filter_to_listed_games(
    df: DataFrame, listings: DataFrame, num_partitions: int | None = None
) -> DataFrame:
    """Semi-join `df` to the listings on `game_id`, so duplicate listings do not duplicate rows.

    If `df` is already partitioned by game into `num_partitions`, the IDs are repartitioned to match
    and `df` is not shuffled again.
    """
    game_ids = listings.select("game_id").distinct()
    return df.join(
        game_ids.repartition(num_partitions, "game_id") if num_partitions else game_ids,
        "game_id",
        "left_semi",
    )


def prefilter_fetches(fetches: DataFrame, listings: DataFrame) -> DataFrame:
    """Prefilter fetches to the listed games. The result may include false positives.

    For a small set of games, fetches are repartitioned to balance parsing even if one game is a hot
    key. For a large set, they are parsed in their existing partitions.
    """
    game_lookup = Lookup.of(listings, ["game_id"])
    candidates_df = game_lookup.likely(fetches)
    return candidates_df.repartition("fetch_id") if game_lookup.fits else candidates_df


def prefilter_fetches_for_dates(
    fetches: DataFrame, listings: DataFrame, date_range: DateRange
) -> DataFrame:
    """Prefilter fetches to the listings for `date_range`. The result may include false positives.

    Filtering is skipped for `ALL_DATES`: nearly every game is listed, so it would only add a
    shuffle of the documents.
    """
    return fetches if date_range == ALL_DATES else prefilter_fetches(fetches, listings)


def join_fetches_to_listings(listings: DataFrame, fetches: DataFrame) -> DataFrame:
    """Join each fetch to every listing of its game, using the listing's home team name and date."""
    listing_details = listings.selectExpr(
        "game_id", "nullif(home_name, '') AS home_name", "game_date"
    )
    return fetches.drop("game_date").join(listing_details, "game_id")


def matchups(
    schedule: DataFrame, fetches: DataFrame, date_range: DateRange = ALL_DATES
) -> DataFrame:
    """Return each day's finished regular-season games with teams from their latest usable fetch."""
    listings = get_eligible_listings(schedule, date_range)
    games = _with_latest_teams(
        listings.distinct(), prefilter_fetches_for_dates(fetches, listings, date_range)
    )
    return games.select("game_id", "slate_date", "fetch_id", "home", "away")


def get_upcoming_matchups(schedule: DataFrame, fetches: DataFrame) -> DataFrame:
    """Return scheduled regular-season games that are not final, with their teams and starters."""
    upcoming_games = aggregate(
        schedule.filter(f"({IS_UPCOMING}) OR {IS_FINAL}"),
        ["game_id"],
        "max(game_date) AS slate_date",
        f"bool_or({IS_FINAL}) AS played",
    ).filter("NOT played")
    return _with_latest_teams(
        upcoming_games, prefilter_fetches(fetches, upcoming_games)
    ).select("game_id", "slate_date", "home", "away", "home_sp_id", "away_sp_id")


def compute_coverage(
    schedule: DataFrame, fetches: DataFrame, loads: DataFrame
) -> DataFrame:
    """Report the ingestion state of every game that appears in any of the three inputs."""
    stored_df = loads.filter("game_id IS NOT NULL").select("game_id", "team").distinct()
    combined_df = union_all(
        [
            schedule.selectExpr("game_id", f"{IS_FINAL} AS is_final"),
            with_teams(fetches).selectExpr("game_id", "defect IS NULL AS is_usable"),
            stored_df,
        ]
    )
    counts_df = aggregate(
        combined_df,
        ["game_id"],
        "count(is_final) AS listings",
        "count(is_usable) AS fetches",
        "count_if(is_usable) AS usable_fetches",
        "count(team) AS stored_teams",
        "count_if(is_final) AS finals",
    )
    state_expr = """CASE WHEN listings = 0 THEN 'unlisted'
                    WHEN finals = 0 THEN 'not_final'
                    WHEN fetches = 0 THEN 'not_fetched'
                    WHEN usable_fetches = 0 THEN 'unusable'
                    WHEN stored_teams < 2 THEN 'not_loaded'
                    ELSE 'complete' END"""
    return counts_df.selectExpr("*", f"{state_expr} AS state").drop("finals")


def _with_latest_teams(games: DataFrame, fetches: DataFrame) -> DataFrame:
    return games.join(
        prevent_broadcast(get_latest_usable_fetches(with_teams(fetches))), "game_id"
    )

"""Features built from statistics discovered in the data instead of the declared lists.

A statistic enters a team's form on the date of the first game whose document contains it. From then
on, a form requires it in all five games. Rows for earlier dates or other teams are unaffected.
"""

from dataclasses import replace

from pyspark.sql import DataFrame

from gameform.functions.numbers import array
from gameform.operators.form import is_complete, with_prior_forms
from gameform.operators.frames import aggregate
from gameform.operators.history import HAS_REQUIRED_KEYS, History, TeamSubset
from gameform.plans import documents
from gameform.plans.exports import get_stat_columns, classify_stat
from gameform.plans.schedule import IS_FINAL, filter_to_listed_games
from gameform.schema import FAMILIES, GAME_KEY, PITCHING_SUFFIX, Family

GAME_ID_COLUMNS = (*GAME_KEY, "game_date", "sp_id")


def infer_families(loads_df: DataFrame) -> tuple[Family, ...]:
    """Return both families with their statistics inferred from `loads_df`, in column order."""
    stats = get_stat_columns(loads_df)
    return tuple(
        replace(
            family,
            stats=tuple(stat for stat in stats if classify_stat(stat) == family.block),
        )
        for family in FAMILIES
    )


def get_finished_games(schedule_df: DataFrame, fetches_df: DataFrame) -> DataFrame:
    """Return both sides of each dated, finished game with all stats from its latest usable fetch."""
    latest_df = documents.get_latest_usable_fetches(
        documents.with_discovered_stats(fetches_df)
    )
    finished_df = filter_to_listed_games(latest_df, schedule_df.filter(IS_FINAL))
    return documents.flatten_discovered_stats(finished_df).filter(HAS_REQUIRED_KEYS)


def get_stat_start_dates(games_df: DataFrame) -> DataFrame:
    """Return the first-seen date, `since`, for each team, `family` and `stat`."""
    blocks = (
        f"struct('{family.name}' AS family, {family.block}.stat AS stats)"
        for family in FAMILIES
    )
    families_df = games_df.selectExpr("team", "game_date", f"inline({array(blocks)})")
    stats_df = families_df.selectExpr("*", "explode(stats) AS stat")
    return aggregate(stats_df, ["team", "family", "stat"], "min(game_date) AS since")


def build_discovered_features(games_df: DataFrame) -> DataFrame:
    """Build one feature row per family, game and statistic from stored `get_finished_games` output.

    Each game's values pass through the windows as one array, sorted by statistic name. A later
    game's expected count includes every statistic seen earlier, so five arrays of that length hold
    the same names at the same positions. Statistic names are never collected to the driver.
    """
    new_stats_df = aggregate(
        get_stat_start_dates(games_df), ["team", "family", "since"], "count(*) AS stats"
    )
    timelines_df = aggregate(
        new_stats_df, ["team"], "collect_list(struct(family, since, stats)) AS gains"
    )

    def add_forms(subset: TeamSubset) -> DataFrame:
        df = subset.attach(subset.games, timelines_df, ["team"])
        for source, series in (("team", subset.teams), ("starter", subset.starters)):
            families = [
                family for family in FAMILIES if source == "team" or family.by_starter
            ]
            means = {f"{source}_{family.name}": family.block for family in families}
            names = {
                f"{source}_{family.name}_stats": f"{family.block}_stats"
                for family in families
            }
            df = with_prior_forms(df, series, means, last_values=names)
        return df.selectExpr(
            *GAME_ID_COLUMNS, f"inline({array(map(_family_form_expr, FAMILIES))})"
        )

    stat_exprs = (expr for family in FAMILIES for expr in _numbers(family))
    forms_df = History.of_games(
        games_df.selectExpr(*GAME_ID_COLUMNS, *stat_exprs)
    ).apply(add_forms)
    return (
        forms_df.filter("sp_id IS NOT NULL AND label IS NOT NULL")
        .selectExpr(
            "*", "form.source AS form_source", "inline(form.means) AS (stat, mean)"
        )
        .select(
            "family",
            *GAME_KEY,
            "stat",
            "game_date",
            "sp_id",
            "form_source",
            "mean",
            "label",
        )
    )


def _numbers(family: Family) -> list[str]:
    """Build SQL for a game's label and the names and values of its numeric statistics."""
    non_null_entries = f"filter({family.block}, entry -> entry.value IS NOT NULL)"
    target = family.target.removesuffix(PITCHING_SUFFIX)
    label = f"get(filter({family.block}, entry -> entry.stat = '{target}'), 0).value"
    return [
        f"{non_null_entries}.stat AS {family.block}_stats",
        f"{label} AS {family.name}_label",
        f"{non_null_entries}.value AS {family.block}",
    ]


def _family_form_expr(family: Family) -> str:
    """Build a SQL struct of a game's `family`, `label` and first complete `form` (null if none)."""
    is_active = f"gain.family = '{family.name}' AND gain.since <= game_date"
    stat_count = (
        f"aggregate(gains, 0L, (total, gain) -> total + IF({is_active}, gain.stats, 0))"
    )

    def when_clause(source: str) -> str:
        means_col = f"{source}_{family.name}"
        entries = f"zip_with({means_col}_stats, {means_col}, (stat, mean) -> struct(stat, mean))"
        condition = f"size(array_compact({means_col})) = {stat_count} AND {is_complete(means_col)}"
        return f"WHEN {condition} THEN struct('{source}' AS source, {entries} AS means)"

    when_clauses = map(
        when_clause, ("starter", "team") if family.by_starter else ("team",)
    )
    form_expr = f"CASE {' '.join(when_clauses)} END"
    return f"struct('{family.name}' AS family, {family.name}_label AS label, {form_expr} AS form)"

"""Build the two feature tables: pre-game form (rolling means) labelled with the game's outcome.

A forms DataFrame holds the same data in a layout suited to game lookups. Its columns are `team`,
`game_id`, `sp_id`, the labels `runs` and `runs_allowed`, and two arrays of means, `attack` and
`defence`. A family's label and array are null if the game has no feature row for that family.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from gameform.functions.dates import utc_date
from gameform.functions.numbers import (
    TOLERANCE,
    array,
    finite_or_null,
    is_finite,
    unpack,
)
from gameform.operators.form import (
    complete_or_null,
    is_complete,
    packed,
    with_prior_forms,
)
from gameform.operators.frames import aggregate, union_all
from gameform.operators.history import (
    HAS_REQUIRED_KEYS,
    History,
    SkewedTeams,
    TeamSubset,
)
from gameform.operators.known_form import SNAPSHOT_KEY, compute_point_in_time_form
from gameform.schema import ATTACK, DEFENCE, FAMILIES, GAME_KEY, Family

# Both feature tables, stored or computed, keyed by family.
Features = Mapping[Family, DataFrame]

# Columns to select after joining the tables aliased `attack` and `defence` on the game key.
_COALESCED_COLUMNS = (
    "coalesce(attack.game_date, defence.game_date) AS game_date",
    "coalesce(attack.sp_id, defence.sp_id) AS sp_id",
    *ATTACK.means,
    "attack.label AS attack_label",
    "form_source",
    *DEFENCE.means,
    "defence.label AS defence_label",
)


def with_forms(history: History, families: Sequence[Family] = FAMILIES) -> DataFrame:
    """Add each family's form, computed from earlier dates, as a column named after the family.

    Incomplete forms are null, and `warming_up` is true while the team has too few games for any
    form. A `by_starter` family uses the starter's form if it is complete and otherwise falls back
    to the team's. The two are never mixed, and `form_source` records which was used.
    """

    def add_forms(subset: TeamSubset) -> DataFrame:
        team_blocks = {f"_team_{family.name}": family.block for family in families}
        df = with_prior_forms(subset.games, subset.teams, team_blocks)
        columns = [f"_team_{families[0].name} IS NULL AS warming_up"]
        for family in families:
            form_expr = complete_or_null(f"_team_{family.name}")
            if family.by_starter:
                df = with_prior_forms(df, subset.starters, {"_starter": family.block})
                has_starter_form = f"sp_id IS NOT NULL AND {is_complete('_starter')}"
                form_expr = f"IF({has_starter_form}, _starter, {form_expr})"
                columns.append(
                    f"IF({has_starter_form}, 'starter', 'team') AS form_source"
                )
            columns.append(f"{form_expr} AS {family.name}")
        return df.selectExpr("*", *columns).drop("_starter", *team_blocks)

    return history.apply(add_forms)


def with_run_forms(loads: DataFrame) -> DataFrame:
    """Apply `with_forms` to a table of loads, computing only the rolling mean of runs.

    A game's runs are treated as missing if any statistic in their family is missing. The same forms
    are therefore complete, but only 2 values instead of 32 go through the shuffle and the windows.
    """
    return with_forms(
        History.of_loads(loads.selectExpr("*", *map(_runs_block_expr, FAMILIES)))
    )


def feature_rows(history: History, family: Family) -> DataFrame:
    """Build the feature table for one family."""
    games_with_form = with_forms(history, [family]).withColumnRenamed(
        family.name, "form"
    )
    source_columns = ["form_source"] if family.by_starter else []
    return select_labelled_rows(
        games_with_form, family, *GAME_KEY, "game_date", "sp_id", *source_columns
    )


def select_game_forms(games_with_form: DataFrame, *extra_columns: str) -> DataFrame:
    """Convert the output of `with_forms` to a forms DataFrame, retaining `extra_columns`."""
    columns = []
    for family, label_column in zip(FAMILIES, ("runs", "runs_allowed")):
        has_feature_row = _has_feature_row_expr(family.name, label_expr(family))
        columns.append(
            f"IF({has_feature_row}, {label_expr(family)}, NULL) AS {label_column}"
        )
        columns.append(f"IF({has_feature_row}, {family.name}, NULL) AS {family.name}")
    return games_with_form.selectExpr(*GAME_KEY, "sp_id", *columns, *extra_columns)


def select_feature_table_forms(features: Features) -> DataFrame:
    """Union both feature tables into a forms DataFrame, one row per team-game and source table."""
    attack_df = features[ATTACK].selectExpr(
        *GAME_KEY, "label AS runs", f"{array(ATTACK.means)} AS attack"
    )
    defence_df = features[DEFENCE].selectExpr(
        *GAME_KEY,
        "sp_id",
        "label AS runs_allowed",
        f"{array(DEFENCE.means)} AS defence",
    )
    return union_all([attack_df, defence_df])


def select_labelled_rows(
    games_with_form: DataFrame, family: Family, *id_columns: str
) -> DataFrame:
    """Select `id_columns`, the means and the label of games with a `form`, starter and label."""
    return (
        games_with_form.selectExpr("*", f"{label_expr(family)} AS label")
        .filter(_has_feature_row_expr("form", "label"))
        .selectExpr(*id_columns, *unpack("form", family.means), "label")
    )


def label_expr(family: Family) -> str:
    """Return a SQL expression for a game's label, which is null if missing or non-finite."""
    return finite_or_null(f"double({family.target})")


def join_feature_tables(features: Features) -> DataFrame:
    """Full outer join the two stored feature tables, returning one row per team-game."""
    attack_df, defence_df = (
        features[family].alias(family.name) for family in (ATTACK, DEFENCE)
    )
    stored_on_exprs = (
        f"{family.name}.stored_on AS {family.name}_day" for family in FAMILIES
    )
    return attack_df.join(defence_df, list(GAME_KEY), "full").selectExpr(
        *GAME_KEY, *_COALESCED_COLUMNS, *stored_on_exprs
    )


def answers(requests: DataFrame, features: Features) -> DataFrame:
    """Left join the requested team-games to both feature tables, with a match flag for each."""
    for family in FAMILIES:
        feature_df = (
            features[family].selectExpr("*", "true AS is_held").alias(family.name)
        )
        requests = requests.join(feature_df, list(GAME_KEY), "left")
    match_flags = (
        f"{family.name}.is_held IS NOT NULL AS has_{family.name}" for family in FAMILIES
    )
    return requests.selectExpr(*GAME_KEY, *match_flags, *_COALESCED_COLUMNS)


def diff_features(old_df: DataFrame, new_df: DataFrame, family: Family) -> DataFrame:
    """Return the keys whose feature rows differ, with the `change` type and both rows as structs.

    Keys must be unique on each side. When both sides are co-partitioned by team, a group-by matches
    their rows without the extra shuffle that a join would need.
    """
    value_columns = [column for column in new_df.columns if column not in GAME_KEY]
    row_struct = f"struct({', '.join(value_columns)})"
    has_changed = " OR ".join(
        (
            f"abs(old.{column} - new.{column}) > {TOLERANCE}"
            if column in family.means
            else f"old.{column} IS DISTINCT FROM new.{column}"
        )
        for column in value_columns
    )
    change_expr = f"""CASE WHEN old IS NULL THEN 'insert'
                      WHEN new IS NULL THEN 'delete'
                      WHEN {has_changed} THEN 'update' END"""
    versions = {"old": old_df, "new": new_df}
    combined_df = union_all(
        df.selectExpr(*GAME_KEY, f"{row_struct} AS {version}")
        for version, df in versions.items()
    )
    return (
        aggregate(
            combined_df,
            GAME_KEY,
            *(f"any_value({version}, true) AS {version}" for version in versions),
        )
        .selectExpr("*", f"{change_expr} AS change")
        .filter("change IS NOT NULL")
    )


def find_stale_rows(
    stored_df: DataFrame, history: History, family: Family
) -> DataFrame:
    """Run `diff_features` on a family's stored rows and those recomputed from `history`."""

    def diff_subset(subset: TeamSubset) -> DataFrame:
        return diff_features(
            subset.share_of(stored_df), feature_rows(History((subset,)), family), family
        )

    return history.apply(diff_subset)


def build_point_in_time_attack_rows(history: History) -> DataFrame:
    """Build attack feature rows using only the games loaded as of each game's own load date."""

    def add_form(subset: TeamSubset) -> DataFrame:
        games = subset.games.selectExpr("*", f"{utc_date('loaded_at')} AS load_day")
        forms = compute_point_in_time_form(
            games, ATTACK.block, hot=isinstance(subset, SkewedTeams)
        )
        return subset.attach(games, forms, SNAPSHOT_KEY)

    return select_labelled_rows(
        history.apply(add_form), ATTACK, *GAME_KEY, "game_date", "load_day", "stale"
    )


def find_dropped_loads(loads: DataFrame) -> DataFrame:
    """Return, per family, the loads that produce no feature row, with the first matching reason."""

    def drop_reason_struct(family: Family) -> str:
        reason_expr = f"""CASE WHEN NOT ({HAS_REQUIRED_KEYS}) THEN 'no_key'
                          WHEN warming_up IS NULL THEN 'repeat'
                          WHEN sp_id IS NULL THEN 'no_starter'
                          WHEN {label_expr(family)} IS NULL THEN 'no_label'
                          WHEN warming_up THEN 'warm_up'
                          WHEN lacks_{family.name} THEN 'missing_stat' END"""
        return f"struct('{family.name}' AS family, {reason_expr} AS reason)"

    form_status_df = with_run_forms(loads).selectExpr(
        "row_id",
        "warming_up",
        "attack IS NULL AS lacks_attack",
        "defence IS NULL AS lacks_defence",
    )
    return (
        loads.join(form_status_df, "row_id", "left")
        .selectExpr(
            "row_id", *GAME_KEY, f"inline({array(map(drop_reason_struct, FAMILIES))})"
        )
        .filter("reason IS NOT NULL")
        .select("family", "row_id", *GAME_KEY, "reason")
    )


def _runs_block_expr(family: Family) -> str:
    all_finite = is_finite(" + ".join(("0D", *family.stats)))
    return f"{packed([f'IF({all_finite}, {family.target}, NULL)'])} AS {family.block}"


def _has_feature_row_expr(form: str, label: str) -> str:
    return f"{form} IS NOT NULL AND sp_id IS NOT NULL AND {label} IS NOT NULL"

"""Parse fetched box-score documents into team-game rows and classify validation failures.

A fetch is usable if its document is one complete JSON object that names two different teams. All
parsing uses `from_json` with an explicit schema containing only the fields a plan needs.
"""

from pyspark.sql import DataFrame

from gameform.functions.dates import parse_date
from gameform.functions.json_text import (
    is_json_object,
    json_integer,
    json_string,
    parse_json,
)
from gameform.functions.numbers import array, parse_number, unpack
from gameform.operators.dedup import first_per_key
from gameform.operators.frames import aggregate, with_pushdown_barrier
from gameform.schema import BATTING, PITCHING, PITCHING_SUFFIX, SIDES, STATS, to_ddl

# JSON keys of each side's two statistics blocks, in column order.
STAT_KEYS_BY_BLOCK = {
    "batting": BATTING,
    "pitching": tuple(stat.removesuffix(PITCHING_SUFFIX) for stat in PITCHING),
}

# Parse blocks as maps to read all of their keys, including undeclared ones.
MAP_BLOCK_TYPES = dict.fromkeys(STAT_KEYS_BY_BLOCK, "map<string, string>")

NEWEST_FIRST = "fetched_at DESC, fetch_id DESC"

# Validation results that prevent a document from being loaded.
REJECTION_REASONS = ("empty", "not_object", "no_teams", "same_team", "bad_date")


def with_syntax_check(fetches_df: DataFrame) -> DataFrame:
    """Add `defect`: 'empty', 'not_object', or null if the document is one JSON object."""
    defect_expr = f"""CASE WHEN doc IS NULL OR doc = '' THEN 'empty'
                      WHEN NOT {is_json_object('doc')} THEN 'not_object' END"""
    return with_pushdown_barrier(fetches_df, defect=defect_expr)


def with_teams(fetches_df: DataFrame) -> DataFrame:
    """Add each side's team code and starter, and a `defect` that is null for usable fetches."""
    return _parse_documents(fetches_df, {}).drop("body")


def with_stats(fetches_df: DataFrame) -> DataFrame:
    """Add the `with_teams` columns and each side's stats as a numeric array in column order."""
    block_types = {
        block: f"struct<{', '.join(f'{key}: string' for key in keys)}>"
        for block, keys in STAT_KEYS_BY_BLOCK.items()
    }

    def stats_expr(side: str) -> str:
        fields = (
            f"body.{side}.{block}.{key}"
            for block in block_types
            for key in STAT_KEYS_BY_BLOCK[block]
        )
        return f"transform({array(fields)}, text -> {parse_number('text')}) AS {side}_stats"

    return (
        _parse_documents(fetches_df, block_types)
        .selectExpr("*", *map(stats_expr, SIDES))
        .drop("body")
    )


def with_discovered_stats(fetches_df: DataFrame) -> DataFrame:
    """Add the `with_teams` columns and each side's blocks as sorted (`stat`, `value`) arrays.

    Non-numeric values and blocks that are not JSON objects become null.
    """

    def entries_expr(side: str, block: str) -> str:
        block_col = f"body.{side}.{block}"
        entry = f"struct(key AS stat, {parse_number(f'{block_col}[key]')} AS value)"
        keys = f"sort_array(array_distinct(map_keys({block_col})))"
        return f"transform({keys}, key -> {entry}) AS {side}_{block}"

    block_exprs = (
        entries_expr(side, block) for side in SIDES for block in STAT_KEYS_BY_BLOCK
    )
    return (
        _parse_documents(fetches_df, MAP_BLOCK_TYPES)
        .selectExpr("*", *block_exprs)
        .drop("body")
    )


def usable(parsed_df: DataFrame) -> DataFrame:
    """Filter checked or parsed fetches to those without a defect."""
    return parsed_df.filter("defect IS NULL").drop("defect")


def get_latest_usable_fetches(parsed_df: DataFrame) -> DataFrame:
    """Return the latest usable fetch for each game."""
    return first_per_key(usable(parsed_df), ["game_id"], NEWEST_FIRST)


def prevent_broadcast(parsed_df: DataFrame) -> DataFrame:
    """Add a sort-merge join hint so that rows from parsed documents are not broadcast.

    The planner reduces a scan's size estimate for parsed fields that a plan drops, although it never
    counted them when they were added. It can therefore estimate gigabytes as a few megabytes.
    """
    return parsed_df.hint("merge")


def team_games(parsed_df: DataFrame) -> DataFrame:
    """Explode each usable fetch from `with_stats` into a home row and an away row."""
    side_structs = (
        f"struct('{side}' AS side, {side} AS team, {side}_sp_id AS sp_id, {side}_stats AS stats)"
        for side in SIDES
    )
    id_columns = ("fetch_id", "side", "team", "game_id", "game_date", "sp_id")
    return parsed_df.selectExpr(
        "fetch_id",
        "game_id",
        "fetched_at",
        f"{parse_date('game_date')} AS game_date",
        f"inline({array(side_structs)})",
    ).selectExpr(*id_columns, *unpack("stats", STATS), "fetched_at")


def flatten_discovered_stats(parsed_df: DataFrame) -> DataFrame:
    """Explode each usable fetch from `with_discovered_stats` into a home row and an away row."""

    def side_struct(side: str) -> str:
        fields = (
            f"{side}_{column} AS {column}" for column in ("sp_id", *STAT_KEYS_BY_BLOCK)
        )
        return f"struct({side} AS team, {', '.join(fields)})"

    date_expr = f"{parse_date('game_date')} AS game_date"
    return parsed_df.selectExpr(
        "game_id", date_expr, f"inline({array(map(side_struct, SIDES))})"
    )


def with_validation_result(parsed_df: DataFrame) -> DataFrame:
    """Add `missing_stats` and `verdict` (the first failed check or 'ok') to `with_stats` output."""
    null_count = "size(filter(concat(home_stats, away_stats), value -> value IS NULL))"
    verdict_expr = f"""CASE WHEN defect IS NOT NULL THEN defect
                       WHEN {parse_date('game_date')} IS NULL THEN 'bad_date'
                       WHEN missing_stats = {len(SIDES) * len(STATS)} THEN 'no_stats'
                       WHEN missing_stats > 0 THEN 'partial'
                       ELSE 'ok' END"""
    counted_df = parsed_df.selectExpr(
        "*", f"IF(defect IS NULL, {null_count}, NULL) AS missing_stats"
    )
    return counted_df.selectExpr("*", f"{verdict_expr} AS verdict")


def profile_fields(fetches_df: DataFrame) -> DataFrame:
    """Profile each block and key in usable documents: total and numeric counts, first/last seen."""
    parsed_df = usable(_parse_documents(fetches_df, MAP_BLOCK_TYPES))
    block_structs = (
        f"struct('{block}' AS block, body.{side}.{block} AS entries)"
        for side in SIDES
        for block in STAT_KEYS_BY_BLOCK
    )
    fields_df = parsed_df.selectExpr(
        "fetched_at", f"inline({array(block_structs)})"
    ).selectExpr("*", "explode(array_distinct(map_keys(entries))) AS field")
    return aggregate(
        fields_df,
        ["block", "field"],
        "count(*) AS sides",
        f"count({parse_number('entries[field]')}) AS numeric_sides",
        "min(fetched_at) AS first_seen",
        "max(fetched_at) AS last_seen",
    )


def latest_documents(fetches_df: DataFrame) -> DataFrame:
    """Return each game's latest well-formed document with its fetch and version counts.

    Versions are identified by SHA-256, so the aggregation only shuffles IDs and digests.
    """
    digests_df = usable(with_syntax_check(fetches_df)).selectExpr(
        "game_id", "struct(fetched_at, fetch_id) AS turn", "sha2(doc, 256) AS digest"
    )
    games_df = aggregate(
        digests_df,
        ["game_id"],
        "max(turn).fetch_id AS fetch_id",
        "min(turn).fetch_id AS first_fetch_id",
        "count(*) AS fetches",
        "count(DISTINCT digest) AS versions",
    )
    return fetches_df.select("game_id", "fetch_id", "fetched_at", "doc").join(
        games_df, ["game_id", "fetch_id"]
    )


def _parse_documents(fetches_df: DataFrame, block_types: dict[str, str]) -> DataFrame:
    """Add the `with_teams` columns and the parsed `body`, including `block_types` for each side."""
    # Variants preserve the JSON type, so a number such as 7 is not accepted as a team code.
    team_type = "struct<abbreviation: variant>"
    side_type = f"struct<{to_ddl({'sp_id': 'variant', **block_types})}>"
    schema = f"teamInfo struct<home: {team_type}, away: {team_type}>, home {side_type}, away {side_type}"
    checked_df = with_syntax_check(fetches_df).withColumnRenamed("defect", "_syntax")
    parsed_df = with_pushdown_barrier(
        checked_df, body=f"IF(_syntax IS NULL, {parse_json('doc', schema)}, NULL)"
    )
    teams_df = with_pushdown_barrier(
        parsed_df,
        **{side: json_string(f"body.teamInfo.{side}.abbreviation") for side in SIDES},
    )
    defect_expr = """CASE WHEN _syntax IS NOT NULL THEN _syntax
                     WHEN coalesce(home, '') = '' OR coalesce(away, '') = '' THEN 'no_teams'
                     WHEN home = away THEN 'same_team' END"""
    starter_exprs = (
        f"{json_integer(f'body.{side}.sp_id')} AS {side}_sp_id" for side in SIDES
    )
    return teams_df.selectExpr("*", *starter_exprs, f"{defect_expr} AS defect").drop(
        "_syntax"
    )

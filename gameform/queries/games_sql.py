"""DuckDB reference SQL for the team-game queries."""

from gameform.queries.inputs_sql import (
    ELIGIBLE,
    GAMES,
    parse_date,
    format_each,
    parse_number,
    deduplicate_games_sql,
    pythagorean,
    rolling_means_sql,
)
from gameform.schema import PITCHING, STATS
from gameform.sources.feeds import LEGACY_STATS

INSERT_IF_ABSENT = f"""
WITH {GAMES}, batch AS ({deduplicate_games_sql('box_score_updates')})
SELECT *, 'stored' AS origin FROM games
UNION ALL SELECT *, 'inserted' FROM batch ANTI JOIN games USING (team, game_id)"""

_UNCHANGED = format_each(
    "u.{0} IS NOT DISTINCT FROM g.{0}", ("side", "game_date", "sp_id", *STATS), " AND "
)
CORRECTED = f"""
    updates AS ({deduplicate_games_sql('box_score_updates', 'loaded_at DESC, row_id DESC')}),
    corrected AS MATERIALIZED (
        SELECT *, 'kept' AS action FROM games ANTI JOIN updates USING (team, game_id)
        UNION ALL
        SELECT u.*, CASE WHEN g.row_id IS NULL THEN 'inserted'
                         WHEN {_UNCHANGED} THEN 'resent' ELSE 'corrected' END
        FROM updates u LEFT JOIN games g USING (team, game_id))"""

UPSERT_CORRECTIONS = f"WITH {GAMES}, {CORRECTED} SELECT * FROM corrected"

COERCE_LEGACY_GAMES = f"""
SELECT * EXCLUDE (given), (given - list_count([{format_each('{0}', LEGACY_STATS)}]))::int AS bad_values
FROM (SELECT game_id, team, {parse_date('l.game_date')} AS game_date, sp_id,
             {format_each(parse_number('l.{0}') + ' AS {0}', LEGACY_STATS)},
             list_count([{format_each('l.{0}', LEGACY_STATS)}]) AS given
      FROM box_score_legacy l)"""

UNION_TEAM_TABLES = f"""
SELECT 'current' AS source, row_id, team, side, game_id, game_date, sp_id,
       {format_each('{0}::double AS {0}', STATS)}
FROM box_score
UNION ALL BY NAME
SELECT 'legacy' AS source, * EXCLUDE (bad_values) FROM ({COERCE_LEGACY_GAMES})"""

SPLIT_STAT_FAMILIES = f"""
SELECT team, stat, if(contains(stat, '_p'), 'pitching', 'batting') AS family,
       if(ends_with(stat, '_p'), 'pitching', 'batting') AS suffix_family,
       count(*) FILTER (isfinite(value)) AS present,
       count(*) - count(*) FILTER (isfinite(value)) AS missing,
       avg(value) FILTER (isfinite(value)) AS mean
FROM ({UNION_TEAM_TABLES})
UNPIVOT INCLUDE NULLS (value FOR stat IN ({format_each('{0}', STATS)}, fielding_pct))
GROUP BY team, stat"""

PAIRS = """
    lone_sides AS (FROM games QUALIFY count(*) OVER (PARTITION BY game_id, side) = 1),
    pairs AS (
        SELECT game_id, h.game_date, h.team AS home, a.team AS away,
               h.sp_id AS home_sp_id, h.runs AS home_runs, h.runs_p AS home_runs_allowed,
               a.sp_id AS away_sp_id, a.runs AS away_runs, a.runs_p AS away_runs_allowed,
               h.runs - a.runs AS real_winner,
               (h.game_date = a.game_date AND h.runs = a.runs_p AND a.runs = h.runs_p) IS TRUE
                   AS consistent
        FROM lone_sides h JOIN lone_sides a USING (game_id)
        WHERE h.side = 'home' AND a.side = 'away')"""

PAIR_GAME_SIDES = f"WITH {GAMES}, {PAIRS} SELECT * FROM pairs"

GAME_SEQUENCE = f"""
WITH {GAMES}
SELECT team, game_id, game_date, sp_id,
       row_number() OVER of_team AS game_no, lead(game_date) OVER of_team AS next_game_date,
       if(sp_id IS NULL, NULL, row_number() OVER of_starter) AS start_no,
       if(sp_id IS NULL, NULL, lead(game_date) OVER of_starter) AS next_start_date
FROM games
WINDOW of_team AS (PARTITION BY team ORDER BY game_date, game_id),
       of_starter AS (PARTITION BY team, sp_id ORDER BY game_date, game_id)"""

DISTINCT_STARTERS = f"""
WITH {GAMES}
SELECT team, sp_id,
       row_number() OVER (PARTITION BY team ORDER BY first_date, first_game_id) AS debut_no,
       first_game_id, first_date, last_date, starts
FROM (SELECT team, sp_id, first(game_id ORDER BY game_date, game_id) AS first_game_id,
             min(game_date) AS first_date, max(game_date) AS last_date, count(*) AS starts
      FROM games WHERE sp_id IS NOT NULL GROUP BY team, sp_id)"""

TEAM_FORM = f"""
WITH {GAMES}
SELECT team, game_id, game_date, {format_each('{0}_avg', STATS)}
FROM ({rolling_means_sql('games', 'team', STATS)})"""

STARTER_FORM = f"""
WITH {GAMES}
SELECT team, game_id, game_date, sp_id, {format_each('{0}_avg', PITCHING)}
FROM ({rolling_means_sql('games', 'team, sp_id', PITCHING)}) WHERE sp_id IS NOT NULL"""

STREAM_CURRENT_FORM = f"""
WITH {GAMES}
SELECT team, game_no AS games, game_id AS last_game_id, game_date AS last_game_date,
       {format_each('{0}_avg', STATS)}
FROM ({rolling_means_sql('games', 'team', STATS)}) WHERE next_date IS NULL"""

SEASON_PYTHAGOREAN = f"""
WITH {GAMES}, {ELIGIBLE}
SELECT *, {pythagorean('scored', 'allowed')} AS win_rate,
       wins / nullif(wins + losses, 0) AS real_win_rate
FROM (SELECT team, year(game_date)::int AS season, count(*) FILTER (runs > runs_p) AS wins,
             count(*) FILTER (runs < runs_p) AS losses, count(*) FILTER (runs = runs_p) AS ties,
             sum(runs)::bigint AS scored, sum(runs_p)::bigint AS allowed
      FROM games SEMI JOIN eligible USING (game_id)
      WHERE runs IS NOT NULL AND runs_p IS NOT NULL GROUP BY ALL)"""

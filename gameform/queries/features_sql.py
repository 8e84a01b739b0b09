"""DuckDB reference SQL for the feature queries."""

from gameform.queries.games_sql import CORRECTED
from gameform.queries.inputs_sql import (
    DOCUMENTS,
    FEATURES,
    FLATTENED,
    GAMES,
    MATCHUPS,
    parse_date,
    format_each,
    feature_ctes,
    parse_number,
    deduplicate_games_sql,
    union_per_family,
    utc_day,
)
from gameform.schema import ATTACK, BATTING, DEFENCE, SIDES, Family

ATTACK_FEATURES = f"WITH {FEATURES} SELECT * FROM attack"

DEFENCE_FEATURES = f"WITH {FEATURES} SELECT * FROM defence"

ATTACK_FEATURES_DATE_JOIN = f"""
WITH {FEATURES}
SELECT g.team, g.game_id, g.game_date, g.sp_id, s.game_id AS source_game_id,
       s.game_date = g.game_date AS leaks, {format_each('{0}', ATTACK.means)}, g.runs::double AS label
FROM games g JOIN batting s ON s.team = g.team AND s.next_date = g.game_date
WHERE s.complete AND g.runs IS NOT NULL AND g.sp_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY g.team, g.game_id ORDER BY s.game_no) = 1"""

DEFENCE_FEATURES_DATE_JOIN = f"""
WITH {FEATURES},
sources AS (
    SELECT s.*, 'starter' AS form_source, debut
    FROM starts s JOIN (SELECT team, sp_id, min(game_no) AS debut FROM pitching GROUP BY ALL)
        USING (team, sp_id)
    UNION ALL SELECT *, 'team', NULL FROM pitching)
SELECT g.team, g.game_id, g.game_date, if(form_source = 'team', g.sp_id, s.sp_id) AS sp_id,
       form_source, s.game_id AS source_game_id, {format_each('{0}', DEFENCE.means)},
       g.runs_p::double AS label
FROM games g JOIN sources s ON s.team = g.team AND s.next_date = g.game_date
WHERE s.complete AND g.runs_p IS NOT NULL AND (form_source = 'starter' OR g.sp_id IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY g.team, g.game_id ORDER BY debut NULLS LAST, s.game_no) = 1
"""

FEATURES_AS_LOADED = f"""
WITH {GAMES},
loaded AS (SELECT team, game_id, game_date, {utc_day('loaded_at')} AS load_day FROM games),
windows AS (
    SELECT g.team, g.game_id, g.load_day,
           arg_max(h.game_id, (h.game_date, h.game_id), 5) AS last_five,
           arg_max(h.game_id, (h.game_date, h.game_id), 5)
               FILTER (h.load_day <= g.load_day) AS known
    FROM loaded g JOIN loaded h ON h.team = g.team AND h.game_date < g.game_date GROUP BY ALL)
SELECT g.team, g.game_id, g.game_date, load_day, known != last_five AS stale,
       {format_each('avg(h.{0}) AS {0}_avg', BATTING)}, g.runs::double AS label
FROM (SELECT *, unnest(known) AS known_id FROM windows) w
JOIN games g USING (team, game_id) JOIN games h ON h.team = w.team AND h.game_id = known_id
WHERE g.runs IS NOT NULL AND g.sp_id IS NOT NULL
    AND {format_each('isfinite(h.{0}::double)', BATTING, ' AND ')}
GROUP BY ALL HAVING count(*) = 5"""

FEATURE_GAPS = f"WITH {FEATURES} " + union_per_family("""
SELECT '{0.name}' AS family, b.row_id, b.team, b.game_id,
       CASE WHEN b.game_id IS NULL OR b.game_date IS NULL THEN 'no_key'
            WHEN g.row_id IS NULL THEN 'repeat'
            WHEN b.sp_id IS NULL THEN 'no_starter'
            WHEN b.{0.target} IS NULL THEN 'no_label'
            WHEN earlier_games < 5 THEN 'warm_up'
            ELSE 'missing_stat' END AS reason
FROM box_score b LEFT JOIN games g USING (row_id)
LEFT JOIN batting s ON s.team = g.team AND s.game_id = g.game_id
ANTI JOIN {0.name} f ON f.team = g.team AND f.game_id = g.game_id""")

_JOINED_FEATURE_COLUMNS = f"""team, game_id, coalesce(a.game_date, d.game_date) AS game_date,
    coalesce(a.sp_id, d.sp_id) AS sp_id, {format_each('{0}', ATTACK.means)}, a.label AS attack_label,
    form_source, {format_each('{0}', DEFENCE.means)}, d.label AS defence_label"""

DAILY_INGEST_AND_FEATURES = f"""
WITH {GAMES}, {DOCUMENTS}, {FLATTENED},
enlarged AS MATERIALIZED (
    FROM games UNION ALL BY NAME
    FROM flattened ANTI JOIN games USING (team, game_id)
    WHERE game_date IS NOT NULL AND fetch_id IN (SELECT fetch_id FROM newest)
        AND game_id IN (SELECT game_id FROM game_schedule WHERE status = 'Final')),
{feature_ctes('enlarged')}
SELECT {_JOINED_FEATURE_COLUMNS} FROM attack a FULL JOIN defence d USING (team, game_id)"""

# The team code is prefixed with the load date to keep the daily snapshots separate.
_FIRST_STORED = """
    SELECT * REPLACE (team[11:] AS team), try_cast(team[:10] AS date) AS day FROM {0}
    QUALIFY row_number() OVER (PARTITION BY {0}.team[11:], game_id ORDER BY {0}.team) = 1"""


def stored_features_ctes(run_filter: str) -> str:
    """Build `stored_attack` and `stored_defence` CTEs for daily `runs` matching `run_filter`."""
    return f"""{GAMES},
    dated AS (SELECT *, {utc_day('loaded_at')}::text AS day FROM box_score_updates),
    runs AS (
        SELECT day, row_number() OVER (ORDER BY day) - 1 AS run
        FROM (SELECT day FROM dated UNION SELECT '0000-00-00') QUALIFY {run_filter}),
    held AS (
        SELECT *, '0000-00-00' AS day FROM games UNION ALL
        FROM ({deduplicate_games_sql('dated', 'day, row_id')}) ANTI JOIN games USING (team, game_id)),
    daily AS MATERIALIZED (
        SELECT held.* REPLACE (runs.day || team AS team)
        FROM held JOIN runs ON held.day <= runs.day),
    {feature_ctes('daily')},
    stored_attack AS ({_FIRST_STORED.format('attack')}),
    stored_defence AS ({_FIRST_STORED.format('defence')})"""


INCREMENTAL_FEATURES = f"""
WITH {stored_features_ctes('run >= 0')}
SELECT {_JOINED_FEATURE_COLUMNS}, a.day AS attack_day, d.day AS defence_day
FROM stored_attack a FULL JOIN stored_defence d USING (team, game_id)"""


def _changes_sql(family: Family, *exact_cols: str) -> str:
    return f"""
    SELECT '{family.name}' AS family, team, game_id,
           CASE WHEN o.label IS NULL THEN 'insert' WHEN n.label IS NULL THEN 'delete'
                ELSE 'update' END AS change,
           o.{family.target_mean} AS old_form, n.{family.target_mean} AS new_form,
           o.label AS old_label, n.label AS new_label
    FROM {family.name} o FULL JOIN new_{family.name} n USING (team, game_id)
    WHERE {format_each('o.{0} IS DISTINCT FROM n.{0}', ('game_date', 'sp_id', 'label', *exact_cols), ' OR ')}
        OR {format_each('abs(o.{0} - n.{0}) > 1e-9', family.means, ' OR ')}"""


REFRESH_STALE_FEATURES = f"""
WITH {FEATURES}, {CORRECTED}, {feature_ctes('corrected', 'new_')}
{_changes_sql(ATTACK)} UNION ALL {_changes_sql(DEFENCE, 'form_source')}"""

GAME_LOOKUP = f"""
WITH {FEATURES}, {MATCHUPS},
requests AS (SELECT DISTINCT unnest([home, away]) AS team, game_id FROM matchups
    WHERE slate_date = DATE '2023-10-01')
SELECT team, game_id, attack_label IS NOT NULL AS has_attack,
       defence_label IS NOT NULL AS has_defence, * EXCLUDE (team, game_id)
FROM (SELECT {_JOINED_FEATURE_COLUMNS} FROM requests
      LEFT JOIN attack a USING (team, game_id) LEFT JOIN defence d USING (team, game_id))"""

_FINISHED_SIDES = format_each(
    "SELECT {0} AS team, {0}_sp_id AS sp_id, game_id, game_date AS written, body->'$.{0}' AS own "
    "FROM newest SEMI JOIN (FROM game_schedule WHERE status = 'Final') USING (game_id)",
    SIDES,
    " UNION ALL ",
)
_BLOCKS = union_per_family(
    "SELECT '{0.name}' AS family, *, own->'$.{0.block}' AS block FROM games"
)

DISCOVERED_STAT_FEATURES = f"""
WITH {DOCUMENTS},
games AS MATERIALIZED (
    SELECT *, {parse_date('written')} AS game_date FROM ({_FINISHED_SIDES})
    WHERE game_date IS NOT NULL),
entries AS MATERIALIZED (
    SELECT family, team, game_id, game_date, stat, {parse_number('text')} AS value
    FROM (SELECT *, unnest(json_keys(block)) AS stat,
                 unnest(json_extract_string(block, '$.*')) AS text
          FROM ({_BLOCKS}) WHERE json_type(block) = 'OBJECT')),
debuts AS (SELECT family, team, stat, min(game_date) AS since FROM entries GROUP BY ALL),
windows AS (
    SELECT g.team, g.game_id, g.game_date, g.sp_id, form_source, h.game_id AS earlier_id
    FROM games g JOIN games h ON h.team = g.team AND h.game_date < g.game_date
    JOIN (VALUES ('starter'), ('team')) sources(form_source)
        ON form_source = 'team' OR h.sp_id = g.sp_id
    QUALIFY row_number() OVER (PARTITION BY g.team, g.game_id, form_source
                               ORDER BY h.game_date DESC, h.game_id DESC) <= 5),
means AS (
    SELECT d.family, w.team, w.game_id, d.stat, w.game_date, sp_id, form_source,
           avg(value) AS mean, count(value) AS present
    FROM windows w JOIN debuts d ON d.team = w.team AND since <= w.game_date
    LEFT JOIN entries e
        ON e.family = d.family AND e.team = w.team AND e.game_id = earlier_id AND e.stat = d.stat
    WHERE sp_id IS NOT NULL AND (d.family = 'defence' OR form_source = 'team') GROUP BY ALL),
complete AS (
    FROM means QUALIFY min(present) OVER (PARTITION BY family, team, game_id, form_source) = 5)
SELECT c.* EXCLUDE (present), own.value AS label
FROM complete c JOIN entries own USING (family, team, game_id)
WHERE own.stat = 'runs' AND own.value IS NOT NULL
QUALIFY form_source = min(form_source) OVER (PARTITION BY family, team, game_id)"""

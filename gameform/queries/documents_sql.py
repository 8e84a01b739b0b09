"""DuckDB reference SQL for the schedule and document queries."""

from gameform.queries.inputs_sql import (
    DOCUMENTS,
    FLATTENED,
    MATCHUPS,
    format_each,
    parse_number,
)
from gameform.schema import STATS

INCREMENTAL_INGEST = f"""
WITH {DOCUMENTS}
SELECT nullif(home_name, '') AS home_name, game_id, s.game_date, fetch_id, doc
FROM game_schedule s JOIN objects USING (game_id)"""

INGEST_BOXSCORES = f"""{INCREMENTAL_INGEST}
WHERE s.game_date BETWEEN DATE '2018-07-01' AND DATE '2018-07-11'"""

VALIDATE_BOXSCORES = f"""
WITH {DOCUMENTS}, {FLATTENED},
counted AS (
    SELECT fetch_id, count(game_date) AS dates,
           sum({format_each('({0} IS NULL)::int', STATS, ' + ')})::int AS missing_stats
    FROM flattened GROUP BY fetch_id)
SELECT fetch_id, r.game_id,
       CASE WHEN coalesce(r.doc, '') = '' THEN 'empty'
            WHEN body IS NULL THEN 'not_object'
            WHEN home IS NULL OR away IS NULL THEN 'no_teams'
            WHEN home = away THEN 'same_team'
            WHEN dates = 0 THEN 'bad_date'
            WHEN missing_stats = 64 THEN 'no_stats'
            WHEN missing_stats > 0 THEN 'partial'
            ELSE 'ok' END AS verdict,
       missing_stats
FROM boxscore_raw r LEFT JOIN named USING (fetch_id) LEFT JOIN counted USING (fetch_id)"""

FLATTEN_BOXSCORES = f"WITH {DOCUMENTS}, {FLATTENED} SELECT * FROM flattened"

INCREMENTAL_GAME_LOAD = f"""
WITH {DOCUMENTS}, {FLATTENED}
SELECT f.game_id, side, team, fetch_id, fetched_at, f.game_date, sp_id, {format_each('{0}', STATS)}
FROM flattened f JOIN newest USING (fetch_id)"""

COMPACT_ARCHIVE = f"""
WITH {DOCUMENTS}
SELECT game_id, last(o.fetch_id ORDER BY o.fetched_at, o.fetch_id) AS fetch_id,
       max(o.fetched_at) AS fetched_at, last(o.doc ORDER BY o.fetched_at, o.fetch_id) AS doc,
       first(o.fetch_id ORDER BY o.fetched_at, o.fetch_id) AS first_fetch_id,
       count(*) AS fetches, count(DISTINCT o.doc) AS versions
FROM objects o GROUP BY game_id"""

BOXSCORE_FIELD_CENSUS = f"""
WITH {DOCUMENTS},
blocks AS (
    SELECT fetched_at, unnest(['batting', 'batting', 'pitching', 'pitching']) AS block,
           unnest(json_extract(body, ['$.home.batting', '$.away.batting',
                                      '$.home.pitching', '$.away.pitching'])) AS entries
    FROM usable),
fields AS (
    SELECT fetched_at, block, unnest(json_keys(entries)) AS field,
           unnest(json_extract_string(entries, '$.*')) AS text
    FROM blocks WHERE json_type(entries) = 'OBJECT')
SELECT block, field, count(*) AS sides, count({parse_number('text')}) AS numeric_sides,
       min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
FROM fields GROUP BY block, field"""

ARCHIVE_COVERAGE = f"""
WITH {DOCUMENTS},
counts AS (
    SELECT game_id,
        (SELECT count(*) FROM game_schedule WHERE game_id = g.game_id) AS listings,
        (SELECT count(*) FROM boxscore_raw WHERE game_id = g.game_id) AS fetches,
        (SELECT count(*) FROM usable WHERE game_id = g.game_id) AS usable_fetches,
        (SELECT count(DISTINCT team) FROM box_score WHERE game_id = g.game_id) AS stored_teams
    FROM (SELECT game_id FROM game_schedule UNION SELECT game_id FROM boxscore_raw
          UNION SELECT game_id FROM box_score WHERE game_id IS NOT NULL) g)
SELECT *,
       CASE WHEN listings = 0 THEN 'unlisted'
            WHEN game_id NOT IN (SELECT game_id FROM game_schedule WHERE status = 'Final')
                THEN 'not_final'
            WHEN fetches = 0 THEN 'not_fetched'
            WHEN usable_fetches = 0 THEN 'unusable'
            WHEN stored_teams < 2 THEN 'not_loaded'
            ELSE 'complete' END AS state
FROM counts"""

GAME_MATCHUPS = f"WITH {MATCHUPS} SELECT * FROM matchups"

STREAM_GAME_MATCHUPS = f"""
WITH {MATCHUPS}
SELECT game_id, slate_date, fetch_id, home, away FROM eligible JOIN usable USING (game_id)"""

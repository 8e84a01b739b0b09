"""DuckDB SQL reference implementations of the diagnostic queries."""

from gameform.queries.documents_sql import INCREMENTAL_GAME_LOAD
from gameform.queries.forecasts_sql import (
    PREDICT_WINNERS_BACKFILL,
    PREDICT_WINNERS_TRAINING_SCALE,
)
from gameform.queries.games_sql import SEASON_PYTHAGOREAN
from gameform.queries.inputs_sql import (
    FEATURES,
    OUTLIER_FILTER_CTES,
    GAMES,
    MODELS,
    format_each,
    union_per_family,
    scored,
)
from gameform.queries.models_sql import INPUTS
from gameform.schema import ATTACK, DEFENCE, STATS

SCORER_DISAGREEMENTS = f"""
WITH {GAMES},
gaps AS (
    SELECT unnest({list(STATS)}) AS stat, unnest([{format_each('f.{0} - g.{0}', STATS)}]) AS raw_gap
    FROM games g JOIN ({INCREMENTAL_GAME_LOAD}) f USING (team, game_id))
SELECT stat, count(*) AS team_games, count(gap) AS compared,
       count(*) FILTER (abs(gap) > 1e-9) AS differing, avg(gap) AS mean_gap,
       max(abs(gap)) AS largest_gap
FROM (SELECT stat, if(isfinite(raw_gap), raw_gap, NULL) AS gap FROM gaps) GROUP BY stat"""

FORM_WINDOW_SWEEP = f"""
WITH {GAMES},
placed AS (
    SELECT *, row_number() OVER (PARTITION BY team ORDER BY game_date, game_id) AS game_no,
           rank() OVER (PARTITION BY team ORDER BY game_date) AS first_of_day
    FROM games),
earlier AS (SELECT *, first_of_day - back AS earlier_no FROM (
    SELECT *, unnest(range(1, 21)) AS back FROM placed))
""" + union_per_family(
    """
SELECT '{0.name}' AS family, span, count(*) AS games,
       avg((list_avg(past[:span]) - label) ** 2) AS mse
FROM (SELECT g.{0.target} AS label, list(h.{0.target} ORDER BY back) AS past,
             unnest([3, 5, 10, 20]) AS span
      FROM earlier g JOIN placed h ON h.team = g.team AND h.game_no = g.earlier_no
      GROUP BY g.team, g.game_id, label HAVING count(h.{0.target}) = 20)
WHERE label IS NOT NULL GROUP BY span"""
)

_ABLATED_ROWS = """
    SELECT family, team, game_id, model_id, label, place,
           list_transform(x, lambda value, i: if(i = place, typical, value)) AS x
    FROM inputs JOIN latest USING (model_name) JOIN typicals USING (family)
    WHERE game_date >= DATE '2023-01-01'"""
FEATURE_RELIANCE = f"""
WITH {FEATURES}, {OUTLIER_FILTER_CTES}, {MODELS}, {INPUTS},
typicals AS (
    SELECT family, place, avg(x[place]) AS typical
    FROM (SELECT *, unnest(range(len(x) + 1)) AS place FROM inputs SEMI JOIN (
        {union_per_family("SELECT '{0.name}' AS family, team, game_id FROM {0.name}_clean")})
        USING (family, team, game_id))
    GROUP BY ALL),
{scored('predicted', _ABLATED_ROWS)}
SELECT family,
       if(family = 'attack', {list(ATTACK.means)}, {list(DEFENCE.means)})[m.place] AS feature,
       count(*) AS n, avg(abs(m.prediction - u.prediction)) AS mean_shift,
       avg((m.prediction - m.label) ** 2 - (u.prediction - u.label) ** 2) AS mse_increase
FROM predicted m JOIN predicted u USING (family, team, game_id)
WHERE m.place > 0 AND u.place = 0 GROUP BY ALL"""

FORECAST_SCALING_GAP = f"""
SELECT (2 ** floor(log2(slate_games + 0.5)))::bigint AS min_slate_games, count(*) AS games,
       count(*) FILTER ((s.winner < 0) != (t.winner < 0)) AS changed_picks,
       avg(abs(s.winner - t.winner)) AS mean_margin_gap,
       avg(((s.winner < 0) = (nullif(s.real_winner, 0) < 0))::int) AS slate_accuracy,
       avg(((t.winner < 0) = (nullif(t.real_winner, 0) < 0))::int) AS training_accuracy
FROM (SELECT *, count(*) OVER (PARTITION BY slate_date) AS slate_games
      FROM ({PREDICT_WINNERS_BACKFILL})) s
JOIN ({PREDICT_WINNERS_TRAINING_SCALE}) t USING (game_id)
WHERE s.winner IS NOT NULL AND t.winner IS NOT NULL GROUP BY ALL"""

PYTHAGOREAN_EXPONENT_FIT = f"""
SELECT season, count(*) AS teams, exponent,
       avg((1 / (1 + (allowed / scored) ** exponent) - real_win_rate) ** 2) AS fitted_mse,
       avg((win_rate - real_win_rate) ** 2) AS standard_mse
FROM (SELECT *, sum(ln(scored / allowed) * ln(wins / losses)) OVER (PARTITION BY season)
                / nullif(sum(ln(scored / allowed) ** 2) OVER (PARTITION BY season), 0) AS exponent
      FROM ({SEASON_PYTHAGOREAN}) WHERE least(wins, losses, scored, allowed) > 0)
GROUP BY season, exponent"""

"""DuckDB reference SQL for the forecast queries."""

from gameform.queries.features_sql import stored_features_ctes
from gameform.queries.games_sql import PAIRS
from gameform.queries.inputs_sql import (
    ELIGIBLE,
    FEATURES,
    OUTLIER_FILTER_CTES,
    MATCHUPS,
    MODELS,
    format_each,
    pythagorean,
    scored,
    trained_scale,
    utc_day,
    snap_to_zero,
)
from gameform.schema import ATTACK, DEFENCE, FAMILIES, SIDES, STATS, Family

_SCALED = format_each(
    "if({0}_avg - min({0}_avg) OVER slate < 1e-9, 0, ({0}_avg - min({0}_avg) OVER slate) "
    "/ (max({0}_avg) OVER slate - min({0}_avg) OVER slate)) AS {0}_scaled",
    STATS,
)
_SLATES = f"""{FEATURES}, {MATCHUPS},
    sides AS (
        SELECT slate_date, game_id, side, team, d.sp_id, a.label AS runs, d.label AS runs_allowed,
               {format_each('{0}_avg', STATS)}
        FROM (UNPIVOT matchups ON home, away INTO NAME side VALUE team)
        JOIN attack a USING (team, game_id) LEFT JOIN defence d USING (team, game_id)
        QUALIFY count(*) OVER (PARTITION BY slate_date, game_id) = 2),
    slates AS MATERIALIZED (
        SELECT *, {_SCALED} FROM sides WINDOW slate AS (PARTITION BY slate_date, side))"""

_LATEST_MODEL_IDS = format_each(
    "(SELECT model_id FROM latest WHERE model_name = '{0.model_name}') AS {0.model_name}_model_id",
    FAMILIES,
)
_SIDES_WITH_LATEST_MODELS = (
    f"SELECT *, {_LATEST_MODEL_IDS} FROM slates WHERE runs_allowed IS NOT NULL"
)

_ACTUAL_COLUMNS = format_each(
    "{0}.sp_id AS {0}_sp_id, {0}.runs AS {0}_runs, {0}.runs_allowed AS {0}_runs_allowed",
    SIDES,
)
_PREDICTION_COLUMNS = (
    format_each(
        "{0}.pred_score AS {0}_pred_score, {0}.pred_loss AS {0}_pred_loss, "
        f"{pythagorean('{0}.pred_score', '{0}.pred_loss')} AS {{0}}_win_rate",
        SIDES,
    )
    + f", {snap_to_zero('home_win_rate - away_win_rate')} AS winner"
)
_RESULT_COLUMNS = (
    f"{_ACTUAL_COLUMNS}, {_PREDICTION_COLUMNS}, home.runs - away.runs AS real_winner"
)


def _slate_scaled_inputs(family: Family) -> str:
    return f"[{format_each('{0}', family.scaled)}]"


def _forecast_ctes(
    sides_sql: str, scale=_slate_scaled_inputs, columns: str = _RESULT_COLUMNS
) -> str:
    """Build the `forecasts` CTE, scoring each `sides_sql` row with the two models it references."""
    prediction_ctes = ", ".join(
        scored(
            f"{family.name}_runs",
            f"SELECT slate_date, game_id, side, {family.model_name}_model_id AS model_id, "
            f"{scale(family)} AS x FROM unscored",
        )
        for family in FAMILIES
    )
    return f"""unscored AS MATERIALIZED ({sides_sql}), {prediction_ctes},
    predicted AS (
        SELECT unscored.*, a.prediction AS pred_score, d.prediction AS pred_loss
        FROM unscored JOIN attack_runs a USING (slate_date, game_id, side)
        JOIN defence_runs d USING (slate_date, game_id, side)),
    forecasts AS (
        SELECT game_id, slate_date, home.team AS home, away.team AS away, {columns}
        FROM predicted home JOIN predicted away USING (game_id, slate_date)
        WHERE home.side = 'home' AND away.side = 'away'
        QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY slate_date) = 1)"""


_FORM_BASELINE_CTES = f"""{PAIRS},
    averages AS (SELECT team, game_id, runs_avg AS pred_score, runs_p_avg AS pred_loss
                 FROM attack JOIN defence USING (team, game_id)),
    by_form AS (
        SELECT p.game_id, p.game_date, p.home, p.away, {_PREDICTION_COLUMNS}, real_winner
        FROM pairs p JOIN averages home ON home.team = p.home AND home.game_id = p.game_id
        JOIN averages away ON away.team = p.away AND away.game_id = p.game_id
        WHERE p.game_id IN (SELECT game_id FROM eligible))"""

FORM_BASELINE_FORECAST = (
    f"WITH {FEATURES}, {ELIGIBLE}, {_FORM_BASELINE_CTES} SELECT * FROM by_form"
)

SLATE_FEATURES = f"""
WITH {_SLATES}
SELECT slate_date, game_id, side, team, runs_allowed IS NOT NULL AS has_defence, runs,
       runs_allowed, {format_each('{0}_scaled', STATS)}
FROM slates"""

PREDICT_WINNERS = f"""
WITH {_SLATES}, {MODELS}, {_forecast_ctes(f"{_SIDES_WITH_LATEST_MODELS} AND slate_date = DATE '2023-10-01'")}
SELECT * FROM forecasts"""

PREDICT_WINNERS_BACKFILL = f"""
WITH {_SLATES}, {MODELS}, {_forecast_ctes(_SIDES_WITH_LATEST_MODELS)} SELECT * FROM forecasts"""

INCREMENTAL_FORECAST = PREDICT_WINNERS_BACKFILL

# `slate_date` is a composite key of run and date to keep each run's slates separate.
DAILY_CATCH_UP = f"""
WITH {stored_features_ctes('run != 2')}, {MATCHUPS}, {MODELS},
sides AS (
    SELECT struct_pack(run := runs.day, listed := s.slate_date) AS slate_date, s.game_id, side,
           s.team, d.sp_id, a.label AS runs, d.label AS runs_allowed, {format_each('{0}_avg', STATS)}
    FROM (UNPIVOT matchups ON home, away INTO NAME side VALUE team) s
    JOIN stored_attack a USING (team, game_id)
    JOIN runs ON coalesce(a.day::text, '') <= runs.day
    LEFT JOIN stored_defence d
        ON d.team = s.team AND d.game_id = s.game_id AND coalesce(d.day::text, '') <= runs.day
    QUALIFY count(*) OVER (PARTITION BY runs.day, s.slate_date, s.game_id) = 2),
slates AS MATERIALIZED (
    SELECT *, {_SCALED} FROM sides WINDOW slate AS (PARTITION BY slate_date, side)),
{_forecast_ctes(_SIDES_WITH_LATEST_MODELS)}
SELECT * REPLACE (f.slate_date.listed AS slate_date),
       try_cast(f.slate_date.run AS date) AS stored_day
FROM forecasts f"""

PREDICT_WINNERS_TRAINING_SCALE = f"""
WITH {_SLATES}, {OUTLIER_FILTER_CTES}, {MODELS}, {_forecast_ctes(_SIDES_WITH_LATEST_MODELS, trained_scale)}
SELECT * FROM forecasts"""

_AS_OF_MODEL_IDS = format_each(
    "(SELECT arg_max(model_id, (inserted_time, model_id)) "
    "FROM model_registry JOIN audit USING (model_id, model_name) "
    f"WHERE state = 'ok' AND {utc_day('inserted_time')} < slate_date "
    "AND model_name = '{0.model_name}') AS {0.model_name}_model_id",
    FAMILIES,
)
_SIDES_WITH_AS_OF_MODELS = f"""FROM (SELECT *, {_AS_OF_MODEL_IDS} FROM slates WHERE runs_allowed IS NOT NULL)
    WHERE att_model_id IS NOT NULL AND def_model_id IS NOT NULL"""
REPLAY_DAILY_FORECASTS = f"""
WITH {_SLATES}, {MODELS},
{_forecast_ctes(_SIDES_WITH_AS_OF_MODELS, columns=f'{_RESULT_COLUMNS}, home.att_model_id, home.def_model_id')}
SELECT * FROM forecasts"""

_UPCOMING_SIDES = f"""
    SELECT f.*, {format_each('b.{0}', ATTACK.means)},
           {format_each('if(s.complete, s.{0}, p.{0}) AS {0}', DEFENCE.means)}, {_LATEST_MODEL_IDS}
    FROM (SELECT game_id, slate_date, unnest(['home', 'away']) AS side,
                 unnest([home, away]) AS team, unnest([home_sp_id, away_sp_id]) AS sp_id
          FROM newest JOIN (
              SELECT game_id, max(game_date) AS slate_date FROM game_schedule
              WHERE game_type = 'R' AND status = 'Scheduled' GROUP BY game_id) USING (game_id)
          WHERE game_id NOT IN (SELECT game_id FROM game_schedule WHERE status = 'Final')) f
    JOIN batting b ON b.team = f.team
        AND b.game_date < slate_date AND coalesce(b.next_date >= slate_date, true)
    JOIN pitching p ON p.team = b.team AND p.game_id = b.game_id
    LEFT JOIN starts s ON s.team = f.team AND s.sp_id = f.sp_id
        AND s.game_date < slate_date AND coalesce(s.next_date >= slate_date, true)
    WHERE b.complete AND (s.complete OR p.complete)"""
_STARTER_COLUMNS = format_each("{0}.sp_id AS {0}_sp_id", SIDES)
UPCOMING_GAME_FORECAST = f"""
WITH {FEATURES}, {MATCHUPS}, {OUTLIER_FILTER_CTES}, {MODELS},
{_forecast_ctes(_UPCOMING_SIDES, trained_scale, f'{_STARTER_COLUMNS}, {_PREDICTION_COLUMNS}')}
SELECT * FROM forecasts"""

_FEATURE_JOINS = " ".join(
    f"LEFT JOIN {family.name} {side}_{family.name} "
    f"ON {side}_{family.name}.team = {side} AND {side}_{family.name}.game_id = e.game_id"
    for family in FAMILIES
    for side in SIDES
)
_MISSING_SIDE_COLUMNS = format_each(
    "CASE WHEN home_{0.name}.team IS NULL AND away_{0.name}.team IS NULL THEN 'both' "
    "WHEN home_{0.name}.team IS NULL THEN 'home' "
    "WHEN away_{0.name}.team IS NULL THEN 'away' END AS lacks_{0.name}",
    FAMILIES,
)
FORECAST_SKIPS = f"""
WITH {FEATURES}, {MATCHUPS}
SELECT game_id, slate_date, home, away,
       CASE WHEN home IS NULL THEN 'no_document'
            WHEN lacks_attack IS NOT NULL THEN 'no_attack_row' ELSE 'no_defence_row' END AS reason,
       if(home IS NULL, NULL, coalesce(lacks_attack, lacks_defence)) AS lacking
FROM (SELECT e.game_id, e.slate_date, home, away, {_MISSING_SIDE_COLUMNS}
      FROM (SELECT game_id, min(slate_date) AS slate_date FROM eligible GROUP BY game_id) e
      LEFT JOIN newest USING (game_id) {_FEATURE_JOINS})
WHERE coalesce(lacks_attack, lacks_defence) IS NOT NULL"""

FORECAST_ACCURACY = f"""
SELECT date_trunc('month', slate_date)::date AS month, count(*) AS games,
       count(*) FILTER (winner >= 0) AS home_picks, count(*) FILTER (winner < 0) AS away_picks,
       count(*) - count(winner) AS no_picks, count(winner) FILTER (real_winner != 0) AS decided,
       count(*) FILTER (winner >= 0 AND real_winner > 0 OR winner < 0 AND real_winner < 0)
           AS correct,
       correct / nullif(decided, 0) AS accuracy,
       sum((home_pred_score - home_runs) ** 2 + (away_pred_score - away_runs) ** 2)
           / (2 * count(*)) AS score_mse,
       sum((home_pred_loss - home_runs_allowed) ** 2 + (away_pred_loss - away_runs_allowed) ** 2)
           / (2 * count(*)) AS loss_mse
FROM ({PREDICT_WINNERS_BACKFILL}) GROUP BY month"""

FORECAST_CALIBRATION = f"""
WITH {_SLATES}, {MODELS}, {_forecast_ctes(_SIDES_WITH_LATEST_MODELS)}, {_FORM_BASELINE_CTES}
SELECT method, least(floor((winner + 1e-9) * 10), 9)::int AS bucket, count(*) AS games,
       count(*) FILTER (real_winner > 0) AS home_wins, count(*) FILTER (real_winner = 0) AS ties,
       home_wins / nullif(count(*) - ties, 0) AS home_win_share,
       avg(winner) AS mean_winner, avg(real_winner) AS mean_real_winner
FROM (SELECT unnest(['network', 'form']) AS method, unnest([n.winner, f.winner]) AS winner,
             unnest([n.real_winner, f.real_winner]) AS real_winner
      FROM forecasts n JOIN by_form f USING (game_id)
      WHERE n.winner IS NOT NULL AND f.winner IS NOT NULL)
GROUP BY method, bucket"""

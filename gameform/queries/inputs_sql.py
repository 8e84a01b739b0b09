"""Common table expressions shared by the DuckDB versions of the queries.

They favour the most direct SQL definition and are not optimised for scale.
"""

from collections.abc import Iterable

from gameform.schema import (
    ATTACK,
    BATTING,
    DEFENCE,
    FAMILIES,
    PITCHING,
    SIDES,
    STATS,
    Family,
)


def format_each(template: str, items: Iterable[object], separator: str = ", ") -> str:
    """Format the template with each item as `{0}` and join the results."""
    return separator.join(template.format(item) for item in items)


def union_per_family(template: str) -> str:
    """Build a UNION ALL of the query template, formatted with each feature family as `{0}`."""
    return format_each(f"({template})", FAMILIES, " UNION ALL ")


def parse_number(expr: str) -> str:
    """Build SQL that parses a string as a finite number, returning null if it is invalid."""
    return f"""CASE
        WHEN regexp_full_match({expr}, ' *[+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)? *')
        AND isfinite(try_cast(trim({expr}) AS double)) THEN try_cast(trim({expr}) AS double) END"""


def parse_date(expr: str) -> str:
    """Build SQL that parses a YYYY-MM-DD or MM/DD/YYYY date, returning null if it is invalid."""
    return f"""CASE
        WHEN regexp_full_match({expr}, '\\d{{4}}-\\d\\d-\\d\\d')
            THEN try_strptime({expr}, '%Y-%m-%d')
        WHEN regexp_full_match({expr}, '\\d\\d/\\d\\d/\\d{{4}}')
            THEN try_strptime({expr}, '%m/%d/%Y')
        END::date"""


def utc_day(timestamp: str) -> str:
    """Build SQL that converts a timestamp to its UTC date."""
    return f"make_timestamp(epoch_us({timestamp}))::date"


def pythagorean(scored: str, allowed: str) -> str:
    """Build SQL for the Pythagorean win expectation from runs scored and allowed."""
    return f"""CASE WHEN {scored} >= 0 AND {allowed} >= 0 AND {scored} + {allowed} > 0
        THEN pow({scored}, 1.83) / (pow({scored}, 1.83) + pow({allowed}, 1.83)) END"""


def snap_to_zero(expr: str) -> str:
    """Build SQL that replaces near-zero values with zero to remove floating-point noise."""
    return f"CASE WHEN abs({expr}) < 1e-9 THEN 0 ELSE {expr} END"


def deduplicate_games_sql(table: str, order_by: str = "row_id") -> str:
    """Build SQL that keeps the first row per team-game, excluding null game IDs and dates."""
    return f"""SELECT * FROM {table} WHERE game_id IS NOT NULL AND game_date IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY team, game_id ORDER BY {order_by}) = 1"""


def rolling_means_sql(table: str, keys: str, stats: Iterable[str]) -> str:
    """Build SQL for each game's sequence number and five-game rolling means, including itself."""
    means = format_each(
        "CASE WHEN count({0}) FILTER (isfinite({0}::double)) OVER five = 5 "
        "THEN avg({0}) FILTER (isfinite({0}::double)) OVER five END AS {0}_avg",
        stats,
    )
    return f"""SELECT *, {format_each('{0}_avg IS NOT NULL', stats, ' AND ')} AS complete FROM (
        SELECT team, game_id, game_date, sp_id, {means},
               row_number() OVER series AS game_no, lead(game_date) OVER series AS next_date,
               rank() OVER (PARTITION BY {keys} ORDER BY game_date) - 1 AS earlier_games
        FROM {table}
        WINDOW series AS (PARTITION BY {keys} ORDER BY game_date, game_id),
               five AS (PARTITION BY {keys} ORDER BY game_date, game_id ROWS 4 PRECEDING))"""


def feature_ctes(table: str, prefix: str = "") -> str:
    """Build the `<prefix>attack` and `<prefix>defence` CTEs and their rolling-mean inputs."""

    def pregame_features_sql(means_cte: str, keys: str, family: Family) -> str:
        return f"""SELECT g.team, g.game_id, g.game_date, g.sp_id, {format_each('past.{0}', family.means)},
                g.{family.target}::double AS label
            FROM {prefix}{means_cte} own JOIN {prefix}{means_cte} past USING ({keys})
            JOIN {table} g ON g.team = own.team AND g.game_id = own.game_id
            WHERE past.game_no = own.earlier_games AND past.complete
                AND g.sp_id IS NOT NULL AND isfinite(g.{family.target}::double)"""

    return f"""
    {prefix}batting AS MATERIALIZED ({rolling_means_sql(table, 'team', BATTING)}),
    {prefix}pitching AS MATERIALIZED ({rolling_means_sql(table, 'team', PITCHING)}),
    {prefix}starts AS MATERIALIZED ({rolling_means_sql(table, 'team, sp_id', PITCHING)}),
    {prefix}attack AS MATERIALIZED ({pregame_features_sql('batting', 'team', ATTACK)}),
    {prefix}defence AS MATERIALIZED (
        SELECT team, game_id, game_date, sp_id, form_source, {format_each('{0}', DEFENCE.measures)} FROM (
            SELECT *, 'starter' AS form_source FROM ({pregame_features_sql('starts', 'team, sp_id', DEFENCE)})
            UNION ALL SELECT *, 'team' FROM ({pregame_features_sql('pitching', 'team', DEFENCE)}))
        QUALIFY row_number() OVER (PARTITION BY team, game_id ORDER BY form_source) = 1)"""


def fence_bounds_sql(source: str, column: str) -> str:
    """Build a single-row query for a column's 5th and 95th percentiles and outlier bounds."""
    return f"""SELECT *, lo - 1.5 * (hi - lo) AS lower_bound, hi + 1.5 * (hi - lo) AS upper_bound
        FROM (SELECT count(*) AS rows_in, quantile_cont({column}, 0.05) AS lo,
                     quantile_cont({column}, 0.95) AS hi FROM {source})"""


def _outlier_filter_ctes(family: Family) -> str:
    """Build the CTEs that remove outliers from the training rows one column at a time.

    `<family>_<n>` holds the rows remaining after step n, `<family>_clean` the final result, and
    `<family>_range` the minimum and maximum of each feature in that result.
    """
    name = family.name
    steps = [
        f"""{name}_fence_{step} AS MATERIALIZED ({fence_bounds_sql(f'{name}_{step - 1}', column)}),
        {name}_{step} AS MATERIALIZED (SELECT r.* FROM {name}_{step - 1} r JOIN {name}_fence_{step}
            ON {column} BETWEEN lower_bound - 1e-9 AND upper_bound + 1e-9)"""
        for step, column in enumerate(family.measures, 1)
    ]
    min_max_exprs = format_each(
        "min({0}) AS min_{0}, max({0}) AS max_{0}", family.means
    )
    return f"""{name}_0 AS MATERIALIZED (FROM {name} WHERE game_date < DATE '2023-01-01'),
        {', '.join(steps)}, {name}_clean AS (FROM {name}_{len(steps)}),
        {name}_range AS MATERIALIZED (SELECT {min_max_exprs} FROM {name}_clean)"""


def trained_scale(family: Family) -> str:
    """Build a SQL list of a family's features, min-max scaled using the training range."""
    scaled_exprs = format_each(
        "(SELECT if(max_{0} - min_{0} < 1e-9, 0, 1 / (max_{0} - min_{0})) "
        f"FROM {family.name}_range) * ({{0}} - (SELECT min_{{0}} FROM {family.name}_range))",
        family.means,
    )
    return f"[{scaled_exprs}]"


def scored(name: str, input_query: str, num_layers: int = 6) -> str:
    """Build the CTE `name`, adding a `prediction` from each row's `model_id` and features `x`."""
    activations = f"{name}_rows"
    for layer in range(1, num_layers + 1):
        output = "bias + list_dot_product(x, weights)"
        activations = f"""(SELECT n, model_id,
                list({output if layer == num_layers else f'greatest({output}, 0)'} ORDER BY unit) AS x
            FROM {activations} JOIN units USING (model_id) WHERE layer = {layer} GROUP BY ALL)"""
    return f"""{name}_rows AS MATERIALIZED (SELECT *, row_number() OVER () AS n FROM ({input_query})),
        {name} AS MATERIALIZED (SELECT r.* EXCLUDE (n, x), s.x[1] AS prediction
            FROM {name}_rows r JOIN {activations} s USING (n))"""


GAMES = f"games AS MATERIALIZED ({deduplicate_games_sql('box_score')})"
FEATURES = f"{GAMES}, {feature_ctes('games')}"
OUTLIER_FILTER_CTES = f"{_outlier_filter_ctes(ATTACK)}, {_outlier_filter_ctes(DEFENCE)}"

_TEAM_CODES = format_each(
    "CASE WHEN json_type(body, '$.teamInfo.{0}.abbreviation') = 'VARCHAR' "
    "THEN nullif(json_extract_string(body, '$.teamInfo.{0}.abbreviation'), '') END AS {0}, "
    "CASE WHEN json_type(body, '$.{0}.sp_id') IN ('BIGINT', 'UBIGINT') "
    "THEN try_cast(json_extract_string(body, '$.{0}.sp_id') AS bigint) END AS {0}_sp_id",
    SIDES,
)
DOCUMENTS = f"""
    objects AS MATERIALIZED (
        FROM (SELECT *, CASE WHEN json_valid(doc) THEN doc::json END AS body FROM boxscore_raw)
        WHERE json_type(body) = 'OBJECT'),
    named AS MATERIALIZED (SELECT *, {_TEAM_CODES} FROM objects),
    usable AS (FROM named WHERE home != away),
    newest AS (FROM usable QUALIFY row_number() OVER (
        PARTITION BY game_id ORDER BY fetched_at DESC, fetch_id DESC) = 1)
"""

_STAT_PATHS = [f"$.batting.{stat}" for stat in BATTING] + [
    f"$.pitching.{stat.removesuffix('_p')}" for stat in PITCHING
]
_STAT_VALUES = ", ".join(
    f"{parse_number(f'texts[{index}]')} AS {stat}"
    for index, stat in enumerate(STATS, 1)
)
_SIDE_ROWS = format_each(
    "SELECT *, '{0}' AS side, {0} AS team, {0}_sp_id AS sp_id, "
    f"json_extract_string(json_extract(body, '$.{{0}}'), {_STAT_PATHS}) AS texts FROM usable",
    SIDES,
    " UNION ALL ",
)
FLATTENED = f"""flattened AS MATERIALIZED (
    SELECT fetch_id, side, team, game_id, {parse_date('game_date')} AS game_date, sp_id,
           {_STAT_VALUES}
    FROM ({_SIDE_ROWS}))"""

ELIGIBLE = """eligible AS (SELECT DISTINCT game_id, game_date AS slate_date FROM game_schedule
    WHERE game_type = 'R' AND status = 'Final')"""
MATCHUPS = f"""{DOCUMENTS}, {ELIGIBLE}, matchups AS MATERIALIZED (
    SELECT game_id, slate_date, fetch_id, home, away FROM eligible JOIN newest USING (game_id))"""

MODELS = """
    latest AS (
        SELECT model_name, model_id, inserted_time,
               count(*) OVER (PARTITION BY model_name) AS versions
        FROM model_registry
        QUALIFY row_number() OVER (
            PARTITION BY model_name ORDER BY inserted_time DESC, model_id DESC) = 1),
    stored_layers AS (
        SELECT model_id, generate_subscripts(layers, 1) AS layer, unnest(layers, max_depth := 2)
        FROM model_files),
    kernel_rows AS (
        SELECT model_id, layer, generate_subscripts(kernel, 1) AS i, unnest(kernel) AS entries
        FROM stored_layers),
    units AS MATERIALIZED (
        SELECT model_id, layer, unit, bias::double AS bias, list(w::double ORDER BY i) AS weights
        FROM (SELECT model_id, layer, generate_subscripts(bias, 1) AS unit, unnest(bias) AS bias
              FROM stored_layers)
        JOIN (SELECT model_id, layer, i, generate_subscripts(entries, 1) AS unit,
                     unnest(entries) AS w FROM kernel_rows) USING (model_id, layer, unit)
        GROUP BY ALL),
    shapes AS (
        SELECT model_id, arg_min(inputs, layer) AS inputs, sum(parameters) AS parameters,
               bool_and(fits) AND arg_max(width, layer) = 1 AS fits
        FROM (SELECT model_id, layer, len(kernel) AS inputs, len(bias) AS width,
                     len(flatten(kernel)) + len(bias) AS parameters,
                     len(list_filter(kernel, lambda entries: len(entries) != len(bias))) = 0
                     AND len(kernel) = lag(len(bias), 1, len(kernel))
                         OVER (PARTITION BY model_id ORDER BY layer) AS fits
              FROM stored_layers)
        GROUP BY model_id),
    audit AS (
        SELECT model_id, coalesce(r.model_name, f.model_name) AS model_name,
               if(f.model_name IS NULL, NULL, coalesce(inputs, 0))::int AS inputs,
               if(f.model_name IS NULL, NULL, coalesce(parameters, 0))::bigint AS parameters,
               CASE WHEN f.model_name IS NULL THEN 'no_file'
                    WHEN r.model_name IS NULL THEN 'unregistered'
                    WHEN fits AND (r.model_name, shapes.inputs) IN (('att', 15), ('def', 17))
                        THEN 'ok'
                    ELSE 'bad_shape' END AS state
        FROM model_registry r FULL JOIN model_files f USING (model_id)
        LEFT JOIN shapes USING (model_id))"""

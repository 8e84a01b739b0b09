"""DuckDB SQL equivalents of the training data queries."""

from gameform.queries.inputs_sql import (
    FEATURES,
    OUTLIER_FILTER_CTES,
    format_each,
    fence_bounds_sql,
    union_per_family,
    snap_to_zero,
)
from gameform.schema import ATTACK, DEFENCE, FAMILIES, Family

_BOUNDS = format_each(snap_to_zero("{0}") + " AS {0}", ("lower_bound", "upper_bound"))


def _training_set_sql(family: Family) -> str:
    scaled_exprs = format_each(
        "if({0}_avg - min({0}_avg) OVER () < 1e-9, 0, ({0}_avg - min({0}_avg) OVER ()) "
        "/ (max({0}_avg) OVER () - min({0}_avg) OVER ())) AS {0}_scaled",
        family.stats,
    )
    return f"""WITH {FEATURES}, {OUTLIER_FILTER_CTES}
        SELECT team, game_id, game_date, {scaled_exprs}, label FROM {family.name}_clean"""


def _values(suffix: str) -> str:
    """Build SQL that unpivots the `<family><suffix>` tables to one row per feature or label."""
    return " UNION ALL ".join(
        f"""SELECT '{family.name}' AS family, team, game_id, game_date, label,
                   unnest({list(family.measures)}) AS feature,
                   unnest([{format_each('{0}', family.measures)}]) AS value
            FROM {family.name}{suffix}""" for family in FAMILIES
    )


ATTACK_TRAINING_SET = _training_set_sql(ATTACK)

DEFENCE_TRAINING_SET = _training_set_sql(DEFENCE)

FENCE_BOUNDS = f"WITH {FEATURES}, {OUTLIER_FILTER_CTES} " + " UNION ALL ".join(
    f"""SELECT '{family.name}' AS family, {step} AS step, '{column}' AS feature, rows_in, lo, hi,
               {_BOUNDS}, rows_in - (SELECT count(*) FROM {family.name}_{step}) AS removed
        FROM {family.name}_fence_{step} WHERE rows_in > 0"""
    for family in FAMILIES
    for step, column in enumerate(family.measures, 1)
)

FENCE_ONE_PASS = f"""
WITH {FEATURES}, measured AS (FROM ({_values('')}) WHERE game_date < DATE '2023-01-01')
SELECT family, team, game_id, feature, value, {_BOUNDS}
FROM measured m
JOIN LATERAL ({fence_bounds_sql('measured WHERE family = m.family AND feature = m.feature', 'value')})
    ON value NOT BETWEEN lower_bound - 1e-9 AND upper_bound + 1e-9"""

DESCRIBE_FEATURES = f"""
WITH {FEATURES}, {OUTLIER_FILTER_CTES}
SELECT family, stage, feature, count(*) AS n, avg(value) AS mean,
       {snap_to_zero('stddev_samp(value)')} AS std, min(value) AS min_value,
       quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50,
       quantile_cont(value, 0.75) AS p75, max(value) AS max_value
FROM (SELECT *, 'before' AS stage FROM ({_values('_0')})
      UNION ALL SELECT *, 'after' FROM ({_values('_clean')}))
GROUP BY family, stage, feature"""

LABEL_CORRELATION = f"""
WITH {FEATURES}, {OUTLIER_FILTER_CTES}
SELECT family, feature, count(*) AS n,
       CASE WHEN max(value) - min(value) >= 1e-9 AND max(label) - min(label) >= 1e-9
            THEN corr(value, label) END AS correlation
FROM ({_values('_clean')}) GROUP BY family, feature"""

SCALER_RANGES = f"""
WITH {FEATURES}, {OUTLIER_FILTER_CTES}
SELECT family, feature, min_value, max_value, count(value) AS later_rows,
       count(*) FILTER (value < min_value - 1e-9) AS below,
       count(*) FILTER (value > max_value + 1e-9) AS above
FROM (SELECT family, feature, min(value) AS min_value, max(value) AS max_value
      FROM ({_values('_clean')}) WHERE feature != 'label' GROUP BY ALL)
LEFT JOIN (FROM ({_values('')}) WHERE game_date >= DATE '2023-01-01') USING (family, feature)
GROUP BY ALL"""

DATASET_COUNTS = f"WITH {FEATURES}, {OUTLIER_FILTER_CTES} " + union_per_family("""
SELECT '{0.name}' AS family, (SELECT count(*) FROM {0.name}) AS feature_rows,
       (SELECT count(*) FROM {0.name}_0) AS before_cutoff, count(*) AS fenced_rows,
       count(*) * 3 // 4 AS train_rows, (count(*) + 3) // 4 AS test_rows,
       train_rows // 32 AS train_steps, (test_rows + 31) // 32 AS validation_steps,
       (SELECT count(*) FROM model_registry WHERE model_name = '{0.model_name}') AS model_versions
FROM {0.name}_clean""")

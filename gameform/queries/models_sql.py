"""DuckDB SQL equivalents of the queries on stored models."""

from gameform.queries.inputs_sql import (
    FEATURES,
    OUTLIER_FILTER_CTES,
    MODELS,
    scored,
    trained_scale,
)
from gameform.schema import FAMILIES

# All feature rows, each with its model name and scaled feature vector.
INPUTS = "inputs AS MATERIALIZED ({})".format(
    " UNION ALL ".join(
        f"""SELECT '{family.name}' AS family, '{family.model_name}' AS model_name, team, game_id,
                   game_date, label, {trained_scale(family)} AS x FROM {family.name}"""
        for family in FAMILIES
    )
)

LATEST_MODEL = f"WITH {MODELS} SELECT * FROM latest"

MODEL_REGISTRY_AUDIT = f"WITH {MODELS} SELECT * FROM audit"

MODEL_SAVE_LOAD = f"""
WITH {MODELS}
SELECT model_id, layer::int - 1 AS layer, unit::int - 1 AS unit, model_name, inserted_time,
       len(weights)::int AS inputs, bias, list_sum(weights) AS weight_sum,
       list_sum(list_transform(weights, lambda weight, i: weight * i)) AS position_sum
FROM units JOIN model_registry USING (model_id)"""

BATCH_PREDICT = f"""
WITH {FEATURES}, {OUTLIER_FILTER_CTES}, {MODELS}, {INPUTS},
{scored('predicted', 'FROM inputs JOIN latest USING (model_name)')}
SELECT family, team, game_id, game_date, model_id, label, prediction FROM predicted"""

_LATER_ROWS = """SELECT model_id, label, x FROM inputs JOIN audit USING (model_name)
    WHERE state = 'ok' AND game_date >= DATE '2023-01-01'"""
EVALUATE_MODEL_VERSIONS = f"""
WITH {FEATURES}, {OUTLIER_FILTER_CTES}, {MODELS}, {INPUTS}, {scored('predicted', _LATER_ROWS)}
SELECT model_id, model_name, inserted_time, model_id IN (SELECT model_id FROM latest) AS is_latest,
       count(label) AS n, avg((prediction - label) ** 2) AS mse,
       avg(prediction) AS mean_prediction, avg(label) AS mean_label
FROM model_registry LEFT JOIN predicted USING (model_id)
WHERE model_id IN (SELECT model_id FROM audit WHERE state = 'ok')
GROUP BY model_id, model_name, inserted_time"""

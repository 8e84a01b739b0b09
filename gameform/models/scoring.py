"""Model inference with stored networks, using Arrow batches and double precision."""

from collections.abc import Iterable, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gameform.models.network import Network
from gameform.operators.frames import union_all

# Maximum number of weights broadcast per scoring step (256 MB of doubles).
MAX_BROADCAST_WEIGHTS = 32_000_000


def prediction(spark: SparkSession, network: Network, features: str) -> Column:
    """Return the prediction for the `features` array, or null if it is null or contains a null."""
    return _predict_by_id(spark, {"": network}, "''", features)


def predict_with_ablation(
    spark: SparkSession,
    network: Network,
    features: str,
    baselines: Sequence[float | None],
) -> Column:
    """Return an array of predictions, each with one feature replaced by its baseline value.

    Each row is sent to Python once, regardless of the number of features. The `features` array may
    contain nulls but must not be null itself.
    """
    _check_broadcast_size([network])
    broadcast_model = spark.sparkContext.broadcast((network.widths, network.weights))
    baseline_values = np.array(baselines, np.float64)

    @F.arrow_udf("array<double>")
    def predict(batch: pa.Array) -> pa.Array:
        widths, weights = broadcast_model.value
        model = Network(widths, weights.astype(np.float64))
        values = (
            batch.flatten()
            .to_numpy(zero_copy_only=False)
            .reshape(len(batch), widths[0])
        )
        masks = np.eye(widths[0], dtype=bool)
        outputs = np.column_stack(
            [model.predict(np.where(mask, baseline_values, values)) for mask in masks]
        )
        offsets = np.arange(len(batch) + 1, dtype=np.int32) * widths[0]
        return pa.ListArray.from_arrays(
            offsets, pa.array(outputs.ravel(), from_pandas=True)
        )

    return predict(F.expr(features))


def score_by_id(
    df: DataFrame,
    model_groups: Iterable[Mapping[str, Network]],
    model_id: str,
    features: str,
    output_col: str,
) -> DataFrame:
    """Score each row with the network named by its `model_id`, dropping rows with no match."""
    return union_all(
        df.where(F.expr(model_id).isin(list(networks))).withColumn(
            output_col, _predict_by_id(df.sparkSession, networks, model_id, features)
        )
        for networks in model_groups
    )


def group_for_broadcast(
    sizes: Mapping[str, int], limit: int = MAX_BROADCAST_WEIGHTS
) -> list[list[str]]:
    """Split networks into groups small enough to broadcast, based on their weight counts."""
    groups, remaining_capacity = [[]], limit
    for name, size in sorted(sizes.items()):
        if size > remaining_capacity and groups[-1]:
            groups.append([])
            remaining_capacity = limit
        groups[-1].append(name)
        remaining_capacity -= size
    return groups


def _check_broadcast_size(networks: Iterable[Network]) -> None:
    if sum(network.weights.size for network in networks) > MAX_BROADCAST_WEIGHTS:
        raise ValueError(
            f"cannot broadcast more than {MAX_BROADCAST_WEIGHTS} weights at once"
        )


def _predict_by_id(
    spark: SparkSession, networks: Mapping[str, Network], model_id: str, features: str
) -> Column:
    _check_broadcast_size(networks.values())
    broadcast_models = spark.sparkContext.broadcast(
        {name: (network.widths, network.weights) for name, network in networks.items()}
    )

    @F.arrow_udf("double")
    def predict(model_ids: pa.Array, batch: pa.Array) -> pa.Array:
        outputs = np.full(len(batch), np.nan)
        for name in broadcast_models.value.keys() & pc.unique(model_ids).to_pylist():
            widths, weights = broadcast_models.value[name]
            network = Network(widths, weights.astype(np.float64))
            row_indices = pc.indices_nonzero(
                pc.and_(pc.equal(model_ids, name), batch.is_valid())
            )
            values = batch.take(row_indices).flatten().to_numpy(zero_copy_only=False)
            outputs[row_indices] = network.predict(
                values.reshape(len(row_indices), widths[0])
            )
        return pa.array(outputs, from_pandas=True)

    return predict(F.expr(model_id), F.expr(features))

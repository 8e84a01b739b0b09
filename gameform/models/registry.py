"""Model registry backed by a table of registered versions and a table of their weights.

Weights are written before the version is registered, so a run that fails in between leaves an
unregistered file and the latest version unchanged. Versions are never overwritten or deleted.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import astuple, dataclass
from datetime import UTC, datetime, timedelta
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gameform.models.network import Network
from gameform.models.scoring import MAX_BROADCAST_WEIGHTS, group_for_broadcast
from gameform.operators.frames import aggregate, create_small_dataframe, union_all
from gameform.operators.scaling import Scaler
from gameform.schema import FAMILIES, Family, to_ddl
from gameform.sources.feeds import MODEL_FILES, MODEL_VERSIONS, Feeds
from gameform.sources.table import Table

VERSION_COLUMNS = MODEL_VERSIONS.columns | {
    "parent_id": "string",
    "data_rows": "bigint",
    "test_mse": "double",
}
RANGE_COLUMNS = {
    "features": "array<string>",
    "lows": "array<double>",
    "highs": "array<double>",
}
FILE_COLUMNS = MODEL_FILES.columns | {
    "layers": "array<struct<kernel: array<array<double>>, bias: array<double>>>",
    **RANGE_COLUMNS,
}


class ModelUnavailable(LookupError):
    """Raised when a version is unregistered, is missing its file, or has invalid weights."""


@dataclass(frozen=True)
class Model:
    """A model version's id and network, with its feature names and training ranges.

    A version imported from an external registry has no `scaler` and takes its inputs by position.
    """

    model_id: str
    network: Network
    scaler: Scaler | None = None

    @classmethod
    def new(cls, network: Network, scaler: Scaler) -> "Model":
        """Create a model with a new unique id."""
        return cls(uuid4().hex, network, scaler)

    def taking(self, features: Sequence[str]) -> "Model":
        """Validate `features` and return the model with its inputs reordered to match."""
        if self.network.widths[0] != len(features):
            raise ModelUnavailable(
                f"version {self.model_id!r} takes {self.network.widths[0]} inputs, "
                f"but there are {len(features)} features"
            )
        if self.scaler is None:
            return self
        if unknown := set(features) - set(self.scaler.features):
            raise ModelUnavailable(
                f"version {self.model_id!r} does not take {sorted(unknown)}"
            )
        order = list(map(self.scaler.features.index, features))
        network = Network(self.network.widths, self.network.weights.copy())
        kernel, _ = network.layers()[0]
        kernel[:] = kernel[order]
        reordered = (
            tuple(field[index] for index in order) for field in astuple(self.scaler)
        )
        return Model(self.model_id, network, Scaler(*reordered))


@dataclass(frozen=True)
class Registry:
    """Read-only access to model versions."""

    versions: DataFrame
    files: DataFrame

    @classmethod
    def of_feeds(cls, feeds: Feeds) -> "Registry":
        """Create a registry from the input feeds."""
        return cls(feeds.read(MODEL_VERSIONS), feeds.read(MODEL_FILES))

    def latest(self) -> DataFrame:
        """Return each model name's latest version (ties broken by highest id) and version count."""
        return aggregate(
            self.versions,
            ["model_name"],
            "max(struct(inserted_time, model_id)) AS newest",
            "count(*) AS versions",
        ).select("model_name", "newest.model_id", "newest.inserted_time", "versions")

    def with_weights(self) -> DataFrame:
        """Inner join registered versions to their files, adding `layers` and any feature ranges."""
        return self.versions.join(
            self.files.drop("model_name", "uploaded_at"), "model_id"
        )

    def audit(self) -> DataFrame:
        """Report the network size and validation state of every model id in either table."""
        input_count_cases = " ".join(
            f"WHEN '{family.model_name}' THEN {len(family.stats)}"
            for family in FAMILIES
        )
        return (
            self.versions.selectExpr("model_id", "model_name AS registered_name")
            .join(_summarize_model_shapes(self.files), "model_id", "full")
            .selectExpr("*", "coalesce(registered_name, file_name) AS model_name")
            .selectExpr(
                "model_id",
                "model_name",
                "inputs",
                "parameters",
                f"""CASE WHEN file_name IS NULL THEN 'no_file'
                         WHEN registered_name IS NULL THEN 'unregistered'
                         WHEN layers_fit AND inputs = CASE model_name {input_count_cases} END THEN 'ok'
                         ELSE 'bad_shape' END AS state""",
            )
        )

    def usable(self) -> DataFrame:
        """Return the versions that pass the audit."""
        return self.versions.join(
            self.audit().filter("state = 'ok'"), "model_id", "left_semi"
        )

    def load_stored(self, model_ids: Iterable[str]) -> DataFrame:
        """Return the `with_weights` rows for `model_ids` without validating layer shapes."""
        requested_ids = set(model_ids)
        matched_df = self.with_weights().filter(F.col("model_id").isin(requested_ids))
        if missing_ids := requested_ids - {
            row.model_id for row in matched_df.select("model_id").collect()
        }:
            raise ModelUnavailable(
                f"versions {sorted(missing_ids)} are not registered or have no file"
            )
        return matched_df

    def load(self, model_id: str) -> Model:
        """Load a version by id. Its layers must form a single-output network."""
        matches = self.with_weights().filter(F.col("model_id") == model_id).toArrow()
        if not len(matches):
            raise ModelUnavailable(
                f"version {model_id!r} is not registered or has no file"
            )
        (record,) = matches.to_struct_array()
        ranges = [record[name].as_py() for name in RANGE_COLUMNS if name in record]
        scaler = Scaler(*map(tuple, ranges)) if any(ranges) else None
        return Model(model_id, _to_network(model_id, record["layers"]), scaler)

    def load_newest(self, model_name: str) -> Model:
        """Load the latest version of `model_name`."""
        versions_df = self.versions.filter(F.col("model_name") == model_name)
        latest = (
            versions_df.orderBy(F.desc("inserted_time"), F.desc("model_id"))
            .select("model_id")
            .take(1)
        )
        if not latest:
            raise ModelUnavailable(f"no version of {model_name!r} is registered")
        return self.load(latest[0].model_id)

    def load_for(self, family: Family) -> Model:
        """Load a family's latest model, which must match its features and have finite weights."""
        model = self.load_newest(family.model_name).taking(family.means)
        if not np.isfinite(model.network.weights).all():
            raise ModelUnavailable(
                f"version {model.model_id!r} has weights that are not numbers"
            )
        return model

    def load_in_lots(
        self, model_ids: Iterable[str], lot_weights: int = MAX_BROADCAST_WEIGHTS
    ) -> Iterator[dict[str, Network]]:
        """Yield networks keyed by model id, in batches small enough to broadcast."""
        files_df = self.files.filter(F.col("model_id").isin(list(model_ids)))
        sizes = dict(
            _summarize_model_shapes(files_df).select("model_id", "parameters").collect()
        )
        for batch_ids in group_for_broadcast(sizes, lot_weights):
            batch = (
                files_df.filter(F.col("model_id").isin(batch_ids))
                .select("model_id", "layers")
                .toArrow()
            )
            ids = batch["model_id"].to_pylist()
            yield dict(zip(ids, map(_to_network, ids, batch["layers"])))


class ModelStore:
    """A writable model registry, stored as two tables under a base path."""

    def __init__(self, spark: SparkSession, base_path: str) -> None:
        self._spark = spark
        self.versions = Table(
            spark, f"{base_path}/versions", VERSION_COLUMNS, ("model_id",)
        )
        self.files = Table(spark, f"{base_path}/files", FILE_COLUMNS, ("model_id",))

    def registry(self) -> Registry:
        """Return a registry of the currently stored versions."""
        return Registry(self.versions.read(), self.files.read())

    def adopt(self, source: Registry) -> None:
        """Import versions and their files from another registry, skipping existing ids."""
        files_df = source.files.join(source.versions, "model_id", "left_semi")
        for table, df in ((self.files, files_df), (self.versions, source.versions)):
            table.insert_absent(
                union_all(
                    [create_small_dataframe(self._spark, [], to_ddl(table.columns)), df]
                )
            )

    def save(
        self,
        model_name: str,
        model: Model,
        *,
        parent_id: str | None = None,
        data_rows: int | None = None,
        test_mse: float | None = None,
    ) -> None:
        """Write a model with its feature names and ranges, then register it.

        Its timestamp is the current time, or just after the latest version's in case of clock skew.
        """
        model_id, network = model.model_id, model.network
        timestamp = self._next_time()
        layers = [
            {"kernel": list(kernel), "bias": bias} for kernel, bias in network.layers()
        ]
        self._append(
            self.files,
            (model_id, model_name, timestamp, layers, *astuple(model.scaler)),
        )
        self._append(
            self.versions,
            (model_id, model_name, timestamp, parent_id, data_rows, test_mse),
        )

    def _append(self, table: Table, row: Sequence) -> None:
        table.append(create_small_dataframe(self._spark, [row], to_ddl(table.columns)))

    def _next_time(self) -> datetime:
        latest_seconds = (
            self.versions.read()
            .selectExpr("max(unix_seconds(inserted_time))")
            .first()[0]
        )
        min_timestamp = datetime.fromtimestamp(latest_seconds or 0, UTC) + timedelta(
            seconds=1
        )
        return max(datetime.now(UTC), min_timestamp)


def _array_length(array_expr: str) -> str:
    return f"coalesce(array_size({array_expr}), 0)"


def _summarize_model_shapes(files_df: DataFrame) -> DataFrame:
    """Return each file's input width, parameter count, and whether its layer shapes are valid."""
    num_units = _array_length("layer.bias")
    num_weights = f"aggregate(coalesce(layer.kernel, array()), 0L, (m, row) -> m + {_array_length('row')})"
    shapes_match = (
        f"forall(layer.kernel, row -> {_array_length('row')} = {num_units}) AND "
        f"(i = 0 OR {_array_length('layer.kernel')} = {_array_length('get(layers, i - 1).bias')})"
    )
    return files_df.selectExpr(
        "model_id",
        "model_name AS file_name",
        f"{_array_length('get(layers, 0).kernel')} AS inputs",
        f"aggregate(layers, 0L, (n, layer) -> n + {num_units} + {num_weights}) AS parameters",
        f"forall(transform(layers, (layer, i) -> {shapes_match}), fit -> fit) "
        f"AND {_array_length('try_element_at(layers, -1).bias')} = 1 AS layers_fit",
    )


def _to_network(model_id: str, layers: pa.ListScalar) -> Network:
    """Deserialize stored layers into a single-output network."""
    try:
        blocks = list(map(_to_weight_matrix, layers))
        widths = (len(blocks[0]) - 1, *(block.shape[1] for block in blocks))
    except (AttributeError, LookupError, TypeError, ValueError) as error:
        raise ModelUnavailable(
            f"version {model_id!r} has missing or ragged layers"
        ) from error
    if widths != (*(len(block) - 1 for block in blocks), 1):
        raise ModelUnavailable(
            f"version {model_id!r} has layers that do not fit together"
        )
    return Network(widths, np.concatenate([block.ravel() for block in blocks]))


def _to_weight_matrix(layer: pa.StructScalar) -> np.ndarray:
    kernel_rows = layer["kernel"].values.to_numpy(zero_copy_only=False)
    return np.vstack([*kernel_rows, layer["bias"].values])

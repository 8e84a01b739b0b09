"""Definitions of the warehouse tables that the jobs maintain under one root folder."""

from pyspark.sql import DataFrame, SparkSession

from gameform.models.registry import ModelStore
from gameform.operators.batch import Reader
from gameform.schema import (
    FAMILIES,
    GAME_KEY,
    STATS,
    Columns,
    Family,
    mean_column_names,
)
from gameform.sources.backlog import Backlog
from gameform.sources.feeds import BOX_SCORE, FETCHES
from gameform.sources.layouts import (
    BUCKETS,
    FLAT,
    KeyBucketLayout,
    MonthlyLayout,
    HashBucketLayout,
    Layout,
)
from gameform.sources.scratch import scratch_folder
from gameform.sources.table import Table


def _double_columns(*names: str) -> Columns:
    return dict.fromkeys(names, "double")


ARCHIVE = {
    "home_name": "string",
    "game_id": "bigint",
    "game_date": "date",
    "fetch_id": "bigint",
    "doc": "string",
    "fetched_at": "timestamp",
}
LATEST_DOCUMENTS = {
    "game_id": "bigint",
    "fetch_id": "bigint",
    "fetched_at": "timestamp",
    "doc": "string",
    "first_fetch_id": "bigint",
    "fetches": "bigint",
    "versions": "bigint",
}
QUARANTINE = FETCHES.columns | {"reason": "string"}
FETCHED_SIDES = {
    "game_id": "bigint",
    "side": "string",
    "team": "string",
    "fetch_id": "bigint",
    "fetched_at": "timestamp",
    "game_date": "date",
    "sp_id": "bigint",
    **_double_columns(*STATS),
}
# `feed` names the input feed that a row came from.
GAMES = BOX_SCORE.columns | _double_columns(*STATS) | {"feed": "string"}
CURRENT_FORM = {
    "team": "string",
    "games": "bigint",
    "last_game_id": "bigint",
    "last_game_date": "date",
    **_double_columns(*mean_column_names(STATS)),
}
# State for incremental form updates: the most recent games as of a commit of the games table.
FORM_STATE = CURRENT_FORM | {
    "recent": "array<struct<game_date: date, game_id: bigint, stats: array<double>>>",
    "games_commit": "int",
}
DISCOVERED_FEATURES = {
    "family": "string",
    "team": "string",
    "game_id": "bigint",
    "stat": "string",
    "game_date": "date",
    "sp_id": "bigint",
    "form_source": "string",
    **_double_columns("mean", "label"),
}
SCALERS = {
    "family": "string",
    "cutoff": "date",
    "position": "int",
    "feature": "string",
    **_double_columns("min_value", "max_value"),
}
LOSS_CURVES = {
    "model_id": "string",
    "epoch": "int",
    **_double_columns("loss", "val_loss"),
}
FORECASTS = {
    "game_id": "bigint",
    "slate_date": "date",
    "home": "string",
    "away": "string",
    "home_sp_id": "bigint",
    **_double_columns("home_runs", "home_runs_allowed"),
    "away_sp_id": "bigint",
    **_double_columns("away_runs", "away_runs_allowed"),
    **_double_columns("home_pred_score", "home_pred_loss", "home_win_rate"),
    **_double_columns("away_pred_score", "away_pred_loss", "away_win_rate"),
    **_double_columns("winner", "real_winner"),
}
# `stored_day` is the date of the catch-up run that inserted the forecast, if any.
DATED_FORECASTS = FORECASTS | {"stored_day": "date"}


def _feature_columns(family: Family) -> Columns:
    """Return a family's feature schema. `stored_on` is the load date for update-stream rows."""
    return {
        "team": "string",
        "game_id": "bigint",
        "game_date": "date",
        "sp_id": "bigint",
        **({"form_source": "string"} if family.by_starter else {}),
        **_double_columns(*family.measures),
        "stored_on": "date",
    }


class Warehouse:
    """Catalog of all warehouse tables. A table's folder is created on its first write.

    Games and features are partitioned by month. Tables bucketed by team use `buckets` buckets;
    this count must not change for an existing warehouse.
    """

    def __init__(
        self, spark: SparkSession, folder: str, buckets: int = BUCKETS
    ) -> None:
        self.spark = spark
        self.folder = folder
        monthly_layout = MonthlyLayout("game_date")

        self.archive = self._table(
            "archive", ARCHIVE, layout=HashBucketLayout("home_name", buckets)
        )
        self.latest_documents = self._table(
            "latest_documents", LATEST_DOCUMENTS, "game_id"
        )
        self.quarantine = self._table("quarantine", QUARANTINE, "fetch_id")
        self.fetched_sides = self._table(
            "fetched_sides",
            FETCHED_SIDES,
            "fetch_id",
            "side",
            layout=HashBucketLayout("team", buckets),
        )
        self.live_sides = self._table("live_sides", FETCHED_SIDES, "game_id", "side")

        self.games = self._table("games", GAMES, *GAME_KEY, layout=monthly_layout)
        self.features = self._feature_tables("features", monthly_layout)
        self.features_by_key = self._feature_tables(
            "features_by_key", KeyBucketLayout(GAME_KEY)
        )
        self.discovered_features = self._table(
            "discovered_features",
            DISCOVERED_FEATURES,
            "family",
            *GAME_KEY,
            "stat",
            layout=monthly_layout,
        )
        self.current_form = self._table("current_form", CURRENT_FORM, "team")
        self.form_state = self._table("current_form", FORM_STATE, "team")

        self.scalers = self._table("scalers", SCALERS, "family", "cutoff", "position")
        self.models = ModelStore(spark, f"{folder}/models")
        self.loss_curves = self._table("loss_curves", LOSS_CURVES, "model_id", "epoch")
        self.forecasts = self._table("forecasts", FORECASTS, "game_id")
        self.dated_forecasts = self._table("forecasts", DATED_FORECASTS, "game_id")

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in shared scratch space for the lifetime of the application."""
        return cls(spark, scratch_folder(spark, "warehouse"))

    def read_features(self) -> dict[Family, DataFrame]:
        """Read both feature tables, keyed by family."""
        return {family: table.read() for family, table in self.features.items()}

    def feature_readers(self) -> dict[Family, Reader]:
        """Return a function per family that reads the given months of its feature table."""
        return {family: table.read for family, table in self.features.items()}

    def compact(self) -> None:
        """Compact every table that grows with the number of games into a few key-sorted files."""
        document_tables = (self.archive, self.latest_documents, self.quarantine)
        game_tables = (
            self.fetched_sides,
            self.live_sides,
            self.games,
            self.dated_forecasts,
        )
        feature_tables = (*self.features.values(), *self.features_by_key.values())
        for table in (
            *document_tables,
            *game_tables,
            *feature_tables,
            self.discovered_features,
        ):
            table.compact()

    def progress(self, job_name: str) -> str:
        """Return the checkpoint location for an incremental job."""
        return f"{self.folder}/progress/{job_name}"

    def backlog(self, job_name: str, table: Table) -> Backlog:
        """Return the backlog of changes to `table` since the job last finished processing it."""
        return Backlog.of(
            table, self.progress(f"{job_name}_from_{table.path.rpartition('/')[2]}")
        )

    def _feature_tables(self, suffix: str, layout: Layout) -> dict[Family, Table]:
        return {
            family: self._table(
                f"{family.name}_{suffix}",
                _feature_columns(family),
                *GAME_KEY,
                layout=layout,
            )
            for family in FAMILIES
        }

    def _table(
        self, name: str, columns: Columns, *keys: str, layout: Layout = FLAT
    ) -> Table:
        return Table(self.spark, f"{self.folder}/{name}", columns, keys, layout)

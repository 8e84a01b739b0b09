"""Scratch storage for intermediate results in the cluster's shared checkpoint directory."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from gameform.session import get_checkpoint_folder
from gameform.sources.folders import ManagedFolder

_SCOPE: ContextVar[list[ManagedFolder] | None] = ContextVar(
    "scratch_scope", default=None
)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete scratch directories created in the block when it exits, not at application exit.

    DataFrames that read from these directories must not be used after the block.
    """
    created_folders: list[ManagedFolder] = []
    token = _SCOPE.set(created_folders)
    try:
        yield
    finally:
        _SCOPE.reset(token)
        for folder in created_folders:
            folder.discard()


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Return a new path in shared storage, deleted when its scope or the application exits."""
    folder = _create_folder(spark, label)
    scope = _SCOPE.get()
    if scope is None:
        folder.discard_at_exit()
    else:
        scope.append(folder)
    return folder.path


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write `rows` to scratch storage and read them back, to avoid recomputing them on reuse.

    The Parquet copy survives executor loss, supports column pruning, and gives the planner
    accurate size statistics for choosing between a broadcast join and a shuffle join.
    """
    return _write_and_reload(rows, scratch_folder(rows.sparkSession, label))


@contextmanager
def materialized(rows: DataFrame, label: str) -> Iterator[DataFrame]:
    """Materialize `rows` for the duration of a block, without affecting other scratch data."""
    folder = _create_folder(rows.sparkSession, label)
    try:
        yield _write_and_reload(rows, folder.path)
    finally:
        folder.discard()


def observe_metric(
    rows: DataFrame, agg_expr: str
) -> tuple[DataFrame, Callable[[], Any]]:
    """Return the observed DataFrame and a function to get the SQL aggregate after it is written."""
    observation = Observation()
    return (
        rows.observe(observation, F.expr(agg_expr).alias("value")),
        lambda: observation.get["value"],
    )


def _create_folder(spark: SparkSession, label: str) -> ManagedFolder:
    return ManagedFolder(spark, get_checkpoint_folder(spark), f"gameform-{label}")


def _write_and_reload(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(f"{path}/rows")
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{path}/rows")

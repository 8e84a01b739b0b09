"""Stage checkpointing, so an interrupted job can resume from its last completed stage."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from gameform.sources.folders import ManagedFolder, glob
from gameform.sources.scratch import scratch_scope

log = logging.getLogger(__name__)


def load_or_compute_stage(
    spark: SparkSession, folder: str, name: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Load the Parquet table `name` from `folder`, computing it first if it does not exist.

    The table is published atomically. Scratch space used by `compute` is released as soon as the
    table is written.
    """
    output_path = f"{folder}/{name}"
    if glob(spark, output_path):
        log.info("%s: finished by an earlier run", name)
        return spark.read.parquet(output_path)
    staging_dir = ManagedFolder(spark, folder, "_draft")
    try:
        with scratch_scope():
            compute().write.parquet(staging_dir.path)
        staging_dir.publish(output_path)
    finally:
        staging_dir.discard()
    log.info("%s: written to %s", name, output_path)
    return spark.read.parquet(output_path)

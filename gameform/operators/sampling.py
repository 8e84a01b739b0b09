"""Deterministic random splits and shuffles based on a hash of each row's key.

Results are independent of row order, file layout and cluster, and a task retried after an executor
failure samples the same rows.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gameform.operators.frames import aggregate
from gameform.operators.series import max_chunks

SEED = 123456
TEST_FRACTION = 0.25
BATCH_SIZE = 32


def uniform(keys: Sequence[str], *seeds: int | str) -> str:
    """Build SQL for a uniform value in [0, 1) that depends only on the seeds and the key."""
    hash_inputs = ", ".join(map(str, (*seeds, *keys)))
    return f"(shiftrightunsigned(xxhash64({hash_inputs}), 12) / {2**52}D)"


def with_split(
    df: DataFrame,
    keys: Sequence[str],
    test_fraction: float = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Add `split`: 'test' for a random fraction of the keys and 'train' for the rest."""
    is_test = f"{uniform(keys, seed)} < {test_fraction}"
    return df.selectExpr("*", f"IF({is_test}, 'test', 'train') AS split")


def assign_batches(
    df: DataFrame,
    keys: Sequence[str],
    epochs: int,
    shards: int,
    batch_size: int = BATCH_SIZE,
    seed: int = SEED,
) -> DataFrame:
    """Return one row per epoch and key with its `shard` and `batch` (null for a partial batch).

    A window over a whole shard would run in one task. Instead, the shard's random order is split
    into equal ranges, each numbered independently and then offset by the preceding row count.
    """
    chunk_keys = ["epoch", "shard", "stretch"]
    sharded_df = (
        df.selectExpr(*keys, f"explode(sequence(1, {epochs})) AS epoch")
        .selectExpr(
            "*",
            f"int({uniform(keys, seed, 0)} * {shards}) AS shard",
            f"{uniform(keys, seed, 'epoch')} AS draw",
        )
        .selectExpr(
            "*", f"int(draw * {max_chunks(df.sparkSession) // shards + 1}) AS stretch"
        )
    )
    # One row per epoch and chunk, so the size is bounded by configuration, not data volume.
    offsets_df = aggregate(sharded_df, chunk_keys, "count(*) AS n").selectExpr(
        *chunk_keys,
        "sum(n) OVER (PARTITION BY epoch, shard ORDER BY stretch) - n AS rows_before",
        f"sum(n) OVER (PARTITION BY epoch, shard) DIV {batch_size} AS batches",
    )
    window_spec = (
        f"PARTITION BY {', '.join(chunk_keys)} ORDER BY draw, {', '.join(keys)}"
    )
    row_index = f"(rows_before + row_number() OVER ({window_spec}) - 1)"
    return (
        sharded_df.join(F.broadcast(offsets_df), chunk_keys)
        .selectExpr("*", f"{row_index} DIV {batch_size} AS turn")
        .selectExpr("epoch", *keys, "shard", "IF(turn < batches, turn, NULL) AS batch")
    )

"""Distributed prefix sums that avoid shuffling the whole table, or any one key, to a single task."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from gameform.llm.batches import lengths_to_offsets
from gameform.operators.frames import aggregate, create_small_dataframe
from gameform.operators.joins import broadcast_if_small
from gameform.sources.scratch import materialize


def range_partition(rows: DataFrame, sort_cols: Sequence[str]) -> DataFrame:
    """Range-partition the rows by `sort_cols` and sort within each partition.

    The input partition id breaks ties, so even a hot key covering a third of the table can be split
    across tasks. Partition assignment is deterministic across task retries.
    """
    return (
        rows.selectExpr("*", "spark_partition_id() AS _origin")
        .repartitionByRange(*sort_cols, "_origin")
        .drop("_origin")
        .sortWithinPartitions(*sort_cols)
    )


def with_offsets(
    rows: DataFrame, sort_cols: Sequence[str], /, **value_exprs: str
) -> DataFrame:
    """Add a column for each SQL expression in `value_exprs`, summing it over all preceding rows.

    Rows are range-partitioned by `sort_cols` and summed within each partition. Only per-partition
    totals are collected. Sampling the range bounds reads `rows` again, so it should be a plain scan.
    """
    output_cols = list(value_exprs)
    partitioned_df = range_partition(rows, sort_cols).selectExpr(
        "*",
        "spark_partition_id() AS _range",
        *(f"bigint({expr}) AS {name}" for name, expr in value_exprs.items()),
    )

    def compute_local_offsets(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        running_totals = dict.fromkeys(output_cols, 0)
        for batch in batches:
            for name in output_cols:
                offsets = running_totals[name] + lengths_to_offsets(
                    batch[name].to_numpy()
                )
                running_totals[name] = offsets[-1]
                batch = batch.set_column(
                    batch.schema.get_field_index(name), name, offsets[:-1]
                )
            yield batch

    local_offsets_df = materialize(
        partitioned_df.mapInArrow(compute_local_offsets, partitioned_df.schema),
        "offsets",
    )
    sum_exprs = (f"sum({expr})" for expr in value_exprs.values())
    totals = np.array(
        sorted(aggregate(local_offsets_df, ["_range"], *sum_exprs).collect()), np.int64
    )
    totals = totals.reshape(-1, 1 + len(output_cols))
    totals[:, 1:] = np.cumsum(totals[:, 1:], axis=0) - totals[:, 1:]
    schema = ", ".join(
        ["_range int", *(f"_{name}_base bigint" for name in output_cols)]
    )
    base_offsets_df = create_small_dataframe(rows.sparkSession, totals.tolist(), schema)
    return local_offsets_df.join(
        broadcast_if_small(base_offsets_df), "_range"
    ).selectExpr(
        *rows.columns, *(f"_{name}_base + {name} AS {name}" for name in output_cols)
    )

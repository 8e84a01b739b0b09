"""Test distributed running totals against a NumPy cumulative sum."""

import numpy as np

from gameform.llm.offsets import range_partition, with_offsets


def make_skewed_df(spark):
    """Return 3,200 rows in 16 partitions, with every second row sharing one hot key."""
    df = spark.range(0, 3200, 1, 16).selectExpr("IF(id % 2 = 0, 1000, id) AS place")
    return df.selectExpr("place", "1 + place % 7 AS size")


def test_range_partition_splits_hot_key_across_partitions(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    partitioned_df = range_partition(make_skewed_df(spark), ["place"])
    result_pdf = partitioned_df.selectExpr(
        "place", "spark_partition_id() AS part"
    ).toPandas()
    assert result_pdf.place.is_monotonic_increasing
    assert result_pdf.part.value_counts().max() <= 800


def test_running_totals_accumulate_across_duplicate_sort_keys(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    offsets_df = with_offsets(
        make_skewed_df(spark), ["place"], row_no="1", start="size"
    )
    result_pdf = offsets_df.toPandas().sort_values("row_no")
    assert result_pdf.row_no.tolist() == list(range(3200))
    assert result_pdf.place.is_monotonic_increasing
    assert (
        result_pdf.start.tolist() == np.cumsum([0, *result_pdf["size"]])[:-1].tolist()
    )

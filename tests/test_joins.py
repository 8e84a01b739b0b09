"""Tests for salted skew joins and size-checked broadcast joins."""

import pytest

from gameform.operators import joins
from gameform.operators.joins import SALTS, Lookup, broadcast_if_small, skew_join
from tests.compare import assert_same_rows


@pytest.fixture
def rows(spark, configure):
    """Disable auto-broadcast and return a DataFrame in which a third of the rows share one key."""
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return spark.range(6000).selectExpr("id", "nullif(IF(id % 3 = 0, 0, id), 1) AS key")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_skew_join_matches_regular_join(spark, rows, how):
    lookup_df = spark.range(0, 6000, 2).selectExpr("id AS key", "-id AS value")
    assert_same_rows(
        skew_join(rows, lookup_df, ["key"], how, "id"), rows.join(lookup_df, "key", how)
    )


def test_skew_join_distributes_hot_key_across_partitions(spark, rows):
    joined_df = skew_join(rows, spark.range(6000).toDF("key"), ["key"], spread_by="id")
    tasks_pdf = joined_df.selectExpr("key", "spark_partition_id() AS task").toPandas()
    assert tasks_pdf[tasks_pdf.key == 0].task.value_counts().max() < 2000 * 10 / SALTS


def test_broadcasts_only_within_size_limit(spark, rows):
    def get_join_plan(row_bytes):
        right_df = broadcast_if_small(spark.range(10).toDF("key"), str(row_bytes))
        return (
            rows.join(right_df, "key")._jdf.queryExecution().executedPlan().toString()
        )

    assert "Broadcast" in get_join_plan(8)
    assert "Broadcast" not in get_join_plan(joins.MAX_BROADCAST_BYTES)


@pytest.mark.parametrize("spread_by", [None, "id"])
def test_non_broadcast_lookup_matches_regular_join(spark, rows, monkeypatch, spread_by):
    monkeypatch.setattr(joins, "FILTER_WORDS", 8)
    lookup_df = spark.range(0, 6000, 50).selectExpr("int(id) AS key", "-id AS value")
    assert_same_rows(
        Lookup(lookup_df, ["key"], False, spread_by).joined(rows),
        rows.join(lookup_df, "key"),
    )


def test_bloom_filter_has_few_false_positives(spark):
    df = spark.range(100_000)
    lookup_df = spark.range(0, 100_000, 100)
    assert 1000 <= joins._apply_bloom_filter(df, lookup_df, ["id"]).count() <= 1010

"""Test sharding against a dynamic programming reference, and the running totals it relies on."""

import zlib

import numpy as np
import pytest

from gameform.llm import queries
from gameform.llm.batches import lengths_to_offsets
from gameform.llm.offsets import with_offsets
from gameform.llm.sharding import Boundaries, assign_shards
from tests.llm.samples import (
    documents,
    sort_rows,
    edge_case_rows,
    rows_of,
    read_table_rows,
)


def optimal_shard_capacity(sizes, num_shards):
    """Return the minimum size of the largest shard by trying every final split of every prefix."""
    prefix_sums = best = lengths_to_offsets(np.array(sizes))
    for _ in range(num_shards - 1):
        best = np.array(
            [
                np.maximum(best[: n + 1], end - prefix_sums[: n + 1]).min()
                for n, end in enumerate(prefix_sums)
            ]
        )
    return best[-1]


def assert_contiguous(sharded_pdf):
    for _, shard in sharded_pdf.groupby("shard"):
        assert sorted(shard.slot) == list(range(len(shard)))


@pytest.fixture
def many_partitions(configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "50")


def test_offsets_accumulate_across_batches_and_partitions(spark, many_partitions):
    df = spark.range(999, -1, -1).selectExpr("id", "id % 7 AS size")
    result_pdf = (
        with_offsets(df, ["id"], row_no="1", before="size").orderBy("id").toPandas()
    )
    assert result_pdf.row_no.tolist() == list(range(1000))
    assert result_pdf.before.tolist() == lengths_to_offsets(np.arange(999) % 7).tolist()


def test_split_points_minimize_capacity_and_empty_shards():
    rng = np.random.default_rng(0)
    for _ in range(300):
        sizes = np.ceil(rng.lognormal(1, 2, rng.integers(1, 25))).astype(np.int64)
        num_shards = rng.integers(1, 10)
        indexes = np.arange(len(sizes) + 1)
        boundaries = Boundaries(indexes, lengths_to_offsets(sizes), indexes)
        capacity = boundaries.smallest_capacity(num_shards, sizes.max())
        shard_sizes = np.diff(
            lengths_to_offsets(sizes)[
                [*boundaries.even_starts(capacity, num_shards), -1]
            ]
        )
        assert (
            shard_sizes.max() == capacity == optimal_shard_capacity(sizes, num_shards)
        )
        assert np.count_nonzero(shard_sizes) == min(num_shards, len(sizes))


@pytest.mark.parametrize("hot_rows", [60, 500])
def test_finds_optimal_split_points_with_limited_boundaries_per_pass(spark, hot_rows):
    sizes = np.random.default_rng(hot_rows).integers(1, 1000, 1500).tolist()
    rows = [(i, 700 if i < hot_rows else i, size) for i, size in enumerate(sizes)]
    docs_df = documents(spark, rows, "doc_id bigint, topic bigint, bytes bigint")
    sharded_pdf = assign_shards(
        docs_df, 5, "topic", "bytes", ("doc_id", "topic"), 40
    ).toPandas()

    assert sorted(sharded_pdf.doc_id) == list(range(1500))
    assert sharded_pdf.groupby("topic").shard.nunique().max() == 1
    assert sharded_pdf.sort_values(["shard", "slot"]).topic.is_monotonic_increasing
    shard_sizes = sharded_pdf.groupby("shard")["size"].sum()
    assert len(shard_sizes) == 5
    assert shard_sizes.max() == optimal_shard_capacity(
        sharded_pdf.groupby("topic")["size"].sum(), 5
    )
    assert_contiguous(sharded_pdf)


def test_assigns_all_edge_case_rows_with_more_shards_than_groups(
    spark, many_partitions
):
    rows = edge_case_rows()
    sharded_df = assign_shards(
        documents(spark, rows), 40, "text", "length(text)", ("doc_id", "text")
    )
    assert rows_of(sharded_df, "doc_id", "text", "size") == sort_rows(
        (doc_id, text, len(text or "")) for doc_id, text in rows
    )
    assert_contiguous(sharded_df.toPandas())


def test_empty_input_produces_no_shards(spark):
    assert assign_shards(documents(spark, []), 8, "text", "1").count() == 0


def test_shard_query_balances_bytes_and_colocates_duplicates(spark, small_dir):
    texts = {
        doc["doc_id"]: doc["text"].encode()
        for doc in read_table_rows(small_dir, "documents")
    }
    sharded_pdf = queries.balanced_shards(spark, small_dir).toPandas()
    assert sorted(
        zip(sharded_pdf.doc_id, sharded_pdf["size"], sharded_pdf.text_crc32)
    ) == sorted(
        (doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in texts.items()
    )
    assert sharded_pdf.groupby(sharded_pdf.doc_id.map(texts)).shard.nunique().max() == 1
    shard_sizes = sharded_pdf.groupby("shard")["size"].sum()
    assert shard_sizes.index.tolist() == list(range(8))
    assert shard_sizes.max() < 1.1 * shard_sizes.min()
    assert_contiguous(sharded_pdf)

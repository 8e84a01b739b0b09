"""Tests for monthly partitioning, key bucketing and table compaction."""

from itertools import pairwise

import pyarrow.parquet as pq
import pytest

from gameform.concurrency import together
from gameform.operators.frames import create_small_dataframe
from gameform.sources.backlog import Backlog
from gameform.sources.layouts import FLAT, KeyBucketLayout, MonthlyLayout
from gameform.sources.table import MAX_COMMITS, Table
from tests.samples import day, lookup

COLUMNS = {"id": "bigint", "played": "date"}


def create_table(spark, base_dir, layout=FLAT):
    return Table(spark, str(base_dir / "table"), COLUMNS, ("id",), layout)


def rows(spark, ids, on=None):
    return create_small_dataframe(
        spark, [(row_id, day(on or row_id)) for row_id in ids], "id int, played date"
    )


def get_sorted_ids(df):
    return sorted(lookup(df, "id", "played"))


def get_ids_by_file(df):
    files = (pq.ParquetFile(path.removeprefix("file://")) for path in df.inputFiles())
    return sorted(file.read(["id"])["id"].to_pylist() for file in files)


def test_month_read_scans_only_sorted_files_of_that_partition(spark, tmp_path):
    table = create_table(spark, tmp_path, MonthlyLayout("played"))
    table.insert_absent(rows(spark, range(99, 0, -1)))
    assert get_ids_by_file(table.read({202205})) == [list(range(31, 62))]
    assert get_sorted_ids(table.read({199901})) == []
    with pytest.raises(ValueError, match="no folders by month"):
        create_table(spark, tmp_path).read({202205})


def test_upsert_moves_row_between_month_partitions(spark, tmp_path):
    table = create_table(spark, tmp_path, MonthlyLayout("played"))
    table.insert_absent(rows(spark, [1, 2, 40]))
    assert table.insert_absent(rows(spark, [1], on=41)) == 0
    table.upsert(rows(spark, [1], on=41))
    assert (
        get_sorted_ids(table.read({202204})),
        get_sorted_ids(table.read({202205})),
    ) == ([2], [1, 40])


@pytest.mark.parametrize("size", [400, 4000])
def test_key_lookup_scan_size_does_not_grow_with_table(spark, tmp_path, size):
    table = create_table(
        spark, tmp_path, KeyBucketLayout(("id",), bucket_rows=100, least_buckets=1)
    )
    table.insert_absent(rows(spark, range(1, size + 1)))
    matched_df = table.matching(rows(spark, [77]))
    (scanned_ids,) = get_ids_by_file(matched_df)
    assert get_sorted_ids(matched_df) == [77]
    assert len(scanned_ids) < 150 and scanned_ids == sorted(scanned_ids)


def test_compaction_bounds_file_count_and_preserves_idempotency_and_backlog(
    spark, tmp_path
):
    table = create_table(spark, tmp_path)
    table.append(
        spark.range(1000, 200_000, numPartitions=1).selectExpr("id", "NULL AS played")
    )
    (initial_file,) = table.read().inputFiles()
    for row_id in range(1, 201):
        table.append(rows(spark, [row_id]), token=f"load-{row_id}")
        if row_id == 20:
            Backlog.of(table, str(tmp_path / "marks")).finish()
    files = table.read().inputFiles()
    assert len(files) <= MAX_COMMITS and initial_file in files

    table.compact()
    ids_by_file = get_ids_by_file(table.read())
    assert len(ids_by_file) <= 8
    assert [row_id for file_ids in ids_by_file for row_id in file_ids] == [
        *range(1, 201),
        *range(1000, 200_000),
    ]
    assert table.insert_absent(rows(spark, [5, 200])) == 0
    assert table.append(rows(spark, [7]), token="load-7") == 0
    backlog = Backlog.of(table, str(tmp_path / "marks"))
    assert get_sorted_ids(backlog.rows()) == list(range(21, 201))
    backlog.finish()
    table.compact()
    assert not Backlog.of(table, str(tmp_path / "marks"))


@pytest.mark.parametrize("whole", [True, False])
def test_compaction_removes_superseded_and_deleted_rows(spark, tmp_path, whole):
    table = create_table(spark, tmp_path, MonthlyLayout("played"))
    table.insert_absent(rows(spark, range(1, 70)))
    initial_df = table.read()
    table.upsert(rows(spark, [1], on=41))
    table.merge(
        rows(spark, [2]).selectExpr("id", "NULL AS played", "'delete' AS change")
    )
    expected = lookup(table.read(), "id", "played")
    table.compact(whole)
    assert lookup(table.read(), "id", "played") == expected
    assert (
        sum(map(len, get_ids_by_file(table.read())))
        == len(expected)
        == initial_df.count() - 1
    )


def test_compaction_with_concurrent_writes_loses_no_rows(spark, tmp_path):
    table = create_table(spark, tmp_path)

    def insert_batches():
        for bounds in pairwise(range(1, 60, 10)):
            table.insert_absent(rows(spark, range(*bounds)))

    table.insert_absent(rows(spark, [1]))
    together(spark, insert_batches, lambda: [table.compact() for _ in range(4)])
    assert get_sorted_ids(table.read()) == list(range(1, 51))

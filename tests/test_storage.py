"""Tests for keyed tables (replays, failures, concurrent writers) and other storage types."""

from pathlib import Path
from threading import Barrier
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from gameform.concurrency import map_concurrently
from gameform.operators.frames import create_small_dataframe
from gameform.plans.exports import typed, union_sources
from gameform.session import get_checkpoint_folder
from gameform.sources.backlog import Backlog
from gameform.sources.folders import ManagedFolder
from gameform.sources.scratch import materialize, scratch_scope
from gameform.sources.table import Table
from gameform.sources.team_tables import discover_sources, store_by_team
from tests.samples import lookup


@pytest.fixture
def table(spark, tmp_path):
    return Table(
        spark, str(tmp_path / "table"), {"id": "int", "text": "string"}, ("id",)
    )


def rows(table, **id_by_text):
    return create_small_dataframe(
        table.spark, zip(id_by_text.values(), id_by_text), "id int, text string"
    )


def read_text_by_id(table):
    return lookup(table.read(), "id", "text")


def folders(table):
    return sorted(path.name for path in Path(table.path).iterdir())


def test_new_table_is_empty_with_declared_schema(table):
    assert table.is_empty()
    assert table.read().dtypes == [("id", "int"), ("text", "string")]
    assert read_text_by_id(table) == {}


def test_insert_absent_skips_existing_keys_and_is_idempotent(table):
    assert table.insert_absent(rows(table, a=1)) == 1
    assert table.insert_absent(rows(table, b=1, c=2)) == 1
    assert table.insert_absent(rows(table, b=1, c=2)) == 0
    assert read_text_by_id(table) == {1: "a", 2: "c"}
    assert folders(table) == ["commit_no=1", "commit_no=2"]


def test_upserts_and_deletes_preserve_snapshot_isolation(table):
    table.insert_absent(rows(table, b=1, m=2, x=3))
    snapshot_df = table.read()
    assert (
        table.upsert(rows(table, c=1, a=2, d=4), replace_if="new.text > old.text") == 2
    )
    table.merge(rows(table, x=3).selectExpr("*", "'delete' AS change"))
    assert read_text_by_id(table) == {1: "c", 2: "m", 4: "d"}
    table.insert_absent(rows(table, again=3))
    assert read_text_by_id(table)[3] == "again"
    assert lookup(snapshot_df, "id", "text") == {1: "b", 2: "m", 3: "x"}


def test_overwrite_replaces_all_existing_rows(table):
    table.insert_absent(rows(table, a=1, b=2))
    assert table.overwrite(rows(table, c=2)) == 1
    assert table.insert_absent(rows(table, d=1, e=2)) == 1
    assert read_text_by_id(table) == {1: "d", 2: "c"}


def test_backlog_rows_stay_pending_until_marked_finished(table, tmp_path):
    def get_backlog():
        return Backlog.of(table, str(tmp_path / "marks"))

    assert not get_backlog()
    table.append(rows(table, a=1))
    first_backlog = get_backlog()
    table.append(rows(table, b=2))
    assert lookup(get_backlog().rows(), "id", "text") == {1: "a", 2: "b"}
    first_backlog.finish()
    assert lookup(get_backlog().rows(), "id", "text") == {2: "b"}


def test_append_is_idempotent_per_token(table):
    appended_counts = [
        table.append(rows(table, a=1), token)
        for token in ("batch-1", "batch-1", "batch-10")
    ]
    assert appended_counts == [1, 0, 1]


def test_failed_write_leaves_no_partial_output(table):
    table.insert_absent(rows(table, a=1))
    failing_df = table.spark.range(8).selectExpr(
        "id", "IF(id = 5, raise_error('lost'), 'z') AS text"
    )
    with pytest.raises(PySparkException):
        table.insert_absent(failing_df)
    assert read_text_by_id(table) == {1: "a"}
    assert folders(table) == ["commit_no=1"]


def test_writer_rechecks_keys_after_commit_conflict(table, monkeypatch):
    original_publish = ManagedFolder.publish

    def publish_with_conflict(folder, target):
        monkeypatch.undo()
        table.insert_absent(rows(table, fast=1))
        return original_publish(folder, target)

    monkeypatch.setattr(ManagedFolder, "publish", publish_with_conflict)
    assert table.insert_absent(rows(table, slow=1, own=2)) == 1
    assert read_text_by_id(table) == {1: "fast", 2: "own"}


def test_concurrent_writers_do_not_duplicate_or_drop_keys(spark, table):
    def insert_range(start_id):
        return table.insert_absent(
            spark.range(start_id, start_id + 50).selectExpr(
                "id", f"'{start_id}' AS text"
            )
        )

    assert (
        sum(map_concurrently(spark, insert_range, range(0, 60, 10), at_once=3).values())
        == 100
    )
    assert sorted(read_text_by_id(table)) == list(range(100))


def test_exactly_one_concurrent_rename_succeeds(spark, tmp_path):
    barrier = Barrier(4)

    def publish_folders(writer):
        succeeded = []
        for target in range(25):
            folder = ManagedFolder(spark, str(tmp_path), "_staged")
            folder.mark(f"by-{writer}")
            barrier.wait(timeout=60)
            succeeded.append(folder.publish(f"{tmp_path}/{target}"))
            folder.discard()
        return succeeded

    results = map_concurrently(spark, publish_folders, range(4), at_once=4)
    for target in range(25):
        (winner,) = (writer for writer in results if results[writer][target])
        assert [path.name for path in tmp_path.glob(f"{target}/[!.]*")] == [
            f"by-{winner}"
        ]


def test_materialize_writes_to_checkpoint_folder(spark):
    materialized_df = materialize(spark.range(3), "numbers")
    assert materialized_df.count() == 3
    assert all(
        get_checkpoint_folder(spark).removeprefix("file:") in path
        for path in materialized_df.inputFiles()
    )


def test_scratch_scope_cleans_up_only_its_own_files(spark):
    def materialize_files(label):
        input_files = materialize(spark.range(3), label).inputFiles()
        return [Path(path.removeprefix("file:")) for path in input_files]

    unscoped_files = materialize_files("before")
    with scratch_scope():
        scoped_files = (
            materialize_files("inside")
            + map_concurrently(spark, materialize_files, ["thread"])["thread"]
        )
        assert all(path.exists() for path in scoped_files)
    assert all(path.exists() for path in unscoped_files)
    assert not any(path.exists() for path in scoped_files)


def test_cluster_requires_configured_checkpoint_folder():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_team_tables_are_discovered_and_unioned_by_name(spark, tmp_path):
    current_df = create_small_dataframe(
        spark, [("007", 3), ("aaa ", 4)], "team string, runs bigint"
    )
    store_by_team(current_df, str(tmp_path), "current")
    for team, values, schema in (
        ("BBB", ("+5", "x"), "runs string, hits string"),
        ("CCC", (2, "6"), "walks int, runs string"),
    ):
        create_small_dataframe(spark, [values], schema).write.parquet(
            f"{tmp_path}/old/team={team}"
        )

    result_df = union_sources(discover_sources(spark, str(tmp_path), typed))
    assert lookup(result_df, "team", "source", "runs", "hits", "walks") == {
        "007": ("current", 3, None, None),
        "aaa ": ("current", 4, None, None),
        "BBB": ("old", 5, None, None),
        "CCC": ("old", 6, None, 2),
    }


def test_partitions_and_files_with_conflicting_types_are_read_as_one_table(
    spark, tmp_path
):
    for team, values, schema in (
        ("AAA", (1, 3), "game_id bigint, runs bigint"),
        ("BBB", (2, 4.5), "game_id int, runs double"),
        ("CCC", ("3", "+5"), "game_id string, runs string"),
        ("CCC", (4, 6), "game_id bigint, runs bigint"),
        ("007", ("1d", 5), "runs string, game_id bigint"),
    ):
        create_small_dataframe(spark, [values], schema).write.parquet(
            f"{tmp_path}/old/team={team}", "append"
        )

    result_df = discover_sources(spark, str(tmp_path), typed)["old"]
    assert dict(result_df.dtypes) == {
        "team": "string",
        "game_id": "bigint",
        "runs": "double",
    }
    assert lookup(result_df, "game_id", "team", "runs") == {
        1: ("AAA", 3),
        2: ("BBB", 4.5),
        3: ("CCC", 5),
        4: ("CCC", 6),
        5: ("007", None),
    }

"""Test that streaming output matches batch output regardless of micro-batch splits and restarts."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from gameform.plans.features import join_feature_tables
from gameform.queries import documents_sql, forecasts_sql, games_sql, inputs
from gameform.sources.feeds import BOX_SCORE, FETCHES, SCHEDULE, Feeds
from gameform.streaming import tables
from gameform.streaming.matchups import read_matches, stream_matches
from tests.compare import assert_same_rows, run_sql
from tests.samples import (
    make_document,
    make_fetch,
    make_feed_df,
    write_feed_file,
    listing,
    load,
    lookup,
    moment,
)


@pytest.fixture
def feeds(spark, tiny_dir):
    return Feeds(spark, tiny_dir)


@pytest.fixture
def landing(spark, tmp_path):
    return Feeds(spark, str(tmp_path / "landing"))


def rows_of(feeds, feed):
    return pq.read_table(feeds.path(feed)).to_pylist()


def split_shuffled_feed(feeds, feed):
    rows = rows_of(feeds, feed)
    random.Random(1).shuffle(rows)
    return rows[::2], rows[1::2]


def land_and_stream(landing, feed, rows):
    write_feed_file(Path(landing.folder), feed, rows)
    return landing.stream(feed)


def test_archives_each_fetch_exactly_once(feeds, landing, warehouse):
    for batch in (*split_shuffled_feed(feeds, FETCHES), []):
        tables.stream_archive(
            warehouse, land_and_stream(landing, FETCHES, batch), feeds.read(SCHEDULE)
        )
    expected = run_sql(documents_sql.INCREMENTAL_INGEST, feeds.folder)
    assert_same_rows(warehouse.archive.read().drop("fetched_at"), expected)


def test_batch_that_fails_after_write_is_not_archived_twice(
    landing, warehouse, monkeypatch
):
    schedule_df = make_feed_df(landing.spark, SCHEDULE, [listing(1)])
    fetches_stream = land_and_stream(landing, FETCHES, [make_fetch(1)])
    archive_documents = tables.archive_documents

    def archive_then_fail(*args, **kwargs):
        archive_documents(*args, **kwargs)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(tables, "archive_documents", archive_then_fail)
        tables.stream_archive(warehouse, fetches_stream, schedule_df)
    tables.stream_archive(warehouse, fetches_stream, schedule_df)
    assert warehouse.archive.read().count() == 1


def test_live_sides_do_not_depend_on_arrival_order(feeds, landing, warehouse):
    for batch in split_shuffled_feed(feeds, FETCHES):
        tables.stream_live_sides(warehouse, land_and_stream(landing, FETCHES, batch))
    expected = run_sql(documents_sql.INCREMENTAL_GAME_LOAD, feeds.folder)
    assert_same_rows(warehouse.live_sides.read(), expected)


def test_only_newer_valid_fetch_updates_game(landing, warehouse):
    batches = [
        [make_fetch(2, game_id=1)],
        [
            make_fetch(
                3,
                game_id=1,
                fetched_at=moment(2),
                doc=make_document(home="CCC", batting={}),
            )
        ],
        [
            make_fetch(4, game_id=1, fetched_at=moment(1)),
            make_fetch(5, game_id=1, doc=None),
        ],
    ]
    for batch in batches:
        tables.stream_live_sides(warehouse, land_and_stream(landing, FETCHES, batch))
    sides = lookup(warehouse.live_sides.read(), "side", "team", "fetch_id", "runs")
    assert sides == {"home": ("CCC", 3, None), "away": ("BBB", 3, 1)}


def test_unmatched_listings_and_fetches_persist_across_restart(
    feeds, landing, warehouse
):
    for listings, fetches in zip(
        split_shuffled_feed(feeds, SCHEDULE), split_shuffled_feed(feeds, FETCHES)
    ):
        stream_matches(
            warehouse,
            land_and_stream(landing, SCHEDULE, listings),
            land_and_stream(landing, FETCHES, fetches),
        )
    expected = run_sql(documents_sql.STREAM_GAME_MATCHUPS, feeds.folder)
    assert_same_rows(read_matches(warehouse), expected)


def test_current_form_does_not_depend_on_arrival_order(feeds, landing, warehouse):
    for batch in split_shuffled_feed(feeds, BOX_SCORE):
        tables.stream_form(warehouse, land_and_stream(landing, BOX_SCORE, batch))
    expected = run_sql(games_sql.STREAM_CURRENT_FORM, feeds.folder)
    assert_same_rows(warehouse.current_form.read(), expected)


def test_late_arriving_first_load_can_evict_game_from_form_window(landing, warehouse):
    batch_with_reload = [load(game_id) for game_id in range(2, 7)] + [
        load(1, on=9, row_id=50)
    ]
    for batch in (batch_with_reload, [load(1)]):
        tables.stream_form(warehouse, land_and_stream(landing, BOX_SCORE, batch))
    form = lookup(
        warehouse.current_form.read(), "team", "games", "last_game_id", "runs_avg"
    )
    assert form == {"AAA": (6, 6, 4)}


def test_form_updates_incrementally_and_recovers_from_failure(
    landing, warehouse, monkeypatch
):
    def fail(*_):
        raise InterruptedError

    tables.stream_form(
        warehouse, land_and_stream(landing, BOX_SCORE, [*map(load, (1, 2, 3, 4, 5, 7))])
    )
    loads_stream = land_and_stream(
        landing, BOX_SCORE, [load(6), load(7, row_id=70), load(1, row_id=0, on=9)]
    )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(tables, "update_current_form", fail)
        tables.stream_form(warehouse, loads_stream)
    monkeypatch.setattr("gameform.jobs.form.games_of", fail)
    tables.stream_form(warehouse, loads_stream)
    form = lookup(
        warehouse.current_form.read(), "team", "games", "last_game_id", "runs_avg"
    )
    assert form == {"AAA": (7, 1, (4 + 5 + 6 + 7 + 1) / 5)}


def test_streaming_forecasts_match_backfill(spark, feeds, landing, warehouse):
    forms = inputs.forms_in(spark, feeds.folder)
    registry = inputs.load_registry(spark, feeds.folder)
    listings = rows_of(feeds, SCHEDULE)
    for is_early in (True, False):
        batch = [
            row for row in listings if (str(row["game_date"]) < "2023-07") == is_early
        ]
        schedule_stream = land_and_stream(landing, SCHEDULE, batch)
        tables.stream_forecasts(
            warehouse, schedule_stream, feeds.read(FETCHES), forms, registry
        )
    expected = run_sql(forecasts_sql.INCREMENTAL_FORECAST, feeds.folder)
    assert_same_rows(warehouse.forecasts.read(), expected)

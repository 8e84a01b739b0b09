"""Tests for document parsing, validation and archiving. Malformed documents are synthetic."""

import pytest
from py4j.protocol import Py4JJavaError

from gameform.functions.dates import DateRange
from gameform.plans.documents import profile_fields, team_games, usable, with_stats
from gameform.plans.schedule import with_eligibility
from gameform.sources.feeds import FETCHES, SCHEDULE, Feeds
from gameform.sources.listings import land_listings, scan_listings
from tests.compare import assert_same_rows
from tests.samples import (
    day,
    make_document,
    make_fetch,
    make_feed_df,
    listing,
    lookup,
    moment,
)

EDGE_CASE_NAMES = [
    "Mill/Forge Nine",
    "A=B 100% Club ",
    "かわうそ",
    "007",
    "__HIVE_DEFAULT_PARTITION__",
]


def test_starter_id_must_be_json_integer(spark):
    starter_ids = [12_000_000_001, "12", 12.0, 2**70, [12], None]
    fetches = [
        make_fetch(fetch_id, doc=make_document(sp_id=sp_id))
        for fetch_id, sp_id in enumerate(starter_ids, 1)
    ]
    home_df = team_games(
        usable(with_stats(make_feed_df(spark, FETCHES, fetches)))
    ).filter("side = 'home'")
    expected = {1: (12_000_000_001, 1)} | dict.fromkeys(range(2, 7), (None, 1))
    assert lookup(home_df, "fetch_id", "sp_id", "runs") == expected


def test_field_profile_counts_unknown_keys_and_nulls(spark):
    fetches = [
        make_fetch(fetch_id, doc=make_document(batting={"Hit.By Pitch": value}))
        for fetch_id, value in enumerate([2, " .5", None, True, "1d"], 1)
    ]
    profile_df = profile_fields(make_feed_df(spark, FETCHES, fetches)).filter(
        "block = 'batting'"
    )
    counts_by_field = lookup(profile_df, "field", "sides", "numeric_sides")
    assert (counts_by_field["Hit.By Pitch"], counts_by_field["runs"]) == (
        (5, 2),
        (5, 5),
    )


@pytest.mark.parametrize(
    "dates", [DateRange("04/01/2022", "04/02/2022"), DateRange(last=day(2))]
)
def test_listings_round_trip_through_json(spark, tmp_path, dates):
    expected = [
        listing(1, note='two\nlines, "quoted"', status=""),
        listing(2, home_name="かわうそ "),
    ]
    land_listings(
        make_feed_df(spark, SCHEDULE, [*expected, listing(3), listing(400)]),
        str(tmp_path),
    )
    assert_same_rows(
        scan_listings(spark, str(tmp_path), dates),
        make_feed_df(spark, SCHEDULE, expected),
    )


@pytest.mark.parametrize(
    "line", ['{"game_id": 2, "game_da', '{"game_date": "04/02/2022"}']
)
def test_malformed_record_error_includes_file_name(spark, tmp_path, line):
    feed_dir = tmp_path / "game_schedule.json"
    feed_dir.mkdir()
    (feed_dir / "landed.json").write_text(
        f'{{"game_id": 1, "game_date": "2022-04-01"}}\n{line}\n'
    )
    scanned_df = scan_listings(spark, str(feed_dir), DateRange(day(1), day(2)))
    for listings_df in (scanned_df, Feeds(spark, str(tmp_path), "json").read(SCHEDULE)):
        with pytest.raises(Py4JJavaError, match="(?s)landed.json.*MALFORMED_RECORD"):
            listings_df.collect()


def test_eligibility_requires_exact_regular_season_type_and_final_status(spark):
    cases = [
        ("R", "Final"),
        ("r", "Final"),
        ("S", "Final"),
        (None, "Final"),
        ("R", None),
    ]
    cases += [("R", status) for status in ("final", "Final ", "Final: Tied")]
    listings = [
        listing(n, game_type=game_type, status=status)
        for n, (game_type, status) in enumerate(cases, 1)
    ]
    eligibility_df = with_eligibility(make_feed_df(spark, SCHEDULE, listings))
    assert lookup(eligibility_df, "game_id", "eligible") == {
        game_id: game_id == 1 for game_id in range(1, 9)
    }

"""Tests for feature definitions against hand-computed values. Every stat of game i defaults to i."""

import math

import pytest

from gameform.operators.history import History
from gameform.plans.date_aligned import (
    build_attack_rows_by_date,
    build_defence_rows_by_date,
)
from gameform.plans.features import (
    build_point_in_time_attack_rows,
    find_dropped_loads,
    feature_rows,
)
from gameform.plans.games import compute_team_form
from gameform.schema import ATTACK, DEFENCE
from gameform.sources.feeds import BOX_SCORE
from tests.samples import make_feed_df, load, lookup, moment


def make_history(spark, loads):
    return History.of_loads(make_feed_df(spark, BOX_SCORE, loads))


def make_loads_on_days(*days):
    return [load(game_id, season_day) for game_id, season_day in enumerate(days, 1)]


def get_attack_run_averages(spark, loads):
    return lookup(
        feature_rows(make_history(spark, loads), ATTACK), "game_id", "runs_avg"
    )


def test_first_five_games_are_excluded_as_warm_up(spark):
    features_df = feature_rows(
        make_history(spark, make_loads_on_days(*range(1, 9))), ATTACK
    )
    assert lookup(features_df, "game_id", "runs_avg", "label") == {
        6: (3, 6),
        7: (4, 7),
        8: (5, 8),
    }


def test_doubleheader_games_share_averages_from_earlier_dates(spark):
    assert get_attack_run_averages(
        spark, make_loads_on_days(1, 2, 3, 4, 5, 6, 6, 7)
    ) == {6: 3, 7: 3, 8: 5}


def test_warm_up_doubleheader_leaks_only_into_date_aligned_features(spark):
    loads = make_loads_on_days(1, 2, 3, 4, 5, 5, 6, 7)
    assert get_attack_run_averages(spark, loads) == {7: 4, 8: 5}
    date_aligned = lookup(
        build_attack_rows_by_date(make_history(spark, loads)),
        "game_id",
        "runs_avg",
        "leaks",
    )
    assert date_aligned == {5: (3, True), 6: (3, True), 7: (4, False), 8: (5, False)}


@pytest.mark.parametrize("missing", [None, math.nan, math.inf, -math.inf])
def test_missing_stat_drops_next_five_rows_and_nulls_only_its_own_average(
    spark, missing
):
    loads = make_loads_on_days(*range(1, 13))
    loads[2]["ops"] = missing
    assert get_attack_run_averages(spark, loads) == {9: 6, 10: 7, 11: 8, 12: 9}
    form_by_game = lookup(
        compute_team_form(make_history(spark, loads)), "game_id", "runs_avg", "ops_avg"
    )
    assert [form_by_game[game_id] for game_id in (4, 5, 7, 8)] == [
        (None, None),
        (3, None),
        (5, None),
        (6, 6),
    ]


def test_deduplication_keeps_first_load_with_non_null_date(spark):
    loads = make_loads_on_days(*range(1, 7)) + [
        load(3, on=9, row_id=50, runs=100),
        load(4, row_id=0, game_date=None, runs=100),
        load(5, row_id=51, team="aaa", runs=100),
    ]
    assert get_attack_run_averages(spark, loads) == {6: 3}


def test_defence_falls_back_to_team_form_until_starter_has_five_starts(spark):
    loads = [load(game_id, sp_id=game_id % 2) for game_id in range(1, 13)]
    features_df = feature_rows(make_history(spark, loads), DEFENCE)
    expected = {game_id: ("team", game_id - 3) for game_id in range(6, 11)}
    expected |= {11: ("starter", 5), 12: ("starter", 6)}
    assert lookup(features_df, "game_id", "form_source", "runs_p_avg") == expected


def test_date_alignment_uses_senior_starter_for_both_doubleheader_games(spark):
    loads = [
        load(game_id, on=min(game_id, 11), sp_id=game_id % 2)
        for game_id in range(1, 13)
    ]
    features_df = build_defence_rows_by_date(make_history(spark, loads)).filter(
        "game_id > 10"
    )
    assert lookup(features_df, "game_id", "sp_id", "runs_p_avg") == {
        11: (1, 5),
        12: (1, 5),
    }


def test_point_in_time_features_exclude_late_arriving_game_until_loaded(spark):
    loads = make_loads_on_days(*range(1, 11))
    loads[5]["loaded_at"] = moment(10)
    features_df = build_point_in_time_attack_rows(make_history(spark, loads))
    assert lookup(features_df, "game_id", "stale", "runs_avg") == {
        6: (False, 3),
        7: (True, 3),
        8: (True, 4.2),
        9: (False, 6),
        10: (False, 7),
    }


def test_dropped_loads_report_first_matching_reason(spark):
    loads = make_loads_on_days(*range(1, 10)) + [
        load(2, row_id=20),
        load(3, row_id=21, game_date=None),
    ]
    loads[6]["sp_id"] = loads[7]["runs"] = None
    dropped_df = find_dropped_loads(make_feed_df(spark, BOX_SCORE, loads)).filter(
        "family = 'attack'"
    )
    reasons = {
        7: "no_starter",
        8: "no_label",
        9: "missing_stat",
        20: "repeat",
        21: "no_key",
    }
    assert (
        lookup(dropped_df, "row_id", "reason")
        == dict.fromkeys(range(1, 6), "warm_up") | reasons
    )

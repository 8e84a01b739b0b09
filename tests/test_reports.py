"""Tests for reports and diagnostics on synthetic data small enough to verify by hand."""

import numpy as np
import pytest

from gameform.models.network import Network
from gameform.models.registry import Model
from gameform.operators.frames import create_small_dataframe
from gameform.operators.history import History
from gameform.plans.diagnostics import compute_feature_importance, compute_scaling_gap
from gameform.plans.evaluation import compute_calibration
from gameform.queries import diagnostics, documents, games, inputs
from gameform.schema import ATTACK
from gameform.sources.feeds import BOX_SCORE, FETCHES, SCHEDULE
from tests.samples import (
    day,
    make_document,
    make_fetch,
    make_feed_df,
    write_feed_file,
    listing,
    load,
    lookup,
)

# Offset of the first day after the training cutoff.
NEW_YEAR_DAY_OFFSET = 276


def land_season(feed_dir):
    """Write a season where AAA wins 4-1 four times and loses 0-4 once; other games do not count."""
    scores = [(4, 1)] * 4 + [(0, 4), (0, 0), (9, None), (9, 1)]
    loads = [
        load(game_id, runs=scored, runs_p=allowed)
        for game_id, (scored, allowed) in enumerate(scores, 1)
    ]
    loads += [
        load(1, row_id=50, runs=99),
        load(6, row_id=60, team="BBB", runs=0, runs_p=0),
    ]
    write_feed_file(feed_dir, BOX_SCORE, loads)
    write_feed_file(
        feed_dir,
        SCHEDULE,
        [*map(listing, [1, *range(1, 8)]), listing(8, game_type="S")],
    )


def test_season_pythagorean_reports_record_and_expected_win_rate(spark, tmp_path):
    land_season(tmp_path)
    records_df = games.season_pythagorean(spark, str(tmp_path))
    assert lookup(records_df, "team", *records_df.columns[1:]) == {
        "AAA": (2022, 4, 1, 1, 16, 8, pytest.approx(2**1.83 / (2**1.83 + 1)), 0.8),
        "BBB": (2022, 0, 0, 1, 0, 0, None, None),
    }


def test_fitted_exponent_is_two_for_win_ratio_four_and_run_ratio_two(spark, tmp_path):
    land_season(tmp_path)
    (fit,) = diagnostics.pythagorean_exponent_fit(spark, str(tmp_path)).collect()
    assert fit == pytest.approx((2022, 1, 2, 0, (2**1.83 / (2**1.83 + 1) - 0.8) ** 2))


def test_coverage_reports_first_missing_stage_per_game(spark, tmp_path):
    write_feed_file(
        tmp_path, SCHEDULE, [listing(2, status="final"), *map(listing, (3, 4, 5, 6, 6))]
    )
    write_feed_file(
        tmp_path,
        FETCHES,
        [
            make_fetch(4, doc="{"),
            make_fetch(5),
            make_fetch(6),
            make_fetch(7, game_id=6, doc=None),
        ],
    )
    game_teams = [(1, "AAA"), (5, "AAA"), (5, "AAA"), (6, "AAA"), (6, "aaa")]
    write_feed_file(
        tmp_path, BOX_SCORE, [load(game_id, team=team) for game_id, team in game_teams]
    )
    coverage_df = documents.archive_coverage(spark, str(tmp_path))
    assert lookup(coverage_df, "game_id", *coverage_df.columns[1:]) == {
        1: (0, 0, 0, 1, "unlisted"),
        2: (1, 0, 0, 0, "not_final"),
        3: (1, 0, 0, 0, "not_fetched"),
        4: (1, 1, 0, 0, "unusable"),
        5: (1, 1, 1, 1, "not_loaded"),
        6: (2, 2, 1, 2, "complete"),
    }


def test_calibration_counts_only_games_forecast_by_both_methods(spark):
    def make_margins_df(*predicted_margins):
        rows = zip(range(5), predicted_margins, (2.0, 0.0, -1.0, 3.0, 1.0))
        return create_small_dataframe(
            spark, rows, "game_id bigint, winner double, real_winner double"
        )

    margins_by_method = {
        "network": make_margins_df(0.3, 0.35, 0.31, 1.0, 0.5),
        "form": make_margins_df(*[-0.01] * 4, None),
    }
    assert sorted(compute_calibration(margins_by_method).collect()) == [
        pytest.approx(("form", -1, 4, 2, 1, 2 / 3, -0.01, 1)),
        pytest.approx(("network", 3, 3, 1, 1, 0.5, 0.32, 1 / 3)),
        pytest.approx(("network", 9, 1, 1, 0, 1, 1, 3)),
    ]


def test_scorer_disagreements_compare_first_loads_with_latest_documents(
    spark, tmp_path
):
    write_feed_file(
        tmp_path,
        BOX_SCORE,
        [load(1), load(2), load(3, hits=None), load(4), load(2, row_id=9)],
    )
    fetch_specs = {1: (1, 50), 2: (1, 1), 3: (2, 5), 4: (3, 2)}
    fetches = [
        make_fetch(fetch_id, game_id, doc=make_document(value=value))
        for fetch_id, (game_id, value) in fetch_specs.items()
    ]
    write_feed_file(tmp_path, FETCHES, fetches)
    report_df = diagnostics.scorer_disagreements(spark, str(tmp_path))
    actual = lookup(report_df, "stat", *report_df.columns[1:])
    assert actual["runs"] == (3, 3, 2, pytest.approx((0 + 3 - 1) / 3), 3)
    assert actual["hits"] == (3, 2, 1, 1.5, 3)


def test_longer_window_has_higher_error_when_runs_trend_upward(spark, tmp_path):
    write_feed_file(
        tmp_path, BOX_SCORE, [load(game_id, runs_p=4) for game_id in range(1, 9)]
    )
    assert sorted(
        diagnostics.form_window_sweep(spark, str(tmp_path), (1, 5)).collect()
    ) == [
        ("attack", 1, 3, 1),
        ("attack", 5, 3, 9),
        ("defence", 1, 3, 0),
        ("defence", 5, 3, 0),
    ]


def test_feature_importance_is_nonzero_only_for_used_feature(spark):
    loads = [*map(load, range(1, 9)), load(9, on=NEW_YEAR_DAY_OFFSET, runs=3)]
    data = inputs.build_training_data(
        History.of_loads(make_feed_df(spark, BOX_SCORE, loads)), ATTACK
    )
    hits_only_model = Model("m", Network((15, 1), 2 * np.eye(16)[1]))
    # Training hits_avg values are 3, 4 and 5. The holdout value 6 predicts 3; their mean predicts 1.
    actual = lookup(
        compute_feature_importance(data, hits_only_model),
        "feature",
        "mean_shift",
        "mse_increase",
    )
    assert actual == dict.fromkeys(ATTACK.means, (0, 0)) | {"hits_avg": (2, 4)}


def test_scaling_gap_is_grouped_by_slate_size(spark):
    def make_margins_df(*predicted_margins):
        rows = zip(
            range(4), map(day, (1, 2, 2, 2)), predicted_margins, (1.0, -1.0, 2.0, 0.0)
        )
        return create_small_dataframe(
            spark,
            rows,
            "game_id bigint, slate_date date, winner double, real_winner double",
        )

    gap_df = compute_scaling_gap(
        make_margins_df(0.0, 0.5, 0.25, 0.5), make_margins_df(-0.25, -0.5, 0.75, 0.5)
    )
    assert sorted(gap_df.collect()) == [(1, 1, 1, 0.25, 1, 0), (2, 3, 1, 0.5, 0.5, 1)]

"""Tests that splitting skewed series into chunks balances the work without changing results."""

import random

import pytest

from gameform.operators.history import History, SkewedTeams
from gameform.operators.series import MIN_CHUNK_ROWS_SETTING, max_chunks
from gameform.queries import features, games
from gameform.schema import STATS
from gameform.sources.feeds import BOX_SCORE, UPDATES, Feeds
from tests.compare import compare_all
from tests.samples import write_feed_file, load, moment

WINDOW_TRANSFORMS = [
    games.game_sequence,
    games.distinct_starters,
    games.team_form,
    games.starter_form,
    features.attack_features,
    features.defence_features,
    features.attack_features_date_join,
    features.defence_features_date_join,
    features.features_as_loaded,
    features.feature_gaps,
    features.incremental_features,
]


@pytest.fixture(scope="module")
def skewed_dir(spark, tmp_path_factory):
    """Write a synthetic dataset skewed towards one team, one of its dates and one of its starters."""
    rng = random.Random(7)
    game_ids = [
        -(2**63),
        2**63 - 1,
        *(rng.randrange(-(2**63), 2**63) for _ in range(2000)),
    ]

    def make_loads(row_ids, load_days):
        return [
            load(1, on=rng.choice([20, 20, rng.randint(1, 8), rng.randint(1, 150)]))
            | {
                stat: None if rng.random() < 0.002 else rng.randint(0, 9)
                for stat in STATS
            }
            | {
                "row_id": row_id,
                "game_id": (
                    game_ids[row_id] if rng.random() < 0.9 else rng.choice(game_ids)
                ),
                "team": rng.choice(["TOUR"] * 40 + ["BBB"] * 8 + ["CCC"]),
                "sp_id": rng.choice([1, 1, None, rng.randint(2, 30)]),
                "loaded_at": moment(rng.choice(load_days)),
            }
            for row_id in row_ids
        ]

    data_dir = tmp_path_factory.mktemp("skewed")
    write_feed_file(data_dir, BOX_SCORE, make_loads(range(1500), range(1, 160)))
    write_feed_file(data_dir, UPDATES, make_loads(range(1500, 1600), range(200, 203)))
    return str(data_dir)


@pytest.fixture(scope="module")
def comparisons(spark, skewed_dir):
    spark.conf.set(MIN_CHUNK_ROWS_SETTING, "1")
    try:
        return compare_all(spark, WINDOW_TRANSFORMS, skewed_dir)
    finally:
        spark.conf.unset(MIN_CHUNK_ROWS_SETTING)


@pytest.mark.parametrize("query", WINDOW_TRANSFORMS)
def test_chunking_does_not_change_results(comparisons, query):
    comparisons[query].result()


def test_hot_keys_are_split_into_bounded_chunks(spark, cut_hot_series, skewed_dir):
    loads_df = Feeds(spark, skewed_dir).read(BOX_SCORE)
    _, skewed_part = History.of_loads(loads_df).parts
    assert isinstance(skewed_part, SkewedTeams)
    for series in (skewed_part.teams, skewed_part.starters):
        chunk_sizes_df = (
            series.cuts.assign(skewed_part.games)
            .groupBy(*series.keys, "_piece")
            .count()
        )
        assert chunk_sizes_df.selectExpr("max(count)").first()[
            0
        ] <= 2 * loads_df.count() / max_chunks(spark)


def test_short_series_are_not_chunked(spark, skewed_dir):
    (part,) = History.of_loads(Feeds(spark, skewed_dir).read(BOX_SCORE)).parts
    assert part.teams.cuts is None

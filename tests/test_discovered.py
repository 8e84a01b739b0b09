"""Tests for features built from dynamically discovered stats, using synthetic games."""

import random

import pytest
from gameform.operators.history import History
from gameform.plans.discovered import infer_families
from gameform.plans.features import feature_rows
from gameform.queries.features import discovered_stat_features
from gameform.queries.features_sql import DISCOVERED_STAT_FEATURES
from gameform.schema import BATTING, DEFENCE
from gameform.sources.feeds import BOX_SCORE, FETCHES, SCHEDULE
from tests.compare import assert_same_rows, run_sql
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

NEW_STAT = "Exit velo_p.'`"


def collect_attack_means(warehouse):
    attack_df = warehouse.discovered_features.read().filter(
        "family = 'attack' AND team = 'AAA'"
    )
    return {(row.game_id, row.stat): row.mean for row in attack_df.collect()}


@pytest.mark.parametrize("piece_rows", ["1", "100000"])
def test_matches_reference_sql_with_schema_drift_and_malformed_blocks(
    spark, tmp_path, configure, piece_rows
):
    configure("spark.gameform.minPieceRows", piece_rows)
    rng = random.Random(3)

    def make_random_block(season_day):
        if rng.random() < 0.02:
            return rng.choice([None, [], {}, "none"])
        stats = [
            "runs",
            "b",
            *(["Runs", ""] if season_day > 30 else []),
            *(["a"] if season_day > 60 else []),
        ]
        rng.shuffle(stats)
        values = [*range(40), "4.5", "1d", None, {"nested": 1}]
        return {stat: rng.choice(values) for stat in stats if rng.random() > 0.01}

    def make_random_fetch(fetch_id):
        season_day = rng.randint(1, 90)
        home_team = rng.choice(["TOUR"] * 4 + ["AAA"])
        home_changes = {
            "sp_id": rng.choice([1, 1, 2, 3, None]),
            "batting": make_random_block(season_day),
        }
        doc = make_document(
            home_team,
            f"V{fetch_id % 40}",
            pitching=make_random_block(season_day),
            **home_changes,
        )
        return make_fetch(
            fetch_id,
            game_date=day(season_day).isoformat() if fetch_id % 50 else "junk",
            doc=doc,
        )

    write_feed_file(
        tmp_path, FETCHES, [make_random_fetch(fetch_id) for fetch_id in range(1, 500)]
    )
    write_feed_file(
        tmp_path,
        SCHEDULE,
        [listing(n, status="Final" if n % 9 else "final") for n in range(490)],
    )
    expected = run_sql(DISCOVERED_STAT_FEATURES, str(tmp_path))
    assert {"Runs", "", "a"} <= set(expected["stat"].to_pylist())
    assert_same_rows(discovered_stat_features(spark, str(tmp_path)), expected)


def test_new_batting_column_is_inferred_as_feature(spark):
    loads_df = make_feed_df(
        spark, BOX_SCORE, [load(game_id) for game_id in range(1, 8)]
    )
    loads_df = loads_df.selectExpr("*", "nullif(10 * game_id, 60) AS slg_pct")
    attack, defence = families = infer_families(loads_df)
    assert (attack.stats, defence) == ((*BATTING, "slg_pct"), DEFENCE)
    features_df = feature_rows(History.of_loads(loads_df, families), attack)
    assert lookup(features_df, "game_id", "runs_avg", "slg_pct_avg") == {6: (3, 30)}

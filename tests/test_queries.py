"""Tests for the catalog queries on sample data, checked against reference SQL or invariants."""

from itertools import combinations

import numpy as np
import pytest

from gameform.operators.frames import aggregate
from gameform.operators.sampling import assign_batches, with_split
from gameform.queries import games, inputs, training_sets, training_sets_sql
from gameform.queries.catalog import QUERIES
from gameform.schema import GAME_KEY
from tests.compare import assert_same_rows, compare_all, run_sql, get_reference_sql

QUERIES_WITH_SQL = [query for query in QUERIES.values() if get_reference_sql(query)]


def is_within_sampling_tolerance(count, total, fraction):
    return abs(count - total * fraction) <= 2 * total**0.5 + 1


@pytest.fixture(scope="module")
def comparisons(spark, tiny_dir):
    return compare_all(spark, QUERIES_WITH_SQL, tiny_dir)


@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(comparisons, query):
    comparisons[query].result()


def test_overlapping_inserts_keep_one_candidate_row_per_key(spark, tiny_dir):
    result_df = games.overlapping_inserts(spark, tiny_dir)
    expected = run_sql(get_reference_sql(games.insert_if_absent), tiny_dir)
    assert_same_rows(
        result_df.select(*GAME_KEY, "origin"), expected.select([*GAME_KEY, "origin"])
    )

    candidates_sql = """SELECT team, game_id, min(row_id) AS row_id FROM box_score_updates
        WHERE game_date IS NOT NULL GROUP BY team, game_id, loaded_at::date"""
    candidates_by_key = {}
    for candidate in run_sql(candidates_sql, tiny_dir).to_pylist():
        candidates_by_key.setdefault(
            (candidate["team"], candidate["game_id"]), []
        ).append(candidate["row_id"])
    for row in result_df.collect():
        candidate_ids = candidates_by_key.get((row.team, row.game_id), [])
        assert row.offers == len(candidate_ids)
        assert row.origin == "stored" or row.row_id in candidate_ids


def test_approximate_outlier_bounds_are_exact_on_small_table(spark, tiny_dir):
    expected = run_sql(training_sets_sql.FENCE_BOUNDS, tiny_dir)
    assert_same_rows(training_sets.fence_bounds_approx(spark, tiny_dir), expected)


def test_approximate_outlier_bounds_stay_within_rank_error(spark, small_dir):
    steps = (
        training_sets.fence_bounds_approx(spark, small_dir).orderBy("step").collect()
    )
    for family, features_df in inputs.load_features(spark, small_dir).items():
        features_pdf = features_df.where("game_date < '2023-01-01'").toPandas()
        family_steps = [step for step in steps if step.family == family.name]
        assert tuple(step.feature for step in family_steps) == family.measures
        for step in family_steps:
            values = features_pdf[step.feature]
            probabilities = np.array([0.05, 0.95])
            assert all(
                np.quantile(values, probabilities - 0.001, method="lower") - 1e-9
                <= step[4:6]
            )
            assert all(
                np.quantile(values, probabilities + 0.001, method="higher") + 1e-9
                >= step[4:6]
            )
            features_pdf = features_pdf[
                values.between(step.lower_bound - 1e-9, step.upper_bound + 1e-9)
            ]
            assert (step.rows_in, step.removed) == (
                len(values),
                len(values) - len(features_pdf),
            )


def test_seasonal_percentiles_stay_within_rank_error(spark, small_dir):
    report = training_sets.feature_quantiles_approx(spark, small_dir).collect()
    probabilities = np.array([0.05, 0.25, 0.5, 0.75, 0.95])
    for family, features_df in inputs.load_features(spark, small_dir).items():
        features_pdf = features_df.selectExpr(
            "*", "year(game_date) AS season"
        ).toPandas()
        family_rows = [row for row in report if row.family == family.name]
        assert len(family_rows) == features_pdf.season.nunique() * len(family.measures)
        for row in family_rows:
            values = features_pdf[features_pdf.season == row.season][row.feature]
            assert row.n == len(values)
            assert all(
                np.quantile(values, probabilities - 0.001, method="lower") <= row[4:]
            )
            assert all(
                np.quantile(values, probabilities + 0.001, method="higher") >= row[4:]
            )


def test_split_holds_out_a_quarter_of_each_season_and_team(spark, small_dir):
    split_df = training_sets.train_test_split(spark, small_dir)
    for group_expr in ("1", "year(game_date)", "team"):
        keyed_df = split_df.selectExpr("*", f"{group_expr} AS part")
        counts_df = aggregate(
            keyed_df, ["family", "part"], "count_if(split = 'test')", "count(*)"
        )
        for _, _, test_count, total in counts_df.collect():
            assert is_within_sampling_tolerance(test_count, total, 1 / 4)


def test_batches_are_full_and_reshuffled_each_epoch(spark, small_dir):
    batches_pdf = training_sets.shuffle_batches(spark, small_dir).toPandas()
    total = len(run_sql(training_sets_sql.ATTACK_TRAINING_SET, small_dir))
    assert (
        len(batches_pdf.drop_duplicates(["epoch", *GAME_KEY]))
        == len(batches_pdf)
        == 2 * total
    )
    for _, shard in batches_pdf.groupby(["epoch", "shard"]):
        assert is_within_sampling_tolerance(len(shard), total, 1 / 8)
        assert shard.batch.value_counts().to_dict() == dict.fromkeys(
            range(len(shard) // 32), 32
        )

    pairs_by_epoch = {1: set(), 2: set()}
    for (epoch, _, _), batch in batches_pdf.groupby(["epoch", "shard", "batch"]):
        pairs_by_epoch[epoch].update(
            combinations(sorted(zip(batch.team, batch.game_id)), 2)
        )
    assert len(pairs_by_epoch[1] & pairs_by_epoch[2]) < 0.05 * len(pairs_by_epoch[1])


def test_splits_and_batches_do_not_depend_on_partitioning_or_row_order(
    spark, configure
):
    def collect_assignments(df):
        return with_split(
            assign_batches(df, ["id"], epochs=2, shards=3), ["id"]
        ).toArrow()

    expected = collect_assignments(spark.range(500))
    configure("spark.sql.shuffle.partitions", "3")
    assert_same_rows(
        collect_assignments(spark.range(499, -1, -1, numPartitions=5)), expected
    )

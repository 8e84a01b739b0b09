"""Test exact and approximate vector search against a brute-force reference."""

import math

import numpy as np
import pytest

from gameform.llm import collision_search, queries, queries_sql, vector_routing
from gameform.llm.collision_search import (
    CollisionIndex,
    LshSettings,
    nearest_neighbours,
)
from gameform.llm.pivot_index import PivotIndex
from gameform.llm.pivot_search import exact_top_k, quantize_embeddings
from tests.compare import assert_same_rows, run_sql
from tests.llm.samples import documents, sort_rows, rows_of, read_table_rows

COLUMNS = "vec_id bigint, embedding array<double>"

VALID_VECTORS = {
    1: [1.0, 0.0],
    2: [1.0, 0.0],
    3: [2.0, 1.0],
    4: [-1.0, 3.0],
    5: [1.0, 0.0],
    6: [7.0],
}
EDGE_CASE_ROWS = [
    *VALID_VECTORS.items(),
    (2, [1.0, 0.0]),
    (3, [9.0, 9.0]),
    (None, [5.0, 5.0]),
    (7, None),
    (8, [None, 1.0]),
    (9, [math.nan, 1.0]),
    (10, [-math.inf, 1.0]),
    (11, [0.0, 0.0]),
    (12, []),
    (13, []),
]


def brute_force(vectors, query_ids, k):
    rows = []
    for query_id in query_ids:
        query = vectors[query_id]
        scored = sorted(
            (-np.dot(query, vector).item(), vec_id)
            for vec_id, vector in vectors.items()
            if vec_id != query_id and len(vector) == len(query)
        )
        rows += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(scored[:k], 1)
        ]
    return sort_rows(rows)


def make_clustered_vectors(count, dim, seed=0):
    rng = np.random.default_rng(seed)
    centroids = 200 * rng.normal(size=(12, dim))
    return centroids[rng.integers(12, size=count)] + 6 * rng.normal(size=(count, dim))


def test_approximate_search_handles_edge_cases(spark):
    vectors_df = documents(spark, EDGE_CASE_ROWS, COLUMNS)
    assert rows_of(nearest_neighbours(vectors_df, vectors_df, 9)) == brute_force(
        VALID_VECTORS, VALID_VECTORS, 9
    )


def test_exact_search_handles_edge_cases(spark):
    vectors_df = quantize_embeddings(documents(spark, EDGE_CASE_ROWS, COLUMNS), 2)
    searchable_vectors = VALID_VECTORS | {11: [0, 0], 12: [], 13: []}
    vectors = {
        vec_id: 2 * np.array(vector, np.int64)
        for vec_id, vector in searchable_vectors.items()
    }
    assert rows_of(exact_top_k(vectors_df, vectors_df, 3)) == brute_force(
        vectors, vectors, 3
    )


@pytest.mark.parametrize("search", [nearest_neighbours, exact_top_k])
def test_returns_no_rows_when_either_input_is_empty(spark, search):
    vectors_df, empty_df = (
        quantize_embeddings(documents(spark, rows, COLUMNS), 1)
        for rows in (VALID_VECTORS.items(), [])
    )
    assert (
        search(vectors_df, empty_df, 3).count()
        == search(empty_df, vectors_df, 3).count()
        == 0
    )


@pytest.mark.parametrize("search", [nearest_neighbours, exact_top_k])
def test_breaks_ties_between_duplicates_by_lowest_id_across_blocks(spark, search):
    vectors_df = spark.range(300).selectExpr(
        "id AS vec_id",
        "IF(id % 3 = 0, array(9L, 9L), array(id % 7, -id % 5)) AS embedding",
    )
    result_df = search(
        vectors_df, vectors_df.filter("vec_id % 3 = 0"), 2, block_rows=40
    )
    assert rows_of(result_df, "query_id", "rank", "vec_id") == sort_rows(
        (query_id, rank, vec_id)
        for query_id in range(0, 300, 3)
        for rank, vec_id in enumerate(
            [vec_id for vec_id in (0, 3, 6) if vec_id != query_id][:2], 1
        )
    )


@pytest.mark.parametrize("spread", [2, 1000, 10**9])
def test_pivot_index_is_exact_with_ties_and_scores_beyond_float64_precision(spread):
    vectors = np.random.default_rng(1).integers(-spread, spread, size=(1500, 4))
    query_ids = np.arange(0, 1500, 50)
    neighbour_ids, scores = PivotIndex(vectors).search(vectors[query_ids], query_ids, 5)
    assert brute_force(dict(enumerate(vectors)), query_ids.tolist(), 5) == sort_rows(
        (query_id, rank, *pair)
        for query_id, *top_k in zip(
            query_ids.tolist(), neighbour_ids.tolist(), scores.tolist()
        )
        for rank, pair in enumerate(zip(*top_k), 1)
    )


def test_pivot_index_prunes_most_rings_for_clustered_vectors():
    vectors = make_clustered_vectors(8000, 16).astype(np.int64)
    query_ids = np.arange(100)
    index = PivotIndex(vectors)
    _, scores = index.search(vectors[query_ids], query_ids, 5)
    dot_products = vectors[query_ids] @ vectors.T
    dot_products[query_ids, query_ids] = dot_products.min()
    assert (scores == -np.sort(-dot_products)[:, :5]).all()
    assert index.rings_opened < 0.25 * len(query_ids) * len(index.rings)


@pytest.mark.parametrize(
    ("search", "recall"), [(exact_top_k, 1), (nearest_neighbours, 0.9)]
)
def test_search_probes_few_blocks_for_clustered_vectors(
    spark, monkeypatch, search, recall
):
    def search_blocks_spy(blocks_df, queries_df, *args):
        probe_counts.append(queries_df.selectExpr("sum(size(blocks))").first()[0])
        return search_blocks(blocks_df, queries_df, *args)

    probe_counts = []
    search_blocks = vector_routing.search_blocks
    monkeypatch.setattr(vector_routing, "search_blocks", search_blocks_spy)
    vectors = dict(enumerate(make_clustered_vectors(3000, 8).astype(np.int64).tolist()))
    vectors_df = documents(
        spark, vectors.items(), "vec_id bigint, embedding array<int>"
    )
    actual = rows_of(
        search(vectors_df, vectors_df.filter("vec_id < 60"), 5, block_rows=125)
    )
    assert len(actual) == 300
    assert len(set(actual) & set(brute_force(vectors, range(60), 5))) >= recall * 300
    assert sum(probe_counts) < 0.3 * 60 * 24


def test_accepts_large_query_when_only_self_score_would_overflow():
    vectors = np.array([[5 * 10**9, 1], [3, 4], [90, -2], [-7, 7]])
    neighbour_ids, scores = PivotIndex(vectors).search(vectors[:2], np.arange(2), 1)
    assert (neighbour_ids.tolist(), scores.tolist()) == (
        [[2], [0]],
        [[45 * 10**10 - 2], [15 * 10**9 + 4]],
    )


def test_raises_when_scores_may_overflow():
    vectors = np.full((3, 2), 1 << 40)
    with pytest.raises(OverflowError):
        PivotIndex(vectors).search(vectors, np.arange(3), 1)


@pytest.mark.parametrize("shape", ["sphere", "uneven lengths", "clusters", "plane"])
def test_collision_index_reaches_90_percent_recall_in_single_block(shape):
    rng = np.random.default_rng(2)
    normal = rng.normal(size=(4000, 64))
    vectors = {
        "sphere": normal / np.linalg.norm(normal, axis=1, keepdims=True),
        "uneven lengths": normal * rng.lognormal(size=(4000, 1)),
        "clusters": make_clustered_vectors(4000, 200),
        "plane": normal[:, :2],
    }[shape]
    query_ids, neighbour_ids, _ = CollisionIndex(vectors, 10, LshSettings()).search(
        vectors[:60], np.arange(60)
    )
    hits = 0
    for query_id in range(60):
        exact = [
            vec_id
            for vec_id in np.argsort(-vectors @ vectors[query_id])[:11]
            if vec_id != query_id
        ][:10]
        hits += len(set(neighbour_ids[query_ids == query_id]) & set(exact))
    assert hits >= 0.9 * 600


@pytest.mark.parametrize("count", [1, 4, 255, 256, 700])
def test_collision_index_results_are_independent_of_batch_size(count, monkeypatch):
    vectors = np.random.default_rng(3).integers(1, 6, (count, 5)) - 2.5
    index = CollisionIndex(vectors, 7, LshSettings())
    query_ids = np.arange(min(count, 40))
    batched_result = index.search(vectors[query_ids], query_ids)
    assert batched_result[0].tolist() == query_ids.repeat(min(7, count - 1)).tolist()

    monkeypatch.setattr(collision_search, "PAIRS_AT_ONCE", 1)
    monkeypatch.setattr(collision_search, "COMPONENTS_AT_ONCE", 1)
    assert np.array_equal(index.search(vectors[query_ids], query_ids), batched_result)


def test_collision_index_verifies_small_fraction_of_pairs():
    vectors = make_clustered_vectors(8000, 16)
    query_ids = np.arange(100)
    index = CollisionIndex(vectors, 5, LshSettings())
    index.search(vectors[query_ids], query_ids)
    assert index.pairs_verified < 0.25 * len(query_ids) * len(vectors)


def test_approximate_neighbours_query_has_high_recall_and_exact_scores(spark, tiny_dir):
    vectors = {
        row["vec_id"]: row["embedding"]
        for row in read_table_rows(tiny_dir, "embeddings")
    }
    exact = brute_force(vectors, [vec_id for vec_id in vectors if vec_id % 20 == 0], 20)
    actual = rows_of(queries.approximate_neighbours(spark, tiny_dir))
    assert [row[:2] for row in actual] == [row[:2] for row in exact]
    assert len({row[::2] for row in actual} & {row[::2] for row in exact}) >= 0.9 * len(
        exact
    )
    for query_id, _, vec_id, score in actual:
        assert score == pytest.approx(
            np.dot(vectors[query_id], vectors[vec_id]), abs=1e-14
        )


def test_exact_neighbours_query_matches_reference_sql(spark, tiny_dir):
    expected = run_sql(queries_sql.EXACT_NEIGHBOURS, tiny_dir)
    assert_same_rows(queries.exact_neighbours(spark, tiny_dir), expected)

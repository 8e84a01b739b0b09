"""Test product quantization against brute force, and pruning by the equal-average bound."""

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from pyspark.errors import PythonException

from gameform.llm import queries, queries_sql
from gameform.llm.equal_average import nearest_entries
from gameform.llm.vector_codes import Codebooks, quantize_vectors, train_codebooks
from tests.compare import assert_same_rows, run_sql
from tests.llm.samples import documents, sort_rows, rows_of

COLUMNS = "vec_id bigint, embedding array<double>"


def small_vectors(max_count):
    shapes = st.tuples(st.integers(1, max_count), st.just(3))
    return arrays(np.int64, shapes, elements=st.integers(-3, 3))


def nearest(point, codebook):
    distances = [sum((x - y) ** 2 for x, y in zip(point, entry)) for entry in codebook]
    return distances.index(min(distances)), min(distances)


def brute_force(vectors, subvector_dim, num_entries, iterations):
    """Return the codebooks and each vector's code and error. Vectors must be sorted by ID."""
    codebooks, subspace_results = [], []
    for start in range(0, len(vectors[0]), subvector_dim):
        points = [vector[start : start + subvector_dim] for vector in vectors]
        codebook = points[:num_entries]
        for _ in range(iterations):
            assignments = [nearest(point, codebook)[0] for point in points]
            for index in set(assignments):
                members = [
                    point
                    for point, cluster in zip(points, assignments)
                    if cluster == index
                ]
                codebook[index] = [
                    sum(column) // len(members) for column in zip(*members)
                ]
        codebooks.append(codebook)
        subspace_results.append([nearest(point, codebook) for point in points])
    by_vector = (tuple(zip(*parts)) for parts in zip(*subspace_results))
    return codebooks, [(bytes(indexes), sum(errors)) for indexes, errors in by_vector]


def table(spark, rows):
    conflicting_cols_df = documents(spark, rows, COLUMNS).selectExpr(
        "*", "1 AS code", "2 AS error", "3 AS x"
    )
    return quantize_vectors(conflicting_cols_df, scale=1)


@given(small_vectors(20), small_vectors(12))
def test_finds_nearest_entry_and_breaks_ties_by_lowest_index(points, entries):
    result = nearest_entries(points, entries)
    assert list(zip(result.indexes, result.distances)) == [
        nearest(point, entries) for point in points
    ]


def test_search_continues_when_bound_equals_best_distance():
    result = nearest_entries(np.array([[0, 0]]), np.array([[-1, -1], [1, 1], [5, 5]]))
    assert (result.indexes.tolist(), result.comparisons) == ([0], 2)


def test_search_prunes_entries_with_distant_sums():
    rng = np.random.default_rng(0)
    vectors = rng.integers(0, 4000, (1064, 1)) + rng.integers(-30, 30, (1064, 8))
    assert nearest_entries(vectors[64:], vectors[:64]).comparisons < 0.05 * 64 * 1000


def test_codes_match_brute_force_on_edge_cases(spark):
    vectors = np.random.default_rng(1).integers(-9, 9, (40, 6)).tolist()
    valid_rows = [
        (0, vectors[1]),
        *enumerate(vectors[1:], 1),
        (39, vectors[39]),
        (50, [2]),
        (None, []),
    ]
    invalid_rows = [
        (-1, None),
        (-2, [1.0, None]),
        (-3, [float("nan")] * 6),
        (-4, [float("-inf")]),
    ]
    vectors_df = table(
        spark,
        invalid_rows
        + [(vec_id, [x + 0.5 for x in vector]) for vec_id, vector in valid_rows[::-1]],
    )

    expected_entries, encoded = brute_force(
        [(vector + [0] * 6)[:6] for _, vector in valid_rows], 2, 5, iterations=3
    )
    codebooks = train_codebooks(vectors_df, parts=3, entries=5, iterations=3)
    assert codebooks.entries.tolist() == expected_entries
    expected = sort_rows(
        (vec_id, *result) for (vec_id, _), result in zip(valid_rows, encoded)
    )
    assert rows_of(codebooks.encode(vectors_df)) == expected


def test_large_components_stay_exact_and_error_is_null_on_int64_overflow(spark):
    vectors = [[0, 1], [2**40, 3], [5, 5], [-(2**50), 0]]
    vectors_df = table(spark, list(enumerate(vectors)))
    _, encoded = brute_force(vectors, 2, 2, iterations=1)
    expected = [(code, error if error < 2**63 else None) for code, error in encoded]
    codes_df = train_codebooks(vectors_df, parts=1, entries=2, iterations=1).encode(
        vectors_df
    )
    assert [row[1:] for row in rows_of(codes_df)] == expected
    assert {error is None for _, error in expected} == {True, False}


def test_saved_codebooks_are_lossless_when_every_vector_has_an_entry(spark, tmp_path):
    vectors_df = table(spark, [(1, [1, 2, 3, 4]), (2, [-5, 6, 7, 8])])
    train_codebooks(vectors_df, parts=2, entries=16, iterations=1).save(
        spark, str(tmp_path / "books")
    )
    codebooks = Codebooks.load(spark, str(tmp_path / "books"))
    assert rows_of(codebooks.decode(codebooks.encode(vectors_df))) == rows_of(
        vectors_df
    )


def test_quantization_clamps_to_int64_range(spark):
    assert table(spark, [(1, [1e30, -1e30])]).first().embedding == [2**63 - 1, -(2**63)]


def test_null_code_decodes_to_null_vector(spark):
    rows = [(1, None), (2, b"\1\0"), (3, None), (4, b"\0\1")]
    codes_df = spark.createDataFrame(rows, "vec_id bigint, code binary").coalesce(1)
    decoded_df = Codebooks(np.arange(8).reshape(2, 2, 2)).decode(codes_df)
    assert dict(decoded_df.collect()) == {
        1: None,
        2: [2, 3, 4, 5],
        3: None,
        4: [0, 1, 6, 7],
    }


@pytest.mark.parametrize("foreign", [[b"\0", b"\0\1\0"], [b"\0\2"]])
def test_decode_rejects_codes_from_incompatible_codebooks(spark, foreign):
    codes_df = spark.createDataFrame(
        enumerate(foreign), "vec_id bigint, code binary"
    ).coalesce(1)
    with pytest.raises(PythonException, match="2 indexes below 2"):
        Codebooks(np.arange(8).reshape(2, 2, 2)).decode(codes_df).collect()


@pytest.mark.parametrize("rows, expected", [([], []), ([(1, [])], [(1, b"\0\0", 0)])])
def test_handles_empty_input_and_empty_vectors(spark, rows, expected):
    vectors_df = table(spark, rows)
    assert (
        rows_of(train_codebooks(vectors_df, 2, 4, iterations=1).encode(vectors_df))
        == expected
    )


def test_vector_codes_query_matches_reference_sql(spark, small_dir, tmp_path):
    embeddings_df = spark.read.parquet(f"{small_dir}/embeddings.parquet")
    partly_labelled_df = embeddings_df.selectExpr(
        "vec_id", "embedding", "nullif(label, 3) AS label"
    )
    partly_labelled_df.write.parquet(f"{tmp_path}/embeddings.parquet")
    expected = run_sql(queries_sql.VECTOR_CODES, str(tmp_path))
    assert_same_rows(queries.vector_codes(spark, str(tmp_path)), expected)

"""Test the Jaccard join against a brute-force all-pairs comparison. All texts are synthetic."""

from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from gameform.llm import jaccard, queries, queries_sql
from gameform.llm.batches import lengths_to_offsets
from gameform.llm.jaccard import jaccard_join
from gameform.llm.set_skipping import BlockIndex, SkippingJoin
from tests.compare import assert_same_rows, run_sql
from tests.llm.samples import (
    documents,
    sort_rows,
    edge_case_rows,
    generate_text,
    rows_of,
)


def make_shingles(text, width):
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - width + 1, 1)) if words else ()
    return {tuple(words[start : start + width]) for start in starts}


def find_similar_pairs(sets, threshold_pct):
    return {
        (j, i): len(left & right)
        for (i, left), (j, right) in combinations(enumerate(sets), 2)
        if left and 100 * len(left & right) >= threshold_pct * len(left | right)
    }


def brute_force(rows, width, threshold_pct):
    sets = [make_shingles(text, width) for _, text in rows]
    labels = list(range(len(rows)))
    for i, j in find_similar_pairs(sets, threshold_pct):
        labels = [labels[i] if label == labels[j] else label for label in labels]
    labeled_ids = sorted(
        (row[0], label) for row, label in zip(rows, labels) if row[0] is not None
    )
    component_ids = {label: doc_id for doc_id, label in reversed(labeled_ids)}
    return sort_rows(
        (row[0], len(shingles), component_ids.get(label))
        for row, shingles, label in zip(rows, sets, labels)
    )


def count_links(rows, width, threshold_pct):
    pairs = find_similar_pairs(
        [make_shingles(text, width) for _, text in rows], threshold_pct
    )
    degrees = Counter(node for pair in pairs for node in pair)
    return sort_rows((doc_id, degrees[i]) for i, (doc_id, _) in enumerate(rows))


def apply_random_edits(text, seed, num_edits):
    words = text.split()
    rng = np.random.default_rng(seed)
    for position in rng.choice(len(words), num_edits, replace=False):
        words[position] = f"edit{rng.integers(3)}"
    return " ".join(words)


def local_join(sets, threshold_pct):
    """Join locally and return the index, join and pairs. `sets` must be in ascending size order."""
    token_lists = [sorted(tokens) for tokens in sets]
    prefixes = [
        tokens[: (100 - threshold_pct) * len(tokens) // 100 + 1]
        for tokens in token_lists
    ]
    sizes, prefix_lengths = (
        np.array(list(map(len, lists))) for lists in (token_lists, prefixes)
    )
    positions = np.concatenate([np.arange(length) for length in prefix_lengths])
    index = BlockIndex(
        sizes,
        lengths_to_offsets(prefix_lengths),
        np.concatenate(prefixes),
        positions,
        threshold_pct,
    )
    join = SkippingJoin(
        lengths_to_offsets(sizes), np.concatenate(token_lists), index, threshold_pct
    )
    results = join.answers()
    pairs = {(i, j): overlap for i, *matches in results for j, overlap in zip(*matches)}
    return index, join, pairs


@pytest.fixture(scope="module")
def families():
    """Build near-duplicates above and below the threshold, a chain, and texts sharing a passage."""
    texts = [apply_random_edits(generate_text(n % 3, 60), n, n % 6) for n in range(90)]
    chain_words = generate_text(7, 200).split()
    texts += [" ".join(chain_words[start : start + 50]) for start in range(0, 100, 4)]
    texts += [
        f"{generate_text(8, 40)} {generate_text(100 + n, n % 12)}" for n in range(40)
    ]
    return list(zip(np.random.default_rng(0).permutation(len(texts)).tolist(), texts))


@given(
    st.lists(st.sets(st.integers(0, 11), min_size=1), min_size=1), st.integers(1, 100)
)
def test_local_join_finds_all_pairs_and_overlaps(sets, threshold_pct):
    sets = sorted(sets, key=len)
    assert local_join(sets, threshold_pct)[2] == find_similar_pairs(sets, threshold_pct)


def test_near_duplicates_skip_index_entries_and_derive_most_overlaps():
    def make_variant(variant_id, num_edits):
        return {
            *range(100 - num_edits),
            *(-20 * variant_id - offset - 1 for offset in range(num_edits)),
        }

    sets = [
        make_variant(variant_id, num_edits)
        for variant_id, num_edits in enumerate([12, 2] * 40)
    ]
    index, join, pairs = local_join(sets, 85)
    assert pairs == find_similar_pairs(sets, 85)
    assert index.entries_skipped > 0
    assert join.overlaps_counted == 39
    assert join.overlaps_derived == len(pairs) - 39


def test_components_match_brute_force_on_edge_cases(spark):
    rows = [
        *edge_case_rows(),
        (20, "NO id\tat  all"),
        (21, "a b"),
        (22, "b a"),
        (23, "É b"),
        (24, "é b"),
    ]
    rows += [(None, "only a null id"), (None, "ONLY a null id"), (25, ""), (25, "")]
    docs = documents(spark, rows).selectExpr(
        "*", "1 AS set_no", "2 AS n_shingles", "3 AS row_no"
    )
    assert rows_of(jaccard_join(docs, 4, 85).components()) == brute_force(rows, 4, 85)


def test_similarity_threshold_is_inclusive(spark):
    words = [f"w{n}" for n in range(20)]
    rows = [(1, " ".join(words)), (2, " ".join(words[:17])), (3, " ".join(words[4:]))]
    components_df = jaccard_join(documents(spark, rows), 1, 85).components()
    assert rows_of(components_df) == [(1, 20, 1), (2, 17, 1), (3, 16, 3)]


@pytest.mark.parametrize("piece_sets", [512, 3])
def test_finds_all_links_regardless_of_chunk_size(spark, families, piece_sets):
    join = jaccard_join(documents(spark, families), 3, 80, piece_sets)
    assert rows_of(join.components()) == brute_force(families, 3, 80)

    set_id_by_doc = dict(rows_of(join.members, "doc_id", "set_no"))
    set_ids = [set_id_by_doc[doc_id] for doc_id, _ in families]
    pairs = find_similar_pairs([make_shingles(text, 3) for _, text in families], 80)
    set_overlaps = {
        (set_ids[i], set_ids[j]): overlap for (i, j), overlap in pairs.items()
    }
    expected = {
        (max(pair), min(pair), overlap)
        for pair, overlap in set_overlaps.items()
        if len({*pair}) == 2
    }
    assert rows_of(join.pairs()) == sort_rows(expected)


@pytest.mark.parametrize("piece_sets", [512, 3])
def test_counts_each_link_once_across_partitions_chunks_and_duplicates(
    spark, families, piece_sets
):
    rows = [*families, *families[:20], *edge_case_rows()]
    join = jaccard_join(documents(spark, rows), 3, 80, piece_sets)
    assert max(Counter(rows_of(join.visits, "set_no")).values()) > 1
    assert rows_of(join.link_counts()) == count_links(rows, 3, 80)


def test_components_match_brute_force_without_broadcast_joins(
    spark, families, monkeypatch, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(jaccard, "is_small", lambda _: False)
    components_df = jaccard_join(documents(spark, families), 3, 80).components()
    assert rows_of(components_df) == brute_force(families, 3, 80)


def test_near_duplicate_cluster_avoids_comparing_all_chunk_pairs(spark, monkeypatch):
    captured_dfs = []
    original_fn = jaccard._stray_meetings

    def capture_result(*args):
        captured_dfs.append(original_fn(*args))
        return captured_dfs[-1]

    monkeypatch.setattr(jaccard, "_stray_meetings", capture_result)
    rows = [(n, f"{generate_text(1, 80)} ending{n}") for n in range(400)]
    components_df = jaccard_join(documents(spark, rows), piece_sets=20).components()
    assert set(rows_of(components_df, "component_id")) == {(0,)}
    assert [df.count() for df in captured_dfs] == [0]


def test_empty_input_returns_no_rows(spark):
    join = jaccard_join(documents(spark, []))
    assert (
        rows_of(join.components())
        == rows_of(join.pairs())
        == rows_of(join.link_counts())
        == []
    )


def test_similar_documents_matches_reference_sql(spark, small_dir):
    expected = run_sql(queries_sql.SIMILAR_DOCUMENTS, small_dir)
    assert_same_rows(queries.similar_documents(spark, small_dir), expected)

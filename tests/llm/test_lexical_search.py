"""Test BM25 ranking against a brute-force reference. All texts are synthetic."""

import math
import re
from collections import Counter

import pyarrow as pa
import pytest

from gameform.llm import queries, queries_sql
from gameform.llm.lexical_search import (
    Bm25Params,
    group_identical_bags,
    rank_documents,
    compute_term_frequencies,
)
from tests.compare import assert_same_rows, run_sql
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    sort_rows,
    edge_case_rows,
    generate_text,
    rows_of,
)

ITEMS = "item_id bigint, text string"
SCORING = Bm25Params(k1_tenths=8, b_percent=90)


def count_terms(text):
    return Counter(re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower()))


def brute_force(rows, items, k):
    bags = [(doc_id, bag) for doc_id, text in rows if (bag := count_terms(text))]
    total_terms = sum(bag.total() for _, bag in bags)
    doc_freqs = Counter(term for _, bag in bags for term in bag)

    def score(bag, terms):
        norm = 10 + 90 * bag.total() * len(bags) // total_terms
        return sum(
            math.floor(1000 * math.log((2 * len(bags) + 2) / (2 * doc_freqs[term] + 1)))
            * (10**9 * bag[term] // (1000 * bag[term] + 8 * norm))
            for term in terms
        )

    results = []
    for item_id in {item_id for item_id, _ in items}:
        terms = {
            term
            for row_id, text in items
            if row_id == item_id
            for term in count_terms(text)
        }
        scored = [(doc_id, score(bag, terms)) for doc_id, bag in bags]
        scored.sort(key=lambda row: (-row[1], row[0] is None, row[0]))
        results += [
            (item_id, rank, *row) for rank, row in enumerate(scored[:k], 1) if row[1]
        ]
    return sort_rows(results)


@pytest.mark.parametrize("lot_bytes", [10**6, 500])
def test_ranking_matches_brute_force_on_edge_cases(spark, lot_bytes):
    # Two groups of documents with interleaved IDs tie on the query "quick".
    tied_rows = [
        (100 + n, f"Quick {'fox' if n % 2 else 'words'} filler{n}") for n in range(30)
    ]
    rows = [
        *edge_case_rows(),
        *tied_rows[::-1],
        (None, "quick fox too"),
        (None, "no id at all"),
    ]
    rows += [(200 + n, generate_text(n, 5 + 3 * n)) for n in range(40)]
    items = [
        *enumerate(EDGE_CASE_TEXTS[:-2]),
        (20, "quick"),
        (21, generate_text(3, 9)),
        (22, "unheard"),
    ]
    items += [(23, "fox FOX"), (23, "fox FOX"), (23, "same"), (None, "ID")]
    ranked_df = rank_documents(
        documents(spark, rows).selectExpr(
            "*", "1 AS terms", "2 AS length", "3 AS item_id"
        ),
        documents(spark, items, ITEMS).selectExpr("*", "4 AS doc_id"),
        k=4,
        scoring=SCORING,
        lot_bytes=lot_bytes,
    )
    assert rows_of(ranked_df) == brute_force(rows, items, k=4)


def test_groups_documents_differing_only_in_out_of_vocabulary_terms(spark):
    rows = [(n, f"red other{n} RED, blue") for n in range(500, 0, -1)] + [
        (900, "red blue blue")
    ]
    bags_df = compute_term_frequencies(
        documents(spark, rows), pa.array([b"blue", b"red"])
    )
    groups_df = group_identical_bags(
        bags_df.selectExpr("*", "IF(doc_id = 2, 90, 100) AS norm"), k=3
    )
    actual = rows_of(groups_df.selectExpr("counts", "sort_array(members)"))
    assert actual == [([1, 2], [1, 3, 4]), ([1, 2], [2]), ([2, 1], [900])]


@pytest.mark.parametrize(
    "rows, items", [([], [(1, "word")]), ([(1, "word")], []), ([(1, None)], [(1, "?")])]
)
def test_returns_no_matches_when_either_input_has_no_terms(spark, rows, items):
    assert (
        rows_of(
            rank_documents(documents(spark, rows), documents(spark, items, ITEMS), 3)
        )
        == []
    )


def test_benchmark_query_matches_reference_sql(spark, small_dir):
    expected = run_sql(queries_sql.BENCHMARK_MATCHES, small_dir)
    assert_same_rows(queries.benchmark_matches(spark, small_dir), expected)

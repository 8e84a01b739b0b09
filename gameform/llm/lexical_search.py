"""BM25 document ranking for a set of queries, scoring each distinct bag of words once.

1. One scan reduces every document to its length and its bag of words over the query vocabulary.
2. Documents with the same bag and length norm get the same score for every query. They are grouped
   by hash, and the bags themselves are compared to rule out collisions.
3. Each group is scored once, and a query's top groups are expanded to their lowest document ids.

Scores are integers, so ties are exact and results do not depend on partitioning.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from gameform.llm.batches import (
    TEXT_BYTES,
    binary_array,
    get_value_bytes,
    slice_batches,
    list_array,
    map_texts,
    get_offsets,
    offsets_to_segment_ids,
)
from gameform.operators.dedup import first_per_key
from gameform.operators.frames import aggregate, union_all
from gameform.sources.scratch import materialize, materialized

# Average number of bytes of query text collected and broadcast per batch.
QUERY_BATCH_BYTES = 8 << 20

# Number of (document group, term) postings scored at a time.
POSTINGS_PER_SLICE = 1 << 20

# Terms consist of ASCII letters, ASCII digits and non-ASCII bytes. Any other byte maps to 0.
_CASE_FOLD_TABLE = bytes(
    byte * (byte > 0x7F or chr(byte).isalnum()) for byte in range(256)
).lower()

_DOC_ID_ORDER = "doc_id NULLS LAST"


@dataclass(frozen=True)
class Bm25Params:
    """BM25 parameters: k1 (term frequency saturation) in tenths, b (length penalty) in percent."""

    k1_tenths: int = 12
    b_percent: int = 75

    def weight(self, num_docs: int) -> str:
        """Return SQL for a term's IDF weight, given its document frequency in `holders`."""
        return f"floor(1000 * ln(double({2 * num_docs + 2}) / (2 * holders + 1)))"

    def norm(self, num_docs: int, total_terms: int) -> str:
        """Return SQL for a document's `length` norm, which is 100 at the mean document length."""
        scaled_length = f"CAST({self.b_percent} * length AS decimal(18)) * {num_docs}"
        return f"{100 - self.b_percent} + {scaled_length} DIV {max(total_terms, 1)}"

    def saturation(self, counts: np.ndarray, norms: np.ndarray) -> np.ndarray:
        """Return the saturated term frequency factor, in millionths of the term's weight."""
        return 1_000_000_000 * counts // (1000 * counts + self.k1_tenths * norms)


def rank_documents(
    docs: DataFrame,
    queries: DataFrame,
    k: int,
    scoring: Bm25Params = Bm25Params(),
    lot_bytes: int = QUERY_BATCH_BYTES,
) -> DataFrame:
    """Return `item_id`, `rank`, `doc_id` and `score` for each query's top `k` nonzero-score matches.

    `queries` has `item_id` and `text`, and each distinct query term counts once. Ties are broken by
    ascending `doc_id`, nulls last. Texts are not truncated. Null or empty texts have no terms: such
    documents are excluded from the corpus statistics, and such queries match nothing. Duplicate
    documents are counted and ranked separately. Rows with the same `item_id`, including null, form
    one query with the union of their terms. Returns no rows if either input is empty.

    Queries are processed in batches of about `lot_bytes`, with one document scan per batch.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries = queries.selectExpr(
        "bigint(item_id) AS item_id", f"{TEXT_BYTES} AS text"
    ).distinct()
    (total_bytes,) = queries.selectExpr("coalesce(sum(16 + length(text)), 1)").first()
    num_batches = -(-total_bytes // lot_bytes)
    candidates_df = union_all(
        _search_query_batch(
            docs,
            _Lot.of(
                queries.filter(f"pmod(xxhash64(item_id), {num_batches}) = {batch_id}")
            ),
            k,
            scoring,
        )
        for batch_id in range(num_batches)
    )
    rank_sql = f"row_number() OVER (PARTITION BY item_id ORDER BY score DESC, {_DOC_ID_ORDER}) AS rank"
    top_groups_df = first_per_key(
        candidates_df, ["item_id"], "score DESC, array_min(members) NULLS LAST", k
    )
    matches_df = top_groups_df.selectExpr(
        "item_id", "explode(members) AS doc_id", "score"
    )
    return matches_df.selectExpr("item_id", rank_sql, "doc_id", "score").filter(
        f"rank <= {k}"
    )


def split_terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Tokenize UTF-8 texts, returning the ASCII-lowercased terms and each text's offset into them."""
    data = np.frombuffer(
        get_value_bytes(texts).tobytes().translate(_CASE_FOLD_TABLE), np.uint8
    )
    is_term_byte = data != 0
    offsets = get_offsets(texts)
    follows_boundary = np.concatenate([[True], ~is_term_byte])
    follows_boundary[offsets] = True
    is_term_start = is_term_byte & follows_boundary[:-1]
    term_bytes = data[is_term_byte]
    terms = binary_array(
        term_bytes,
        np.append(np.flatnonzero(is_term_start[is_term_byte]), len(term_bytes)),
    )
    return terms, np.searchsorted(np.flatnonzero(is_term_start), offsets)


def compute_term_frequencies(docs: DataFrame, vocabulary: pa.Array) -> DataFrame:
    """Return each document's `length` in terms, its in-vocabulary `terms` and their `counts`."""
    vocabulary_broadcast = docs.sparkSession.sparkContext.broadcast(vocabulary)
    output_schema = "length bigint, terms array<int>, counts array<int>"
    return map_texts(
        docs,
        lambda texts: _count_terms(texts, vocabulary_broadcast.value),
        output_schema,
    )


def group_identical_bags(bags_df: DataFrame, k: int) -> DataFrame:
    """Return one row per distinct bag of words and `norm`, with its lowest `k` ids as `members`.

    The remaining members cannot be in any query's top `k`. Dropping them before the shuffle avoids
    a hot key when one group covers most of the corpus. Bags are only compared when hashes match.
    """
    group_keys = ["hash", "norm", "terms", "counts"]
    hashed_df = bags_df.selectExpr("*", "xxhash64(norm, terms, counts) AS hash")
    first_k_df = first_per_key(hashed_df, group_keys, _DOC_ID_ORDER, k)
    return aggregate(
        first_k_df, group_keys, "collect_list(struct(doc_id)).doc_id AS members"
    ).drop("hash")


@dataclass(frozen=True)
class _Lot:
    """A query batch: its `ids`, its `vocabulary`, and each query's `terms` as vocabulary indexes."""

    ids: pa.Array
    vocabulary: pa.Array
    terms: pa.Array

    @classmethod
    def of(cls, queries: DataFrame) -> "_Lot":
        ids, texts = (column.combine_chunks() for column in queries.toArrow().columns)
        vocabulary = split_terms(texts)[0].unique()
        _, terms, _ = _count_terms(texts, vocabulary)
        pairs = pa.table(
            {
                "id": ids.take(offsets_to_segment_ids(get_offsets(terms))),
                "term": terms.values,
            }
        )
        terms_by_query = pairs.group_by("id").aggregate([("term", "distinct")])
        ids, terms = (column.combine_chunks() for column in terms_by_query.columns)
        return cls(ids, vocabulary, terms)


def _search_query_batch(
    docs: DataFrame, query_batch: _Lot, k: int, scoring: Bm25Params
) -> DataFrame:
    """Return `item_id`, `score` and `members` of groups covering each query's top `k` documents."""
    with materialized(
        compute_term_frequencies(docs, query_batch.vocabulary).filter("length > 0"),
        "bags",
    ) as bags_df:
        num_docs, total_terms = bags_df.selectExpr(
            "count(*)", "coalesce(sum(length), 0)"
        ).first()
        terms_df = bags_df.selectExpr("explode(terms) AS term")
        doc_frequencies_df = aggregate(terms_df, ["term"], "count(*) AS holders")
        term_ids, idf_values = (
            doc_frequencies_df.selectExpr("term", scoring.weight(num_docs))
            .toArrow()
            .columns
        )
        idf_weights = np.zeros(len(query_batch.vocabulary), np.int64)
        idf_weights[term_ids.to_numpy()] = idf_values.to_numpy()
        query_broadcast = docs.sparkSession.sparkContext.broadcast(
            (query_batch.ids, query_batch.terms, idf_weights)
        )

        def score_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for groups in slice_batches(batches, "terms", POSTINGS_PER_SLICE):
                yield _top_k_groups(groups, *query_broadcast.value, k, scoring)

        with_norms_df = bags_df.selectExpr(
            "*", f"{scoring.norm(num_docs, total_terms)} AS norm"
        ).drop("length")
        groups_df = group_identical_bags(with_norms_df.filter("size(terms) > 0"), k)
        top_groups_df = groups_df.selectExpr(
            "*", "array_min(members) AS first_id"
        ).mapInArrow(
            score_groups, "item_id bigint, score bigint, members array<bigint>"
        )
        return materialize(top_groups_df, "best-classes")


def _count_terms(
    texts: pa.Array, vocabulary: pa.Array
) -> tuple[np.ndarray, pa.Array, pa.Array]:
    """Return each text's length in terms, its sorted in-vocabulary term ids, and their counts."""
    terms, offsets = split_terms(texts)
    term_ids = pc.index_in(terms, vocabulary).fill_null(-1).to_numpy()
    packed_pairs, counts = np.unique(
        (offsets_to_segment_ids(offsets) << 32 | term_ids)[term_ids >= 0],
        return_counts=True,
    )
    list_offsets = np.searchsorted(packed_pairs, np.arange(len(offsets)) << 32)
    lists = (
        list_array(values.astype(np.int32), list_offsets)
        for values in (packed_pairs, counts)
    )
    return np.diff(offsets), *lists


def _top_k_groups(
    groups: pa.RecordBatch,
    query_ids: pa.Array,
    query_terms: pa.Array,
    idf_weights: np.ndarray,
    k: int,
    scoring: Bm25Params,
) -> pa.RecordBatch:
    """Return each query's top `k` document groups, breaking ties by lowest document id."""
    groups = groups.sort_by("first_id")
    terms, counts = (groups[name].flatten().to_numpy() for name in ("terms", "counts"))
    group_indexes = offsets_to_segment_ids(get_offsets(groups["terms"]))
    norms = groups["norm"].to_numpy()[group_indexes]
    impacts = idf_weights[terms] * scoring.saturation(counts.astype(np.int64), norms)
    term_order = np.argsort(terms, kind="stable")
    group_indexes = group_indexes[term_order]
    impacts = impacts[term_order]
    posting_offsets = np.searchsorted(
        terms[term_order], np.arange(len(idf_weights) + 1)
    ).tolist()

    results = []
    for query_index, term_ids in enumerate(query_terms.to_pylist()):
        scores = np.zeros(len(groups), np.int64)
        for term_id in term_ids:
            postings = slice(posting_offsets[term_id], posting_offsets[term_id + 1])
            scores[group_indexes[postings]] += impacts[postings]
        kth = max(len(scores) - k, 0)
        candidates = np.flatnonzero(scores >= max(np.partition(scores, kth)[kth], 1))
        top_indexes = candidates[np.argsort(-scores[candidates], kind="stable")[:k]]
        results.append(
            (np.full(len(top_indexes), query_index), scores[top_indexes], top_indexes)
        )
    query_indexes, scores, top_indexes = map(np.concatenate, zip(*results))
    columns = [
        query_ids.take(query_indexes),
        scores,
        groups["members"].take(top_indexes),
    ]
    return pa.record_batch(columns, names=["item_id", "score", "members"])

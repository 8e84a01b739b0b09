"""Jaccard similarity self-join on document word shingles, with no false negatives.

1. Prune sets that have too many globally unique shingles to match. Counting a fixed fraction of
   the hash space is enough to rule out most sets. Deduplicate identical sets.
2. Apply prefix filtering. Shingles are sorted in a global order with common ones last. Matching
   sets must share a shingle in their prefixes, so only prefixes are indexed.
3. Assign each posting list to a bucket (`home`) keyed by its smallest set id, and replicate each
   set to its lists' buckets. Near-duplicates share most lists, so a set rarely has many buckets.
4. Join each bucket's sets in one task using `set_skipping`. Oversized buckets are split into
   shards (`piece`), which are combined into join groups (`meeting`).
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from gameform.llm.batches import (
    list_array,
    map_texts,
    get_offsets,
    offsets_to_segment_ids,
    lengths_to_offsets,
    runs,
)
from gameform.llm.components import (
    EDGE_SCHEMA,
    connected_components,
    build_star_edges,
    union_components,
)
from gameform.llm.rows import row_key
from gameform.llm.set_skipping import BlockIndex, SkippingJoin
from gameform.operators.dedup import first_per_key
from gameform.operators.frames import aggregate
from gameform.operators.joins import Lookup, is_small, skew_join
from gameform.sources.scratch import materialize, materialized

SHINGLE_WORDS = 5
PERCENT = 80

# Approximate limits on shingles and sets per bucket shard. Each task joins two shards.
PIECE_SHINGLES = 1 << 19
PIECE_SETS = 512

# Fraction of the hash space to sample, as a multiple of the fraction of a set a match may lack.
COUNTED_MARGIN = 1.6

# A shingle is considered common if it appears in more than this many sets.
RARE_HOLDERS = 16

_KEY = row_key("text")
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def hash_shingles(text: bytes, shingle_words: int) -> np.ndarray:
    """Return the distinct signed 64-bit hashes of a text's shingles in ascending order.

    Text is split on ASCII whitespace, and only A-Z are lowercased. Text with fewer than
    `shingle_words` words yields a single shingle, and text with no words yields none.
    """
    word_hashes = np.fromiter(map(xxh3_64_intdigest, text.lower().split()), np.uint64)
    hashes = word_hashes
    for offset in range(1, min(shingle_words, len(word_hashes))):
        hashes = hashes[:-1] * _ODD_MULTIPLIER + word_hashes[offset:]
    hashes = np.sort(hashes.view(np.int64))
    return np.delete(hashes, np.flatnonzero(hashes[1:] == hashes[:-1]))


@dataclass(frozen=True)
class JaccardJoin:
    """A similarity join plan. Identical sets are deduplicated under one id, `set_no`.

    `members` has each row's `doc_id`, `n_shingles` and `set_no` (null for an empty set).
    `sets` has the `shingles` of each candidate set. `visits` has each set's index `entries` per
    bucket (`home`), along with the bucket's shard count (`pieces`).
    """

    members: DataFrame
    sets: DataFrame
    visits: DataFrame
    percent: int

    def pairs(self) -> DataFrame:
        """Return all matching set pairs as `set_no`, a smaller `other_set_no`, and `overlap`.

        Output is quadratic in the size of a near-duplicate cluster. `components` and `link_counts`
        avoid materializing all pairs.
        """
        percent = self.percent
        schema = "set_no bigint, other_set_no bigint, overlap bigint"
        return self._all_meetings().applyInArrow(
            lambda sets: _find_owned_pairs(sets, percent), schema
        )

    def link_counts(self) -> DataFrame:
        """Return each row's `doc_id` and `n_links`, the number of other rows it matches.

        Matches are pre-aggregated within tasks, so pairs are never shuffled, and each set is
        weighted by its row count. Runtime is still quadratic in the size of a near-duplicate
        cluster. Duplicate rows match each other, and rows with an empty set get 0.
        """
        percent = self.percent
        partial_counts_df = self._all_meetings().applyInArrow(
            lambda sets: _count_matched_copies(sets, percent),
            "set_no bigint, copies bigint",
        )
        counts_df = aggregate(
            partial_counts_df.union(self._copies()),
            ["set_no"],
            "sum(copies) - 1 AS n_links",
        )
        doc_counts_df = skew_join(
            self.members, counts_df, ["set_no"], "left", spread_by="row_no"
        )
        return doc_counts_df.selectExpr("doc_id", "coalesce(n_links, 0) AS n_links")

    def components(self) -> DataFrame:
        """Return each row's `doc_id`, `n_shingles` and `component_id`.

        `component_id` is the component's smallest `doc_id`, and is null only if all its ids are.
        """
        # Pair adjacent shards in a ring to connect a near-duplicate cluster at linear cost.
        ring_expr = (
            f"explode(array_distinct(array({_piece('pieces')}, {_piece('pieces', 1)})))"
        )
        roots = connected_components(
            self._links(self.visits.selectExpr("*", f"{ring_expr} AS meeting"))
        )
        large_buckets_df = self.visits.filter("pieces > 3")
        if not large_buckets_df.isEmpty():
            roots = connected_components(
                roots.union(self._links(_stray_meetings(large_buckets_df, roots)))
            )

        non_empty_df = self.members.filter("set_no IS NOT NULL")
        with_roots_df = materialize(
            _with_roots(non_empty_df, roots, spread_by="row_no"), "components"
        )
        component_ids_df = aggregate(
            with_roots_df, ["root"], "min(doc_id) AS component_id"
        )
        labelled_df = skew_join(
            with_roots_df, component_ids_df, ["root"], spread_by="row_no"
        )
        empty_sets_df = self.members.filter("set_no IS NULL").select(
            "doc_id", "n_shingles", "doc_id"
        )
        return labelled_df.select("doc_id", "n_shingles", "component_id").union(
            empty_sets_df
        )

    def _links(self, join_groups_df: DataFrame) -> DataFrame:
        """Reduce each join group's matches to a star forest with the same connectivity."""
        percent = self.percent
        return self._grouped(join_groups_df).applyInArrow(
            lambda sets: _build_component_edges(sets, percent), EDGE_SCHEMA
        )

    def _copies(self) -> DataFrame:
        """Count the rows represented by each deduplicated set."""
        return aggregate(
            self.members.filter("set_no IS NOT NULL"), ["set_no"], "count(*) AS copies"
        )

    def _all_meetings(self) -> GroupedData:
        """Build a join group for every pair of shards in a bucket, including self-pairs.

        Each set carries the index entries from all its buckets (`homes`), so a matching pair is
        found in any bucket it shares and only the first of those needs to emit it.
        """
        agg_exprs = (
            "flatten(collect_list(entries)) AS entries",
            "collect_list(home) AS homes",
        )
        set_entries_df = aggregate(self.visits, ["set_no"], *agg_exprs).join(
            self._copies(), "set_no"
        )
        sharded_df = self.visits.selectExpr(
            "* EXCEPT (entries)", f"{_piece('pieces')} AS piece"
        )
        shard_pairs_expr = "transform(sequence(0, pieces - 1), other -> sort_array(array(piece, other)))"
        join_groups_df = sharded_df.join(set_entries_df, "set_no").selectExpr(
            "*", f"explode({shard_pairs_expr}) AS meeting"
        )
        return self._grouped(join_groups_df, "piece", "homes", "copies")

    def _grouped(self, join_groups_df: DataFrame, *extra_cols: str) -> GroupedData:
        assignments_df = join_groups_df.select(
            "home", "meeting", "set_no", "entries", *extra_cols
        )
        return assignments_df.join(self.sets, "set_no").groupBy("home", "meeting")


def jaccard_join(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    percent: int = PERCENT,
    piece_sets: int = PIECE_SETS,
) -> JaccardJoin:
    """Plan a self-join of documents whose Jaccard similarity meets the `percent` threshold.

    Texts are read in full, and shingles are compared by 64-bit hash. Null, empty or blank text
    yields an empty set, which never matches, even against another empty set. Rows with null or
    duplicate ids are included, and duplicate rows are preserved. Empty input returns no rows.
    """
    if shingle_words < 1 or not 0 < percent <= 100:
        raise ValueError(
            "a shingle needs a word, and percent must lie between 1 and 100"
        )
    members_df, candidates_df = _group_identical_sets(docs, shingle_words, percent)
    sets_df = materialize(
        _build_shingle_sets(docs, candidates_df, shingle_words), "shingle-sets"
    )

    with materialized(
        _explode_prefix_tokens(sets_df, percent), "prefixes"
    ) as prefixes_df:
        token_buckets_df = aggregate(
            prefixes_df, ["token"], "min(set_no) AS home", "count(*) AS length"
        )
        postings_df = skew_join(
            prefixes_df,
            token_buckets_df.filter("length > 1"),
            ["token"],
            spread_by="set_no",
        )
        entries_expr = "collect_list(struct(token, position)) AS entries"
        visits = materialize(
            aggregate(postings_df, ["home", "set_no", "size"], entries_expr), "visits"
        )
    load_expr = f"greatest(size / {PIECE_SHINGLES}, 1 / {piece_sets})"
    visits = visits.selectExpr("*", f"least({load_expr}, 1) AS load")
    shard_counts_df = materialize(
        aggregate(visits, ["home"], "ceil(sum(load)) AS pieces"), "homes"
    )
    visits = skew_join(visits, shard_counts_df, ["home"], spread_by="set_no")
    return JaccardJoin(members_df, sets_df, visits, percent)


def _group_identical_sets(
    docs: DataFrame, shingle_words: int, percent: int
) -> tuple[DataFrame, DataFrame]:
    """Return the row-to-set mapping and a representative `key` for each candidate `set_no`."""
    sample_fraction = min(1, COUNTED_MARGIN * (100 - percent) / 100)
    max_sampled_hash = min(int(sample_fraction * 2**64), 2**64 - 1) - 2**63

    def compute_sketches(texts: pa.Array) -> list:
        sets = [hash_shingles(text, shingle_words) for text in texts.to_pylist()]
        sampled_hashes = [hashes[hashes <= max_sampled_hash] for hashes in sets]
        return [
            pa.array(map(len, sets)),
            pa.array(map(xxh3_128_digest, sets)),
            _lists(sampled_hashes),
        ]

    schema = "size bigint, digest binary, counted array<bigint>"
    sketches_df = map_texts(docs, compute_sketches, schema, carry=[f"{_KEY} AS key"])
    numbered_df = sketches_df.selectExpr("*", "monotonically_increasing_id() AS row_no")
    with materialized(numbered_df, "sketches") as rows:
        tokens_df = rows.selectExpr("row_no", "explode(counted) AS token")
        token_counts_df = aggregate(
            tokens_df, ["token"], "min(row_no) AS row_no", "count(*) AS holders"
        )
        unique_counts_df = aggregate(
            token_counts_df.filter("holders = 1"), ["row_no"], "count(*) AS private"
        )
        prune_expr = f"coalesce(private, 0) >= {_prefix_length(percent)} AS hopeless"
        with_counts_df = rows.join(unique_counts_df, "row_no", "left")
        rows = materialize(
            with_counts_df.selectExpr("row_no", "key", "size", "digest", prune_expr),
            "rows",
        )

    candidates_df = rows.filter("size > 0 AND NOT hopeless")
    representative_exprs = ("min(row_no) AS set_no", "min_by(key, row_no) AS key")
    distinct_sets_df = materialize(
        aggregate(candidates_df, ["digest"], *representative_exprs), "classes"
    )
    assigned_df = skew_join(
        candidates_df, distinct_sets_df.drop("key"), ["digest"], spread_by="row_no"
    )
    pruned_df = rows.filter("size = 0 OR hopeless").selectExpr(
        "*", "IF(size > 0, row_no, NULL) set_no"
    )
    members_df = assigned_df.unionByName(pruned_df)
    return (
        members_df.selectExpr("row_no", "key.doc_id", "size AS n_shingles", "set_no"),
        distinct_sets_df,
    )


def _build_shingle_sets(
    docs: DataFrame, candidates_df: DataFrame, shingle_words: int
) -> DataFrame:
    """Compute `size` and `shingles` for candidate sets. Other texts are dropped during the scan."""

    def compute_shingles(texts: pa.Array) -> list:
        sets = [hash_shingles(text, shingle_words) for text in texts.to_pylist()]
        return [pa.array(map(len, sets)), _lists(sets)]

    keys_df = candidates_df.select("key", "set_no")
    texts_df = Lookup(keys_df, ["key"], is_small(keys_df)).joined(
        docs.selectExpr(f"{_KEY} key", "text")
    )
    deduplicated_df = first_per_key(texts_df, ["set_no"], "set_no")
    return map_texts(
        deduplicated_df,
        compute_shingles,
        "size bigint, shingles array<bigint>",
        carry=["set_no"],
    )


def _explode_prefix_tokens(sets_df: DataFrame, percent: int) -> DataFrame:
    """Explode each set's prefix into `token` and `position` rows.

    Rare tokens come first, ordered by hash, followed by common tokens ordered by frequency.
    """
    tokens_df = sets_df.selectExpr("set_no", "explode(shingles) AS token")
    token_counts_df = aggregate(tokens_df, ["token"], "count(*) AS holders")
    common_df = materialize(
        token_counts_df.filter(f"holders > {RARE_HOLDERS}"), "common-shingles"
    )
    suffixes_df = aggregate(
        Lookup(common_df, ["token"], is_small(common_df), spread_by="set_no").joined(
            tokens_df
        ),
        ["set_no"],
        "sort_array(collect_list(struct(holders, token))).token AS tail",
    )
    ordered_expr = (
        "IF(tail IS NULL, shingles, concat(array_except(shingles, tail), tail))"
    )
    prefix_expr = f"posexplode(slice({ordered_expr}, 1, int({_prefix_length(percent)}))) AS (position, token)"
    with_suffixes_df = sets_df.join(materialize(suffixes_df, "tails"), "set_no", "left")
    return with_suffixes_df.selectExpr("set_no", "size", prefix_expr)


def _stray_meetings(visits: DataFrame, roots: DataFrame) -> DataFrame:
    """Build join groups pairing sets outside a bucket's largest component with all its shards.

    Pairs within that component are redundant, so the cost is outside sets times shards.
    """
    with_roots_df = materialize(
        _with_roots(visits, roots, spread_by="home"), "crowded-homes"
    )
    component_loads_df = aggregate(with_roots_df, ["home", "root"], "sum(load) AS load")
    bucket_stats_df = aggregate(
        component_loads_df,
        ["home"],
        "max_by(root, load) AS main",
        "ceil(sum(load) - max(load)) AS lots",
    )
    multi_component_df = materialize(bucket_stats_df.filter("lots > 0"), "mixed-homes")
    build_side_expr = (
        f"transform(sequence(0, lots - 1), lot -> array({_piece('pieces')}, lot))"
    )
    probe_side_expr = (
        f"transform(sequence(0, pieces - 1), piece -> array(piece, {_piece('lots')}))"
    )
    join_groups_expr = f"IF(root = main, {build_side_expr}, array_union({build_side_expr}, {probe_side_expr}))"
    assignments_df = skew_join(
        with_roots_df, multi_component_df, ["home"], spread_by="set_no"
    )
    return assignments_df.selectExpr("*", f"explode({join_groups_expr}) AS meeting")


def _with_roots(rows: DataFrame, roots: DataFrame, spread_by: str) -> DataFrame:
    """Add `root`, the smallest `set_no` in each row's component."""
    joined_df = skew_join(
        rows, roots.toDF("set_no", "parent"), ["set_no"], "left", spread_by
    )
    return joined_df.selectExpr("* EXCEPT (parent)", "coalesce(parent, set_no) AS root")


def _find_matching_pairs(sets: pa.Table, percent: int) -> pa.Table:
    """Find all matching set pairs within one join group."""
    sets = sets.sort_by("size")
    entries, shingles = (
        sets[name].combine_chunks() for name in ("entries", "shingles")
    )
    tokens, positions = (field.to_numpy() for field in entries.flatten().flatten())
    index = BlockIndex(
        sets["size"].to_numpy(), get_offsets(entries), tokens, positions, percent
    )
    join = SkippingJoin(
        get_offsets(shingles), shingles.flatten().to_numpy(), index, percent
    )
    probe_indices, matches, overlaps = zip(*join.answers())
    endpoints = [
        np.repeat(probe_indices, list(map(len, matches))),
        np.concatenate(matches),
    ]
    smaller_ids, larger_ids = np.sort(
        sets["set_no"].to_numpy()[np.array(endpoints)], axis=0
    )
    columns = [larger_ids, smaller_ids, np.concatenate(overlaps)]
    return pa.table(columns, names=["set_no", "other_set_no", "overlap"])


def _find_owned_pairs(sets: pa.Table, percent: int) -> pa.Table:
    """Find the matching pairs owned by this join group, so each pair is emitted only once.

    Pairs that share an earlier bucket are skipped, and same-shard pairs are left to that shard's
    self-join.
    """
    sets = sets.sort_by("set_no")
    shard_ids, (low_shard, high_shard) = (
        sets["piece"].to_numpy(),
        sets["meeting"][0].as_py(),
    )
    is_owned = (shard_ids[:, None] != shard_ids) | (low_shard == high_shard)
    bucket_lists = sets["homes"].combine_chunks()
    bucket_ids = bucket_lists.flatten().to_numpy()
    set_indices = offsets_to_segment_ids(get_offsets(bucket_lists))
    earlier_indices = np.argsort(bucket_ids)[
        : np.count_nonzero(bucket_ids < sets["home"][0].as_py())
    ]
    for start, end in runs(bucket_ids[earlier_indices]):
        bucket_members = set_indices[earlier_indices[start:end]]
        is_owned[np.ix_(bucket_members, bucket_members)] = False
    pairs = _find_matching_pairs(sets, percent)
    return pairs.filter(
        is_owned[_locate_pair_endpoints(pairs, sets["set_no"].to_numpy())]
    )


def _count_matched_copies(sets: pa.Table, percent: int) -> pa.Table:
    """For each set in a join group, sum the `copies` of its matches from `_find_owned_pairs`."""
    sets = sets.sort_by("set_no")
    set_ids = sets["set_no"].to_numpy()
    copies = sets["copies"].to_numpy()
    endpoints = np.array(
        _locate_pair_endpoints(_find_owned_pairs(sets, percent), set_ids)
    )
    match_counts = np.zeros_like(copies)
    np.add.at(match_counts, endpoints, copies[endpoints[::-1]])
    return pa.table({"set_no": set_ids, "copies": match_counts})


def _build_component_edges(sets: pa.Table, percent: int) -> pa.Table:
    """Build edges from the sets in a join group to the smallest set id in their component."""
    set_ids = np.sort(sets["set_no"].to_numpy())
    endpoints = _locate_pair_endpoints(_find_matching_pairs(sets, percent), set_ids)
    return pa.table(
        build_star_edges(set_ids, union_components(np.arange(len(set_ids)), *endpoints))
    )


def _locate_pair_endpoints(
    pairs: pa.Table, set_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of each pair's two sets in `set_ids`, which must be in ascending order."""
    return tuple(
        np.searchsorted(set_ids, column.to_numpy()) for column in pairs.columns[:2]
    )


def _prefix_length(percent: int) -> str:
    """Return SQL for a set's prefix length: the number of shingles a match may lack, plus one."""
    return f"({100 - percent} * size DIV 100 + 1)"


def _piece(count: str, offset: int = 0) -> str:
    """Return SQL for a set's shard id within its bucket, shifted by `offset` modulo `count`."""
    return f"pmod(pmod(xxhash64(home, set_no), {count}) + {offset}, {count})"


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    return list_array(
        np.concatenate(arrays), lengths_to_offsets(list(map(len, arrays)))
    )

"""Near-duplicate detection using SimHash fingerprints and sharded BK-trees.

1. Deduplicate the fingerprints, so exact duplicates add no search cost.
2. Route fingerprints to shards by blocks of bits. Two fingerprints within Hamming distance d differ
   in at most d blocks, so some combination of the remaining blocks puts them in the same bucket.
3. Build one BK-tree per shard and join it to the fingerprints routed there. Trees are broadcast, or
   shuffled if their total size is too large. Skewed buckets are split across several shards.
4. Search each tree, following only edges within d of the probe's distance to the current node.
5. Union matches as they are found, so a search emits fewer edges than it has fingerprints and
   prunes any subtree that is already connected to the probe.
"""

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from xxhash import xxh64_intdigest

from gameform.functions.numbers import array
from gameform.llm.batches import map_texts
from gameform.llm.bk_trees import Tree
from gameform.llm.components import (
    EDGE_SCHEMA,
    connected_components,
    build_star_edges,
    union_components,
)
from gameform.llm.rows import key_and_deduplicate, row_key
from gameform.operators.frames import aggregate
from gameform.operators.joins import broadcast_if_small, skew_join
from gameform.sources.scratch import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SEED = 42

# Target number of nodes per tree, and the threshold above which a skewed cell is split into shards.
TREE_NODES = 512
SHARD_NODES = 16_384

# Upper bound on the broadcast size of one node, including intermediate copies.
NODE_BYTES = 64

# Approximate cost of shuffling one extra copy of a fingerprint, measured in comparisons.
COPY_COST = 64

SHINGLE_BATCH_SIZE = 65_536

_ROW_KEY = row_key("text")
_TREE_SCHEMA = "struct<fingerprints: array<bigint>, parents: array<bigint>>"


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    shard_nodes: int = SHARD_NODES,
) -> DataFrame:
    """Return `doc_id`, `fingerprint` and `component_id` for every row of `docs`.

    Documents are connected if their full-text fingerprints differ in at most `max_distance` bits.
    `component_id` is the smallest `doc_id` in the connected component. No match is missed. Null,
    empty and blank texts have fingerprint 0 and are matched normally. Duplicate rows are preserved.
    `component_id` is null only if every id in the component is null. Empty input returns no rows.
    """
    labeled_df = _with_representatives(docs, shingle_words, max_distance, shard_nodes)
    return labeled_df.selectExpr(
        "key.doc_id", "fingerprint", "leader.doc_id AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep one full row with the smallest `doc_id` from each `find_near_duplicates` component.

    Null, empty and blank texts share one component. Identical rows are deduplicated, and a null id
    is kept only if its component has no other id. Empty input returns no rows.
    """
    labeled_df = _with_representatives(docs, shingle_words, max_distance, SHARD_NODES)
    representatives_df = labeled_df.filter("key = leader").select("key").distinct()
    return (
        key_and_deduplicate(docs, _ROW_KEY)
        .join(representatives_df, "key")
        .select("doc.*")
    )


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute a signed 64-bit SimHash: the bits set in over half of the shingles' XXH64 hashes.

    The text is split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than
    `shingle_words` words is treated as a single shingle.
    """
    words = text.lower().split()
    width = min(shingle_words, len(words))
    n_shingles = len(words) - width + 1 if words else 0
    votes = np.zeros(64, np.int64)
    for start in range(0, n_shingles, SHINGLE_BATCH_SIZE):
        shifted_words = (
            words[i : i + SHINGLE_BATCH_SIZE] for i in range(start, start + width)
        )
        shingles = map(b" ".join, zip(*shifted_words))
        hashes = np.array(
            [xxh64_intdigest(shingle, SEED) for shingle in shingles], ">u8"
        )
        votes += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
    return int.from_bytes(np.packbits(2 * votes > n_shingles).tobytes(), signed=True)


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int, shard_nodes: int = SHARD_NODES
) -> DataFrame:
    """Return edges spanning each component of distinct `fingerprint`s within `max_distance`."""
    if not 0 <= max_distance < 64:
        raise ValueError("max_distance must lie between 0 and 63")
    shards_df = materialize(
        build_shard_trees(fingerprints, max_distance, shard_nodes), "bk-trees"
    )
    probes_df = shards_df.selectExpr("cell", "piece", "tree.fingerprints AS probes")
    trees_df = shards_df.selectExpr(
        "cell", "explode(sequence(0, piece)) AS piece", "tree"
    )
    trees_df = broadcast_if_small(trees_df, f"{NODE_BYTES} * size(tree.parents)")

    def search_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for probes, fields in zip(batch["probes"], batch["tree"]):
                tree = Tree(
                    **{name: nodes.values.to_numpy() for name, nodes in fields.items()}
                )
                yield _find_spanning_edges(probes.values.to_numpy(), tree, max_distance)

    return probes_df.join(trees_df, ["cell", "piece"]).mapInArrow(
        search_trees, EDGE_SCHEMA
    )


def build_shard_trees(
    fingerprints: DataFrame, max_distance: int, shard_nodes: int
) -> DataFrame:
    """Build one `tree` per shard, keyed by `cell` (a bucket hash) and `piece` (a salt for skew)."""
    count = fingerprints.count()
    masks = bucket_masks(count, max_distance)
    n_cells = max(len(masks), -(-count * len(masks) // min(TREE_NODES, shard_nodes)))
    cells = array(
        f"pmod(xxhash64({mask}L, fingerprint & {mask}L), {n_cells})" for mask in masks
    )
    nodes_df = fingerprints.selectExpr("fingerprint", f"explode({cells}) AS cell")
    sizes_df = aggregate(
        nodes_df, ["cell"], f"ceil(count(*) / {shard_nodes}) AS pieces"
    )
    skewed_df = broadcast_if_small(
        materialize(sizes_df.filter("pieces > 1"), "crowded-cells")
    )
    salt = "pmod(xxhash64(fingerprint), coalesce(pieces, 1)) AS piece"
    sharded_df = nodes_df.join(skewed_df, "cell", "left").selectExpr(
        "cell", salt, "fingerprint"
    )

    def build_tree(shard: pa.Table) -> pa.Table:
        tree = Tree.grow(shard["fingerprint"].to_numpy())
        tree_batch = pa.record_batch(
            {name: [values] for name, values in vars(tree).items()}
        )
        shard_key = shard.select(["cell", "piece"]).slice(0, 1)
        return shard_key.append_column("tree", tree_batch.to_struct_array())

    schema = f"cell bigint, piece bigint, tree {_TREE_SCHEMA}"
    return sharded_df.groupBy("cell", "piece").applyInArrow(build_tree, schema)


def bucket_masks(n_fingerprints: int, max_distance: int) -> list[int]:
    """Return bit masks such that two fingerprints within `max_distance` match under at least one.

    More blocks mean more masks but smaller buckets. Every block count finds the same matches, so
    this picks the one with the lowest estimated cost for `n_fingerprints`.
    """

    def estimate_cost(n_blocks: int) -> float:
        bucket_size = n_fingerprints / 2 ** (64 * (n_blocks - max_distance) / n_blocks)
        return comb(n_blocks, max_distance) * (COPY_COST + bucket_size)

    n_blocks = min(range(max_distance + 1, 65), key=estimate_cost)
    blocks = [
        sum(1 << bit for bit in range(start, 64, n_blocks)) for start in range(n_blocks)
    ]
    masks = np.array(
        [sum(c) for c in combinations(blocks, n_blocks - max_distance)], np.uint64
    )
    return masks.view(np.int64).tolist()


def _with_representatives(
    docs: DataFrame, shingle_words: int, max_distance: int, shard_nodes: int
) -> DataFrame:
    """Return each row's `key` and `fingerprint`, with its component's smallest key as `leader`."""

    def hash_texts(texts: pa.Array) -> list[pa.Array]:
        return [
            pa.array(fingerprint(text, shingle_words) for text in texts.to_pylist())
        ]

    df = map_texts(docs, hash_texts, "fingerprint bigint", carry=[f"{_ROW_KEY} AS key"])
    df = materialize(df, "fingerprints")
    min_key = "min(struct(key.doc_id IS NULL AS unnamed, key)) AS first"
    nodes_df = materialize(
        aggregate(df, ["fingerprint"], min_key, "count(*) AS copies"), "classes"
    )

    components_df = connected_components(
        find_near_duplicate_edges(nodes_df, max_distance, shard_nodes)
    )
    members_df = components_df.union(
        components_df.select("parent", "parent").distinct()
    ).toDF("fingerprint", "root")
    # Most documents are singleton components, so filter them out before the remaining shuffles.
    duplicates_df = (
        nodes_df.join(members_df, "fingerprint", "left")
        .filter("copies > 1 OR root IS NOT NULL")
        .selectExpr("fingerprint", "coalesce(root, fingerprint) AS root", "first")
    )
    duplicates_df = materialize(duplicates_df, "shared-classes")
    representatives_df = aggregate(duplicates_df, ["root"], "min(first).key AS leader")
    lookup_df = skew_join(
        duplicates_df, representatives_df, ["root"], spread_by="fingerprint"
    )
    return skew_join(
        df, lookup_df, ["fingerprint"], "left", spread_by="key"
    ).selectExpr("key", "fingerprint", "coalesce(leader, key) AS leader")


def _find_spanning_edges(
    probes: np.ndarray, tree: Tree, max_distance: int
) -> pa.RecordBatch:
    """Search `tree` for `probes` and link each fingerprint to the smallest in its component."""
    distinct, inverse = np.unique(
        np.concatenate([probes, tree.fingerprints]), return_inverse=True
    )
    probe_indices, node_indices = np.split(inverse, [len(probes)])
    labels = np.arange(len(distinct))
    subtree_labels = tree.subtree_labels(node_indices)

    def should_visit(probe: np.ndarray, node: np.ndarray) -> np.ndarray:
        return labels[probe_indices[probe]] != subtree_labels[node]

    for probe, node in tree.search(probes, max_distance, should_visit):
        labels = union_components(labels, probe_indices[probe], node_indices[node])
        subtree_labels = tree.subtree_labels(labels[node_indices])
    return build_star_edges(distinct, labels)

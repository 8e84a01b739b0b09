"""Distributed connected components for graphs too large for a single machine."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from gameform.operators.frames import aggregate
from gameform.operators.joins import skew_join
from gameform.sources.scratch import materialize

EDGE_SCHEMA = "node bigint, parent bigint"

# Upper bound on the average number of edges contracted per task.
EDGES_PER_PARTITION = 1_000_000
MIN_PARTITIONS = 4


def connected_components(
    links: DataFrame, edges_per_partition: int = EDGES_PER_PARTITION
) -> DataFrame:
    """Return each non-root `node` with its component's root (the smallest node) as `parent`.

    Each edge in `links` connects a `node` to a smaller `parent`. Each iteration contracts every
    task's edges into stars, then redirects each edge from its parent to that parent's smallest
    parent. These are the small-star and large-star steps of Kiveris et al. (SoCC 2014), which
    converge in few iterations even for long chains.
    """
    links = materialize(links, "links")
    while not _is_star_forest(links):
        num_partitions = max(MIN_PARTITIONS, -(-links.count() // edges_per_partition))
        grandparents_df = aggregate(links, ["node"], "min(parent)").toDF(
            "parent", "grandparent"
        )
        reparented_df = skew_join(
            links, grandparents_df, ["parent"], "left", spread_by="node"
        ).selectExpr("node", "coalesce(grandparent, parent) AS parent")
        # Contract before the shuffle so each node keeps one edge per batch, regardless of degree.
        contracted_df = (
            reparented_df.mapInArrow(
                lambda batches: map(_contract_edges, batches), EDGE_SCHEMA
            )
            .selectExpr("*", f"int(pmod(xxhash64(node), {num_partitions})) AS part")
            .repartitionById(num_partitions, "part")
            .groupBy("part")
            .applyInArrow(
                lambda partition: pa.table(_contract_edges(partition)), EDGE_SCHEMA
            )
        )
        links = materialize(contracted_df, "links")
    return links


def union_components(
    labels: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge components along `left`-`right` edges. A label is its component's smallest index."""
    labels = labels.copy()
    while (labels_differ := labels[left] != labels[right]).any():
        left = labels[left[labels_differ]]
        right = labels[right[labels_differ]]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(compressed := labels[labels], labels):
            labels = compressed
    return labels


def build_star_edges(nodes: np.ndarray, labels: np.ndarray) -> pa.RecordBatch:
    """Build an edge from each non-root node to its root. `nodes` must be in ascending order."""
    has_parent = labels != np.arange(len(nodes))
    return pa.record_batch(
        {"node": nodes[has_parent], "parent": nodes[labels[has_parent]]}
    )


def _contract_edges(links: pa.Table | pa.RecordBatch) -> pa.RecordBatch:
    """Rewrite edges so each node points directly to the smallest node in its component."""
    endpoints = np.concatenate([links["node"].to_numpy(), links["parent"].to_numpy()])
    nodes, node_indices = np.unique(endpoints, return_inverse=True)
    return build_star_edges(
        nodes,
        union_components(np.arange(len(nodes)), *node_indices.reshape(2, len(links))),
    )


def _is_star_forest(links: DataFrame) -> bool:
    """Return True if every node with a parent has no other edges."""
    endpoints_df = links.selectExpr(
        "stack(2, node, true, parent, false) AS (node, has_parent)"
    )
    node_status_df = aggregate(
        endpoints_df, ["node"], "any(has_parent) AND count(*) > 1 AS unsettled"
    )
    return node_status_df.filter("unsettled").count() == 0

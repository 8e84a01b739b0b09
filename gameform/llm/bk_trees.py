"""BK-trees over 64-bit fingerprints (Burkhard and Keller, CACM 16, 1973).

A node's children are keyed by their Hamming distance to it. If a probe is d bits from a node, the
triangle inequality confines its matches to the children keyed d - radius to d + radius. Trees are
stored as arrays, built level by level and searched for many probes at once.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np

from gameform.llm.batches import ranges, lengths_to_offsets

# Number of possible Hamming distances between fingerprints (0 to 64).
NUM_DISTANCES = 65

# Maximum number of (probe, node) pairs evaluated per search step.
VISITS_PER_STEP = 1 << 16


@dataclass(frozen=True)
class Tree:
    """A BK-tree stored as arrays of node fingerprints and parent indices.

    Node 0 is the root and has parent -1. An edge's key is the distance between its two fingerprints.
    """

    fingerprints: np.ndarray
    parents: np.ndarray

    @classmethod
    def grow(cls, fingerprints: np.ndarray) -> "Tree":
        """Build a tree by inserting distinct fingerprints in ascending order. Requires at least one."""
        fingerprints = np.unique(fingerprints)
        parents = np.zeros(len(fingerprints), np.int64)
        parents[0] = -1
        pending = np.arange(1, len(parents))
        while len(pending):
            edges = _encode_edge_keys(
                parents[pending], fingerprints[pending], fingerprints
            )
            _, first_indices, inverse = np.unique(
                edges, return_index=True, return_inverse=True
            )
            # The first node with each edge key becomes the child; the rest descend into its subtree.
            child_nodes = pending[first_indices][inverse]
            descend_mask = child_nodes != pending
            pending = pending[descend_mask]
            parents[pending] = child_nodes[descend_mask]
        return cls(fingerprints, parents)

    def search(
        self,
        fingerprints: np.ndarray,
        radius: int,
        should_visit: Callable[[np.ndarray, np.ndarray], np.ndarray] | None = None,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (probe indices, node indices) for pairs within `radius` of each other.

        If given, `should_visit(probes, nodes)` returns a mask of subtrees to visit; others are pruned.
        """
        children = np.flatnonzero(self.parents >= 0)
        edges = _encode_edge_keys(
            self.parents[children], self.fingerprints[children], self.fingerprints
        )
        children = children[np.argsort(edges)]
        edge_offsets = lengths_to_offsets(
            np.bincount(edges, minlength=len(self.parents) * NUM_DISTANCES)
        )

        stack = [(np.arange(len(fingerprints)), np.zeros(len(fingerprints), np.int64))]
        while stack:
            probes, nodes = stack.pop()
            if len(probes) > VISITS_PER_STEP:
                stack.append((probes[VISITS_PER_STEP:], nodes[VISITS_PER_STEP:]))
                probes = probes[:VISITS_PER_STEP]
                nodes = nodes[:VISITS_PER_STEP]
            if should_visit:
                visit_mask = should_visit(probes, nodes)
                probes = probes[visit_mask]
                nodes = nodes[visit_mask]
            distance = hamming_distance(fingerprints[probes], self.fingerprints[nodes])
            yield probes[distance <= radius], nodes[distance <= radius]

            key_start, key_end = np.clip(
                [distance - radius, distance + radius + 1], 0, NUM_DISTANCES
            )
            starts = edge_offsets[nodes * NUM_DISTANCES + key_start]
            ends = edge_offsets[nodes * NUM_DISTANCES + key_end]
            if (ends > starts).any():
                stack.append(
                    (np.repeat(probes, ends - starts), children[ranges(starts, ends)])
                )

    def subtree_labels(self, labels: np.ndarray) -> np.ndarray:
        """Return each node's label if all its descendants share it, otherwise -1."""
        shared_labels = labels.copy()
        mixed_nodes = self.parents[labels != labels[self.parents]]
        while len(
            mixed_nodes := mixed_nodes[
                (mixed_nodes >= 0) & (shared_labels[mixed_nodes] >= 0)
            ]
        ):
            shared_labels[mixed_nodes] = -1
            mixed_nodes = self.parents[mixed_nodes]
        return shared_labels


def hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute the element-wise Hamming distance between signed 64-bit integers."""
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)


def _encode_edge_keys(
    parents: np.ndarray, child_fingerprints: np.ndarray, fingerprints: np.ndarray
) -> np.ndarray:
    """Encode each (parent index, child-to-parent distance) pair as a single integer key."""
    return parents * NUM_DISTANCES + hamming_distance(
        child_fingerprints, fingerprints[parents]
    )

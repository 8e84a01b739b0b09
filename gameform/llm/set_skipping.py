"""Set similarity join within a single task, using set relations to skip redundant work.

Posting lists are partitioned into blocks by set size and sorted by the token's position in the set.
Once an entry fails the positional filter, the rest of its block can be skipped. Once a set's
overlaps are known, those of a highly similar set are derived from the few tokens in which the two
differ (Wang et al., "Leveraging set relations in exact set similarity join", VLDB 2017).
"""

from collections.abc import Iterator

import numpy as np

from gameform.llm.batches import offsets_to_segment_ids, ranges, lengths_to_offsets


def min_required_overlap(
    sizes: np.ndarray, other_sizes: np.ndarray, percent: int
) -> np.ndarray:
    """Return the minimum overlap for sets of these sizes to reach `percent` Jaccard similarity."""
    return -(-percent * (sizes + other_sizes) // (100 + percent))


class BlockIndex:
    """Inverted index over a subset of each set's prefix `tokens`, delimited by `offsets`.

    A token's position is its zero-based rank within its set under a global token ordering.
    """

    def __init__(
        self,
        sizes: np.ndarray,
        offsets: np.ndarray,
        tokens: np.ndarray,
        positions: np.ndarray,
        percent: int,
    ) -> None:
        self._sizes = sizes
        self._offsets = offsets
        self._percent = percent
        # Stride for packing two integers into a single sort key.
        self._stride = sizes.max() + 1
        self._lists = np.unique(tokens, return_inverse=True)[1] * self._stride
        self._positions = positions

        set_ids = offsets_to_segment_ids(offsets)
        self._blocks, block_ids = np.unique(
            self._lists + sizes[set_ids], return_inverse=True
        )
        sort_keys = block_ids * self._stride + positions
        order = np.argsort(sort_keys)
        self._places = sort_keys[order]
        self._sets = set_ids[order]
        self._block_starts = lengths_to_offsets(np.bincount(block_ids))
        self.entries_skipped = 0

    def candidates(self, probe_id: int) -> np.ndarray:
        """Return the earlier sets that may match the probe. Sets must be sorted by ascending size."""
        prefix = slice(*self._offsets[probe_id : probe_id + 2])
        size = self._sizes[probe_id]
        min_size = -(-self._percent * size // 100)
        starts = np.searchsorted(self._blocks, self._lists[prefix] + min_size)
        ends = np.searchsorted(self._blocks, self._lists[prefix] + size, "right")
        blocks = ranges(starts, ends)
        set_sizes = self._blocks[blocks] % self._stride
        min_overlap = min_required_overlap(size, set_sizes, self._percent)
        can_match = (
            size - np.repeat(self._positions[prefix], ends - starts) >= min_overlap
        )
        blocks = blocks[can_match]
        max_position = (set_sizes - min_overlap)[can_match]

        scan_ends = np.searchsorted(
            self._places, blocks * self._stride + max_position, "right"
        )
        self.entries_skipped += (self._block_starts[blocks + 1] - scan_ends).sum()
        is_candidate = np.zeros(len(self._sizes), bool)
        is_candidate[self._sets[ranges(self._block_starts[blocks], scan_ends)]] = True
        return np.flatnonzero(is_candidate[:probe_id])


class SkippingJoin:
    """Similarity self-join of sets sorted by ascending size, with `tokens` delimited by `offsets`."""

    def __init__(
        self, offsets: np.ndarray, tokens: np.ndarray, index: BlockIndex, percent: int
    ) -> None:
        self._offsets = offsets
        self._sizes = np.diff(offsets)
        self._index, self._percent = index, percent
        _, self._tokens, token_counts = np.unique(
            tokens, return_inverse=True, return_counts=True
        )
        self._holders = offsets_to_segment_ids(offsets)[np.argsort(self._tokens)]
        self._holder_starts = lengths_to_offsets(token_counts)
        self.overlaps_counted = self.overlaps_derived = 0

    def answers(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each set id once, with the earlier sets it matches and their overlap counts."""
        pending = np.ones(len(self._sizes), bool)
        for base_id in reversed(range(len(pending))):
            if not pending[base_id]:
                continue
            cache = np.full(len(pending), -1)
            candidates = self._index.candidates(base_id)
            matches, overlaps = self._matching(
                base_id, candidates, self._counted(base_id, candidates, cache)
            )
            yield base_id, matches, overlaps

            for match_id in matches[pending[matches]]:
                pending[match_id] = False
                candidates = self._index.candidates(match_id)
                derived_overlaps = self._counted(base_id, candidates, cache)
                if len(candidates):
                    derived_overlaps += self._gains(match_id, base_id)[candidates]
                    self.overlaps_derived += len(candidates)
                yield match_id, *self._matching(match_id, candidates, derived_overlaps)

    def _counted(
        self, set_id: int, candidates: np.ndarray, cache: np.ndarray
    ) -> np.ndarray:
        """Return a set's overlap with each candidate, computing and storing any not in `cache`."""
        uncached = candidates[cache[candidates] < 0]
        if len(uncached):
            in_set = np.zeros(len(self._holder_starts), bool)
            in_set[self._tokens_of(set_id)] = True
            is_shared = in_set[
                self._tokens[
                    ranges(self._offsets[uncached], self._offsets[uncached + 1])
                ]
            ]
            cache[uncached] = np.add.reduceat(
                is_shared,
                lengths_to_offsets(self._sizes[uncached])[:-1],
                dtype=np.int64,
            )
            self.overlaps_counted += len(uncached)
        return cache[candidates]

    def _gains(self, match_id: int, base_id: int) -> np.ndarray:
        """Return each set's overlap with `match_id` minus its overlap with `base_id`."""
        tokens = self._tokens_of(match_id)
        base_tokens = self._tokens_of(base_id)
        added = np.setdiff1d(tokens, base_tokens, True)
        removed = np.setdiff1d(base_tokens, tokens, True)
        return self._held(added) - self._held(removed)

    def _held(self, tokens: np.ndarray) -> np.ndarray:
        """Count how many of `tokens` each set contains."""
        postings = ranges(self._holder_starts[tokens], self._holder_starts[tokens + 1])
        return np.bincount(self._holders[postings], minlength=len(self._sizes))

    def _matching(
        self, set_id: int, candidates: np.ndarray, overlaps: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        is_match = overlaps >= min_required_overlap(
            self._sizes[set_id], self._sizes[candidates], self._percent
        )
        return candidates[is_match], overlaps[is_match]

    def _tokens_of(self, set_id: int) -> np.ndarray:
        return self._tokens[self._offsets[set_id] : self._offsets[set_id + 1]]

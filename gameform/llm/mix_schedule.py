"""Assignment of source blocks to the slots of a mix, using only per-source statistics."""

from collections.abc import Mapping, Sequence

import numpy as np

from gameform.llm.batches import ranges, splitmix64

FEISTEL_ROUNDS = 4


def permute_indexes(
    indexes: np.ndarray, lengths: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Map each index through the pseudorandom permutation determined by its length and key.

    Uses a Feistel network over the next power of four, cycle-walking until the result is in range.
    The permutation is stateless, so any task can look up any index.
    """
    half_bits = ((np.frexp(lengths - 1)[1] + 1) // 2).astype(np.uint64)
    results = indexes.astype(np.uint64)
    pending = np.arange(len(results))
    while len(pending):
        bits, key = half_bits[pending], keys[pending]
        mask = (np.uint64(1) << bits) - np.uint64(1)
        left = results[pending] >> bits
        right = results[pending] & mask
        for _ in range(FEISTEL_ROUNDS):
            key = splitmix64(key)
            left, right = right, left ^ (splitmix64(right ^ key) & mask)
        results[pending] = left << bits | right
        pending = pending[results[pending] >= lengths[pending]]
    return results.astype(np.int64)


def allocate_slots_evenly(total_slots: int, num_shards: int) -> np.ndarray:
    """Return each shard's slot count, splitting `total_slots` as evenly as possible."""
    return total_slots // num_shards + (
        np.arange(num_shards) < total_slots % num_shards
    )


def draw_counts(
    remaining_blocks: np.ndarray, slots_per_shard: np.ndarray, seed: Sequence[int]
) -> np.ndarray:
    """Sample how many slots each source fills in each shard, as a shard-by-source matrix.

    A shard's counts are a multinomial draw weighted by `remaining_blocks`. Counts above a source's
    remaining quota are resampled, so shards vary randomly while every quota is met exactly.
    """
    rng = np.random.default_rng(seed)
    remaining_blocks = remaining_blocks.copy()
    counts = np.zeros((len(slots_per_shard), len(remaining_blocks)), np.int64)
    for num_slots, shard_counts in zip(slots_per_shard, counts):
        while num_unfilled := num_slots - shard_counts.sum():
            sampled = np.minimum(
                rng.multinomial(
                    num_unfilled, remaining_blocks / remaining_blocks.sum()
                ),
                remaining_blocks,
            )
            shard_counts += sampled
            remaining_blocks -= sampled
    return counts


def build_runs(counts: np.ndarray, slot_offsets: np.ndarray) -> dict[str, np.ndarray]:
    """Build one run for each (`shard`, `source`) pair with a positive `count`.

    `seat` is the run's first slot in the shard before permutation, and `draw` is the index of its
    first draw from the source.
    """
    shard, source = nonzero_indexes = np.nonzero(counts)
    return {
        "source": source,
        "shard": shard,
        "seat": slot_offsets[shard] + (counts.cumsum(axis=1) - counts)[nonzero_indexes],
        "draw": (counts.cumsum(axis=0) - counts)[nonzero_indexes],
        "count": counts[nonzero_indexes],
    }


def fill_slots(
    runs: Mapping[str, np.ndarray],
    slots_per_shard: np.ndarray,
    block_length: int,
    seed: int,
) -> dict[str, np.ndarray]:
    """Expand runs, which must include `source_no`, `source_size` and `quota`, into slots and blocks.

    Blocks are sampled without replacement, using a new permutation per source and epoch. A source's
    trailing partial block comes last, and its final draw is truncated to the quota. Slot positions
    are permuted within each shard to interleave the sources.
    """
    slot_index, draw_index = (
        ranges(runs[name], runs[name] + runs["count"]) for name in ("seat", "draw")
    )
    shard, source, source_size, quota = (
        np.repeat(runs[name], runs["count"])
        for name in ("shard", "source_no", "source_size", "quota")
    )
    epoch, index_in_epoch = np.divmod(draw_index, -(-source_size // block_length))
    num_full_blocks = source_size // block_length
    block = index_in_epoch.copy()
    is_full = index_in_epoch < num_full_blocks
    block[is_full] = permute_indexes(
        index_in_epoch[is_full],
        num_full_blocks[is_full],
        _key(seed, source, epoch)[is_full],
    )
    remaining_tokens = (
        np.minimum(source_size, quota - epoch * source_size)
        - index_in_epoch * block_length
    )
    return {
        "shard": shard,
        "slot": permute_indexes(slot_index, slots_per_shard[shard], _key(seed, shard)),
        "source_no": source,
        "epoch": epoch,
        "block": block,
        "length": np.minimum(remaining_tokens, block_length),
    }


def _key(seed: int, *parts: np.ndarray) -> np.ndarray:
    key = splitmix64(np.array([seed]))
    for part in parts:
        key = splitmix64(key ^ part.astype(np.uint64))
    return key

"""Partition ordered groups into contiguous shards, minimising the maximum shard size."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from gameform.llm.offsets import with_offsets
from gameform.operators.frames import aggregate, create_small_dataframe
from gameform.operators.joins import broadcast_if_small
from gameform.sources.scratch import materialize, scratch_scope

# Approximate number of group boundaries fetched per search step.
BOUNDARIES_PER_STEP = 4096


def assign_shards(
    df: DataFrame,
    shards: int,
    group: str,
    size: str,
    carry: tuple[str, ...] = ("doc_id",),
    boundaries_per_step: int = BOUNDARIES_PER_STEP,
) -> DataFrame:
    """Return each row's `carry` columns, `size`, `shard` and consecutive `slot` within the shard.

    `group`, `size` and `carry` are SQL expressions. Groups are ordered by value and never split,
    and rows within a group are ordered by `carry`. The maximum shard size is minimal under these
    constraints. Nulls form the first group, null or negative sizes count as 0, and duplicate rows
    each get their own slot. With fewer groups than shards, the trailing shards stay empty. Empty
    input returns no rows.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    sizes_df = df.selectExpr(
        f"{group} AS unit",
        f"struct({', '.join(carry)}) AS carried",
        f"greatest(bigint({size}), 0) AS size",
    )
    sizes_df = materialize(sizes_df, "sizes")
    with scratch_scope():
        shard_starts = _find_shard_starts(sizes_df, shards, boundaries_per_step)
    numbered_df = with_offsets(sizes_df, ["unit", "carried"], row_no="1")
    assigned_df = numbered_df.selectExpr(
        "*", f"{_place(list(enumerate(shard_starts)))} AS place"
    )
    return assigned_df.select("carried.*", "size", "place.*")


@dataclass(frozen=True)
class Boundaries:
    """Prefix sums of groups, sizes and rows at sampled group boundaries, including both ends."""

    groups: np.ndarray
    sizes: np.ndarray
    rows: np.ndarray

    def greedy(self, capacity: int, shards: int) -> list[int]:
        """Return each shard's end boundary when shards are filled greedily up to `capacity`."""
        ends = [0]
        for _ in range(shards):
            ends.append(
                np.searchsorted(self.sizes, self.sizes[ends[-1]] + capacity, "right")
                - 1
            )
        return ends[1:]

    def smallest_capacity(self, shards: int, lower_bound: int) -> int:
        """Binary-search for the minimum capacity at which greedy packing covers every group."""
        low, high = lower_bound, int(self.sizes[-1])
        while low < high:
            middle = (low + high) // 2
            if self.greedy(middle, shards)[-1] == len(self.sizes) - 1:
                high = middle
            else:
                low = middle + 1
        return high

    def doubtful(self, capacity: int, shards: int) -> list[int]:
        """Return the greedy shard ends that could advance once more boundaries are fetched."""
        followed_by_unknown = np.append(np.diff(self.groups) > 1, False)
        return sorted(
            {end for end in self.greedy(capacity, shards) if followed_by_unknown[end]}
        )

    def even_starts(self, capacity: int, shards: int) -> list[int]:
        """Return each shard's start boundary, balanced as evenly as a feasible `capacity` allows.

        Greedy packing would leave all the slack in the trailing shards, and might leave them empty.
        """
        last = len(self.sizes) - 1
        min_starts = [last]
        for _ in range(shards - 1):
            min_starts.append(
                np.searchsorted(self.sizes, self.sizes[min_starts[-1]] - capacity)
            )
        starts = [0]
        for remaining in reversed(range(1, shards)):
            offset = self.sizes[starts[-1]]
            max_start = np.searchsorted(self.sizes, offset + capacity, "right") - 1
            low = min(max(min_starts[remaining], starts[-1] + 1), max_start)
            high = max(low, min(max_start, last - remaining))
            target = offset + (self.sizes[-1] - offset) / (remaining + 1)
            starts.append(low + np.abs(self.sizes[low : high + 1] - target).argmin())
        return starts


def _find_shard_starts(
    sizes_df: DataFrame, shards: int, boundaries_per_step: int
) -> list[int]:
    """Return the row number at which each shard starts.

    To avoid collecting all groups to the driver, the binary search runs on a sample of their
    boundaries, which gives a feasible capacity. That capacity is minimal if greedy packing fails
    at `capacity - 1` without stopping next to unfetched boundaries. Otherwise, more boundaries are
    fetched there and the search repeats.
    """
    groups_df = materialize(
        aggregate(sizes_df, ["unit"], "sum(size) AS size", "count(*) AS n"), "groups"
    )
    groups_df = with_offsets(groups_df, ["unit"], groups="1", sizes="size", rows="n")
    *totals, max_group_size = groups_df.selectExpr(
        "count(*)", "sum(size)", "sum(n)", "max(size)"
    ).first()
    if not totals[0]:
        return [0]

    known_boundaries = np.array([totals])
    sample_points = [
        np.linspace(0, totals[0] - 1, max(boundaries_per_step, 2 * shards))
    ]
    while True:
        indices = np.unique(np.concatenate(sample_points).round().astype(np.int64))
        indices_df = create_small_dataframe(
            sizes_df.sparkSession, indices[:, None].tolist(), "groups bigint"
        )
        sampled_df = groups_df.join(broadcast_if_small(indices_df), "groups").select(
            "groups", "sizes", "rows"
        )
        known_boundaries = np.unique(
            np.vstack([known_boundaries, sampled_df.collect()]), axis=0
        )
        boundaries = Boundaries(*np.ascontiguousarray(known_boundaries.T))
        capacity = boundaries.smallest_capacity(shards, max_group_size)
        unresolved = (
            boundaries.doubtful(capacity - 1, shards)
            if capacity > max_group_size
            else []
        )
        if not unresolved:
            return boundaries.rows[boundaries.even_starts(capacity, shards)].tolist()
        # A smaller capacity moves ends earlier, so also refine the interval before each unresolved end.
        intervals = {max(end - shift, 0) for end in unresolved for shift in (0, 1)}
        points_per_interval = max(3, boundaries_per_step // len(intervals))
        sample_points = [
            np.linspace(*boundaries.groups[i : i + 2], points_per_interval)
            for i in intervals
        ]


def _place(shard_starts: list[tuple[int, int]]) -> str:
    """Build SQL that maps `row_no` to its `shard` and `slot` by binary search over shard starts."""
    if len(shard_starts) == 1:
        ((shard, start_row),) = shard_starts
        return f"struct({shard} AS shard, row_no - {start_row} AS slot)"
    lower = shard_starts[: len(shard_starts) // 2]
    upper = shard_starts[len(shard_starts) // 2 :]
    return f"IF(row_no < {upper[0][1]}, {_place(lower)}, {_place(upper)})"

"""Joins between large, potentially skewed tables and lookup tables with few rows per key."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gameform.sources.scratch import materialize, observe_metric

# Number of salt buckets per hot key; adaptive query execution may split them further.
SALTS = 32

# A key is hot if it accounts for this fraction of the rows, so there are at most 100 hot keys.
HOT_SHARE = 0.01

MAX_BROADCAST_BYTES = 32 << 20

# Maximum Bloom filter size in 64-bit words, which keeps it small enough to broadcast.
FILTER_WORDS = MAX_BROADCAST_BYTES // 16


def is_small(rows: DataFrame, row_bytes: str | None = None) -> bool:
    """Return whether `rows` is small enough to broadcast.

    `row_bytes` is a SQL expression for an upper bound on a row's size. The default suits rows with
    a few numeric and string columns.
    """
    return rows.selectExpr(fits_broadcast(rows, row_bytes)).first()[0]


def fits_broadcast(rows: DataFrame, row_bytes: str | None = None) -> str:
    """Build the `is_small` check as a SQL aggregate expression."""
    string_cols = (name for name, dtype in rows.dtypes if dtype == "string")
    default_row_bytes = " + ".join(
        ["64", *(f"coalesce(octet_length({name}), 0)" for name in string_cols)]
    )
    return f"coalesce(sum(bigint({row_bytes or default_row_bytes})), 0) <= {MAX_BROADCAST_BYTES}"


def materialize_and_check_size(
    rows: DataFrame, label: str, *columns: str
) -> tuple[DataFrame, bool]:
    """Materialize `rows` and check in the same job whether its `columns` can be broadcast."""
    observed_df, get_can_broadcast = observe_metric(
        rows, fits_broadcast(rows.select(*columns or "*"))
    )
    return materialize(observed_df, label), get_can_broadcast()


def broadcast_if_small(rows: DataFrame, row_bytes: str | None = None) -> DataFrame:
    """Measure `rows` and add a broadcast hint if it is small enough; otherwise joins shuffle it."""
    return F.broadcast(rows) if is_small(rows, row_bytes) else rows


def salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    spread_by: str = "game_id",
    salts: int | str = SALTS,
) -> DataFrame:
    """Join `rows` to `lookup_df`, salting each key into `salts` buckets by hashing `spread_by`.

    `salts` is an integer or a SQL expression over the join keys. The result is not partitioned by
    `keys` alone, so downstream steps do not inherit the skew.
    """
    salted_df = rows.selectExpr("*", f"pmod(xxhash64({spread_by}), {salts}) AS _salt")
    replicated_df = lookup_df.selectExpr(
        "*", f"explode(sequence(0L, {salts} - 1)) AS _salt"
    )
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")


def skew_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    spread_by: str = "game_id",
) -> DataFrame:
    """Run a `salted_join` that salts only hot keys, so few rows of `lookup_df` are replicated.

    Hot keys are detected in one pass over the key columns, using a fixed number of counters per
    task. The join keys must have the same types on both sides.
    """
    key_hash = f"xxhash64({', '.join(keys)})"
    (hot_keys,) = (
        rows.selectExpr(f"{key_hash} AS key").freqItems(["key"], HOT_SHARE).first()
    )
    is_hot = (
        f"{key_hash} IN ({', '.join(f'{key}L' for key in hot_keys)})"
        if hot_keys
        else "false"
    )
    return salted_join(
        rows, lookup_df, keys, how, spread_by, f"IF({is_hot}, {SALTS}, 1)"
    )


@dataclass(frozen=True)
class Lookup:
    """Filters large tables by the `keys` of the lookup table `few`, avoiding a full shuffle.

    `few` is broadcast if `fits` is true, based on its size or that of a superset. Otherwise, a
    Bloom filter of its keys is broadcast, and only rows that pass it are shuffled. If keys may be
    skewed, set `spread_by` to a column to salt on. `bounds` is a SQL predicate that all lookup keys
    satisfy.
    """

    few: DataFrame
    keys: Sequence[str]
    fits: bool
    spread_by: str | None = None
    bounds: str = "true"

    @classmethod
    def of(
        cls, rows: DataFrame, keys: Sequence[str], spread_by: str | None = None
    ) -> "Lookup":
        """Build a lookup from the keys of `rows`, which should be cheap to re-read."""
        lookup_df = rows.select(*keys)
        return cls(lookup_df, keys, is_small(lookup_df), spread_by)

    def matching(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose keys are in the lookup table (a left semi join)."""
        return self._join(rows, "left_semi")

    def joined(self, rows: DataFrame) -> DataFrame:
        """Inner join `rows` with the lookup table."""
        return self._join(rows, "inner")

    def likely(self, rows: DataFrame) -> DataFrame:
        """Return the matching rows, possibly with false positives, without shuffling `rows`."""
        if self.fits:
            return self.matching(rows)
        return _apply_bloom_filter(
            rows.filter(self.bounds), self._typed_as(rows), self.keys
        )

    def flag_likely(self, rows: DataFrame, flag_col: str) -> DataFrame:
        """Add `flag_col` to mark possible matches. Rows with equal keys get the same flag."""
        if not self.fits:
            return _with_bloom_filter_flag(
                rows, self._typed_as(rows), self.keys, flag_col
            )
        keys_df = (
            self.few.select(*self.keys).distinct().withColumn(flag_col, F.lit(True))
        )
        return rows.join(F.broadcast(keys_df), list(self.keys), "left").fillna(
            False, flag_col
        )

    def _typed_as(self, rows: DataFrame) -> DataFrame:
        cast_keys = {
            key: F.col(key).cast(rows.schema[key].dataType) for key in self.keys
        }
        return self.few.withColumns(cast_keys)

    def _join(self, rows: DataFrame, how: str) -> DataFrame:
        rows = rows.filter(self.bounds)
        if self.fits:
            return rows.join(F.broadcast(self.few), list(self.keys), how)
        lookup_df = self._typed_as(rows)
        candidates_df = _apply_bloom_filter(rows, lookup_df, self.keys)
        if self.spread_by:
            return skew_join(candidates_df, lookup_df, self.keys, how, self.spread_by)
        return candidates_df.join(lookup_df, list(self.keys), how)


def games_of(games: DataFrame, teams: DataFrame) -> DataFrame:
    """Filter `games` to the teams present in `teams`."""
    return Lookup.of(
        teams.select("team").distinct(), ["team"], spread_by="game_id"
    ).matching(games)


def _apply_bloom_filter(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose keys may be in `lookup_df`."""
    return (
        _with_bloom_filter_flag(rows, lookup_df, keys, "_passes")
        .filter("_passes")
        .drop("_passes")
    )


def _with_bloom_filter_flag(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], flag_col: str
) -> DataFrame:
    """Flag rows whose keys may be in `lookup_df`. Each key sets three bits in one filter word."""
    key_hash = f"xxhash64({', '.join(keys)})"
    word_index = f"pmod({key_hash}, {FILTER_WORDS}) AS _word"
    bit_positions = (
        f"int(shiftright({key_hash}, {shift}) & 63)" for shift in (40, 46, 52)
    )
    bitmask = " | ".join(f"shiftleft(1L, {position})" for position in bit_positions)
    bloom_filter_df = lookup_df.groupBy(F.expr(word_index)).agg(
        F.expr(f"bit_or({bitmask}) AS _bits")
    )
    probed_df = rows.selectExpr("*", word_index).join(
        F.broadcast(bloom_filter_df), "_word", "left"
    )
    flag_expr = f"_bits IS NOT NULL AND ({bitmask}) & ~_bits = 0 AS {flag_col}"
    return probed_df.selectExpr("* EXCEPT (_word, _bits)", flag_expr)

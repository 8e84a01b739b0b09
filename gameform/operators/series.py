"""Skew-tolerant windows over each key's games in chronological order.

A plain window sends a whole series to one task. That is fine for a single club, but a shared team
code can account for a large fraction of all games, with any number on one date. Such a hot series
is split into chunks of consecutive games, each padded with copies of the few earlier games in its
lookback. Chunk boundaries affect only load balancing, never the result.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gameform.functions.numbers import double
from gameform.operators.dedup import first_per_key
from gameform.operators.frames import aggregate

# A series of up to this many rows is never split: one task is faster than the extra stages.
MIN_CHUNK_ROWS_SETTING = "spark.gameform.minPieceRows"
DEFAULT_MIN_CHUNK_ROWS = 200_000

CHUNKS_PER_PARTITION = 4
SAMPLES_PER_CHUNK = 200

PLAY_ORDER = "game_date, game_id"
LATEST_FIRST = "game_date DESC, game_id DESC"


def max_chunks(spark: SparkSession) -> int:
    """Return the maximum useful number of chunks for a table: a few per shuffle partition."""
    return CHUNKS_PER_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions"))


@dataclass(frozen=True)
class Cuts:
    """A hot-key predicate and the chronological boundaries for chunking the matching series."""

    is_hot: str
    moment: str
    splits: tuple[float, ...]

    @classmethod
    def find(cls, df: DataFrame, keys: Sequence[str]) -> "Cuts | None":
        """Return chunk boundaries for the hot keys, or `None` if there are none.

        A hot key holds over 1/`max_chunks` of the rows, which bounds how many are collected.
        """
        spark = df.sparkSession
        num_chunks = max_chunks(spark)
        min_rows = int(
            spark.conf.get(MIN_CHUNK_ROWS_SETTING, str(DEFAULT_MIN_CHUNK_ROWS))
        )
        key_hash = f"xxhash64({', '.join(keys)})"
        counts_df = df.selectExpr(f"{key_hash} AS series").groupBy("series").count()
        largest_df = counts_df.filter(f"count > {min_rows}").orderBy(F.desc("count"))
        candidates = largest_df.take(num_chunks)
        if not candidates:
            return None
        total_rows, min_id, max_id = df.selectExpr(
            "count(*)", "min(game_id)", "max(game_id)"
        ).first()
        hot_key_counts = {
            key: count for key, count in candidates if count * num_chunks > total_rows
        }
        if not hot_key_counts:
            return None

        is_hot = f"{key_hash} IN ({', '.join(f'{key}L' for key in hot_key_counts)})"
        # Encode play order as one numeric sort key: the day number plus an ID-based fraction.
        id_fraction = (
            f"(game_id - {double(min_id)}) / {double(2 * (max_id - min_id + 1))}"
        )
        sort_key = f"unix_date(game_date) + least(greatest({id_fraction}, 0D), 0.5D)"
        sample_fraction = min(
            1.0, SAMPLES_PER_CHUNK * num_chunks / sum(hot_key_counts.values())
        )
        sample_df = df.filter(is_hot).sample(sample_fraction, seed=0)
        splits = sample_df.selectExpr(f"{sort_key} AS moment").approxQuantile(
            "moment",
            [chunk / num_chunks for chunk in range(1, num_chunks)],
            0.1 / num_chunks,
        )
        return cls(is_hot, sort_key, tuple(sorted(set(splits))))

    def assign(self, df: DataFrame) -> DataFrame:
        """Add the chunk index `_piece`: non-decreasing within a series, and 0 for non-hot keys."""
        bucketizer = Bucketizer(
            splits=[-math.inf, *self.splits, math.inf],
            inputCol="_moment",
            outputCol="_bucket",
        )
        return (
            bucketizer.transform(df.selectExpr("*", f"{self.moment} AS _moment"))
            .selectExpr("*", f"IF({self.is_hot}, int(_bucket), 0) AS _piece")
            .drop("_moment", "_bucket")
        )


@dataclass(frozen=True)
class Series:
    """Games partitioned by `keys` and ordered by `game_date`, then `game_id` (both non-null)."""

    keys: tuple[str, ...]
    cuts: Cuts | None = None

    @classmethod
    def measure(cls, df: DataFrame, keys: Sequence[str]) -> "Series":
        """Detect hot keys in `df`, which need only be representative of the data to process."""
        return cls(tuple(keys), Cuts.find(df, keys))

    @property
    def window(self) -> str:
        """The window spec for a series, for use within `looking_back`."""
        return f"PARTITION BY {self._partition} ORDER BY {PLAY_ORDER}"

    @property
    def day_window(self) -> str:
        """The window spec for one date of a series; it reuses `window`'s shuffle and sort."""
        return f"PARTITION BY {self._partition}, game_date ORDER BY game_id"

    def looking_back(
        self,
        games_df: DataFrame,
        lookback: int,
        add_columns: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Apply `add_columns`, whose windows may read up to `lookback` preceding games.

        The lookback may be counted from the current game or from the first game of its date.
        """
        if self.cuts is None:
            return add_columns(games_df)
        chunked_df = self.cuts.assign(games_df)
        padded_df = chunked_df.selectExpr("*", "true AS _own").unionByName(
            self._lead_ins(chunked_df, lookback).selectExpr("*", "false AS _own")
        )
        return add_columns(padded_df).filter("_own").drop("_piece", "_own")

    def sequence(
        self, games_df: DataFrame, number_col: str, next_date_col: str
    ) -> DataFrame:
        """Add each game's 1-based row number in its series and the date of the next game."""
        row_num = f"bigint(row_number() OVER ({self.window}))"
        lead_date = f"lead(game_date) OVER ({self.window})"
        if self.cuts is None:
            return games_df.selectExpr(
                "*", f"{row_num} AS {number_col}", f"{lead_date} AS {next_date_col}"
            )

        chunked_df = self.cuts.assign(games_df).selectExpr(
            "*", f"struct({self._partition}) AS _at"
        )
        series_window = f"PARTITION BY {', '.join(self.keys)} ORDER BY _piece"
        offsets_df = aggregate(
            chunked_df.filter(self.cuts.is_hot),
            [*self.keys, "_piece"],
            "count(*) AS games",
            "min(game_date) AS first_date",
        ).selectExpr(
            f"struct({self._partition}) AS _at",
            f"sum(games) OVER ({series_window}) - games AS _before",
            f"lead(first_date) OVER ({series_window}) AS _after",
        )
        return (
            chunked_df.selectExpr(
                "*", f"{row_num} AS _place", f"{lead_date} AS _following"
            )
            .join(offsets_df, "_at", "left")
            .selectExpr(
                *games_df.columns,
                f"_place + coalesce(_before, 0) AS {number_col}",
                f"coalesce(_following, _after) AS {next_date_col}",
            )
        )

    def mark_reached(
        self,
        games_df: DataFrame,
        is_target: str,
        is_counted: str,
        lookback: int,
        flag_col: str,
    ) -> DataFrame:
        """Add a flag that is false only for games outside the lookback of every `is_target` game.

        A lookback extends back from the target's date over `lookback` games matching `is_counted`.
        """

        def lead_date_expr(condition: str, offset: int) -> str:
            matching_date = f"IF({condition}, game_date, NULL)"
            return f"lead({matching_date}, {offset}) IGNORE NULLS OVER ({self.window})"

        expiry_date = lead_date_expr(is_counted, lookback)
        next_date = lead_date_expr(is_target, 1)
        if self.cuts is None:
            is_expired = f"{next_date} IS NULL OR {expiry_date} < {next_date}"
        else:
            # A later chunk may start with a target game, no earlier than this chunk's last date.
            last_date = f"max(game_date) OVER (PARTITION BY {self._partition})"
            is_expired = f"{expiry_date} < coalesce({next_date}, {last_date})"
            games_df = self.cuts.assign(games_df)
        return games_df.selectExpr(
            "*", f"({is_expired}) IS NOT TRUE AS {flag_col}"
        ).drop("_piece")

    @property
    def _partition(self) -> str:
        return ", ".join(self.keys if self.cuts is None else (*self.keys, "_piece"))

    def _lead_ins(self, games_df: DataFrame, lookback: int) -> DataFrame:
        """Return overlap rows: copies of games for each later chunk whose lookback needs them.

        Only a chunk's last games on each date can be needed by other chunks. Their count is bounded
        by the number of dates and chunks, so they fit in a plain window per series.
        """
        keys = ", ".join(self.keys)
        last_games_df = first_per_key(
            games_df.filter(self.cuts.is_hot),
            [keys, "_piece", "game_date"],
            "game_id DESC",
            lookback,
        ).repartition(*self.keys)
        forward_window = (
            f"PARTITION BY {keys} ORDER BY {PLAY_ORDER} "
            f"ROWS BETWEEN CURRENT ROW AND {lookback} FOLLOWING"
        )
        # A game within a date's lookback is needed by every chunk with games on that date.
        last_chunk = (
            f"IF(max(game_date) OVER ({forward_window}) > game_date, "
            f"max(_day_end) OVER ({forward_window}), max(_piece) OVER ({forward_window}))"
        )
        return (
            last_games_df.selectExpr(
                "*", f"max(_piece) OVER (PARTITION BY {keys}, game_date) AS _day_end"
            )
            .selectExpr("*", f"{last_chunk} AS _last")
            .filter("_last > _piece")
            .withColumn("_piece", F.expr("explode(sequence(_piece + 1, _last))"))
            .drop("_day_end", "_last")
        )

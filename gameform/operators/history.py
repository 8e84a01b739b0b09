"""Game history partitioned for window functions by team and by starting pitcher."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gameform.operators.batch import Batch
from gameform.operators.dedup import first_per_key
from gameform.operators.form import packed, select_lookback_games
from gameform.operators.frames import aggregate, estimate_task_count, union_all
from gameform.operators.joins import Lookup, is_small, salted_join
from gameform.operators.series import Series
from gameform.schema import FAMILIES, GAME_KEY, Family

HAS_REQUIRED_KEYS = "game_id IS NOT NULL AND game_date IS NOT NULL"


def first_loads(loads: DataFrame) -> DataFrame:
    """Keep the first load of each team-game, ignoring rows with a null game ID or date."""
    return first_per_key(loads.filter(HAS_REQUIRED_KEYS), GAME_KEY, "row_id")


def deduplicate_stored_loads(loads: DataFrame) -> DataFrame:
    """Apply `first_loads` to a stored table, shuffling only the potential duplicates."""
    keyed_df = loads.filter(HAS_REQUIRED_KEYS).withColumn("_key", F.xxhash64(*GAME_KEY))
    duplicate_keys = keyed_df.groupBy("_key").count().filter("count > 1").drop("count")
    flagged_df = (
        Batch.stored(duplicate_keys, "repeated")
        .lookup(["_key"])
        .flag_likely(keyed_df, "_repeated")
    )
    parts = [
        flagged_df.filter("NOT _repeated"),
        first_loads(flagged_df.filter("_repeated")),
    ]
    return union_all(parts).select(*loads.columns)


def get_first_load_keys(loads: DataFrame) -> DataFrame:
    """Return the key, `row_id`, date and starter of each team-game's first load, without a sort."""
    agg_exprs = (
        f"min_by({column}, row_id) AS {column}" for column in ("game_date", "sp_id")
    )
    return aggregate(
        loads.filter(HAS_REQUIRED_KEYS), GAME_KEY, "min(row_id) AS row_id", *agg_exprs
    )


def with_stat_arrays(
    games: DataFrame, families: Sequence[Family] = FAMILIES
) -> DataFrame:
    """Add the `batting` and `pitching` arrays used to compute forms, if not already present."""
    missing = [family for family in families if family.block not in games.columns]
    return games.selectExpr(
        "*", *(f"{packed(family.stats)} AS {family.block}" for family in missing)
    )


class UnskewedTeams:
    """Teams whose games fit in one task. All downstream steps reuse a single shuffle by team."""

    def __init__(
        self,
        rows: DataFrame,
        keys: tuple[str, ...],
        to_games: Callable[[DataFrame], DataFrame] = lambda rows: rows,
        team_filter: str = "true",
        num_partitions: int | None = None,
    ) -> None:
        self.teams = Series(keys)
        self.starters = Series((*keys, "sp_id"))
        self._is_own = team_filter
        self._tasks = num_partitions
        self.games = to_games(self.share_of(rows))

    def share_of(self, rows: DataFrame) -> DataFrame:
        """Filter `rows` to these teams and co-partition them with the games."""
        filtered_df = rows.filter(self._is_own)
        keys = self.teams.keys
        return (
            filtered_df.repartition(self._tasks, *keys)
            if self._tasks
            else filtered_df.repartition(*keys)
        )

    def with_least(
        self, rows: DataFrame, group_col: str, value_expr: str, output_col: str
    ) -> DataFrame:
        """Add the minimum of `value_expr` per team and `group_col` as `output_col`."""
        partition_by = ", ".join((*self.teams.keys, group_col))
        return rows.selectExpr(
            "*", f"min({value_expr}) OVER (PARTITION BY {partition_by}) AS {output_col}"
        )

    def attach(
        self, rows: DataFrame, aggregates_df: DataFrame, keys: Sequence[str]
    ) -> DataFrame:
        """Join `rows` to aggregates computed for groups within each team."""
        return rows.join(aggregates_df, list(keys))


class SkewedTeams:
    """Teams too large for one task. No step may put a whole team, date or starter in one task."""

    def __init__(self, games: DataFrame, teams: Series, sizing_df: DataFrame) -> None:
        self.games = games
        self.teams = teams
        self._measured = sizing_df

    @cached_property
    def starters(self) -> Series:
        """The per-starter series, checked for skew only when first used."""
        return Series.measure(self._measured, (*self.teams.keys, "sp_id"))

    def share_of(self, rows: DataFrame) -> DataFrame:
        """Filter `rows` to these teams."""
        return rows.filter(self.teams.cuts.is_hot)

    def with_least(
        self, rows: DataFrame, group_col: str, value_expr: str, output_col: str
    ) -> DataFrame:
        """Add the minimum of `value_expr` per team and `group_col` as `output_col`."""
        keyed_df = rows.selectExpr(
            "*", f"struct({', '.join((*self.teams.keys, group_col))}) AS _group"
        )
        min_df = aggregate(keyed_df, ["_group"], f"min({value_expr}) AS {output_col}")
        return self.attach(keyed_df, min_df, ["_group"]).drop("_group")

    def attach(
        self, rows: DataFrame, aggregates_df: DataFrame, keys: Sequence[str]
    ) -> DataFrame:
        """Join `rows` to aggregates computed for groups within each team, salting the keys."""
        return salted_join(rows, aggregates_df, keys)


TeamSubset = UnskewedTeams | SkewedTeams


@dataclass(frozen=True)
class History:
    """One row per team-game, with skewed teams isolated so only they incur the cost of splitting.

    Games with statistics include the arrays from `with_stat_arrays`. Building a history computes
    total and per-team row counts on a narrow projection. If `is_bulk` is true, the number of tasks
    scales with the row count.
    """

    parts: tuple[TeamSubset, ...]
    is_bulk: bool = False

    @classmethod
    def of_loads(
        cls, loads: DataFrame, families: Sequence[Family] = FAMILIES
    ) -> "History":
        """Build a history from loads that may contain duplicates and null keys.

        Forms are computed over the statistics listed in `families`.
        """
        valid_df = loads.filter(HAS_REQUIRED_KEYS)
        return cls._lay_out(
            with_stat_arrays(valid_df, families), valid_df, to_games=first_loads
        )

    @classmethod
    def of_games(cls, games: DataFrame, keys: Sequence[str] = ("team",)) -> "History":
        """Build a history from games that have an ID and a date and are unique within `keys`."""
        return cls._lay_out(with_stat_arrays(games), games, tuple(keys))

    @classmethod
    def of_places(cls, games: DataFrame, sizing_df: DataFrame) -> "History":
        """Like `of_games`, without statistics. Row counts use the same games in `sizing_df`."""
        return cls._lay_out(games, sizing_df)

    @classmethod
    def behind(
        cls, loads: DataFrame, sides: DataFrame, can_broadcast: bool | None = None
    ) -> "History":
        """Build the lookback history needed to compute forms for the materialized `sides`.

        Games are selected on a narrow projection of `loads`. Their date and ID ranges then prune
        the scan of the statistics, which returns only those games. Unplayed sides supply their own
        `game_date` and `sp_id`. Other sides take them from their stored game, whose date may differ
        from the date it is listed under. `can_broadcast` indicates whether `sides` is small enough
        to broadcast, and is computed if omitted.
        """
        can_broadcast = is_small(sides) if can_broadcast is None else can_broadcast
        teams = (
            sides.select("team") if can_broadcast else sides.select("team").distinct()
        )
        games = get_first_load_keys(
            Lookup(teams, ["team"], can_broadcast, spread_by="game_id").matching(loads)
        )
        if "game_date" not in sides.columns:
            sides = get_first_load_keys(
                Lookup(sides.select(*GAME_KEY), GAME_KEY, can_broadcast).matching(loads)
            )
        id_batch = Batch.stored(
            select_lookback_games(games, sides, can_broadcast).select(
                "row_id", "game_date"
            ),
            "recent",
        )
        lookback_df = with_stat_arrays(
            id_batch.lookup(["row_id"]).matching(
                loads.filter(id_batch.within("game_date"))
            )
        )
        # If all the IDs can be broadcast, every team's games fit in a single task.
        return (
            cls((UnskewedTeams(lookback_df, ("team",)),))
            if id_batch.fits
            else cls.of_games(lookback_df)
        )

    @property
    def games(self) -> DataFrame:
        """All games, with each unskewed team's rows in the same partition."""
        return self.apply(lambda subset: subset.games)

    def apply(self, transform: Callable[[TeamSubset], DataFrame]) -> DataFrame:
        """Apply `transform` to each team subset and union the results."""
        return union_all(map(transform, self.parts))

    @classmethod
    def _lay_out(
        cls,
        rows: DataFrame,
        sizing_df: DataFrame,
        keys: tuple[str, ...] = ("team",),
        to_games: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ) -> "History":
        teams = Series.measure(sizing_df, keys)
        num_partitions = estimate_task_count(sizing_df)
        is_hot = teams.cuts.is_hot if teams.cuts else "false"
        subsets: list[TeamSubset] = [
            UnskewedTeams(rows, keys, to_games, f"NOT {is_hot}", num_partitions)
        ]
        if teams.cuts:
            subsets.append(
                SkewedTeams(
                    to_games(rows.filter(is_hot)), teams, sizing_df.filter(is_hot)
                )
            )
        return cls(tuple(subsets), is_bulk=bool(num_partitions))

"""Form features: rolling means of statistics over consecutive games in a series.

Each game's statistics are packed into one array, and a form is the element-wise mean of those
arrays. This keeps query plans small regardless of the number of statistics. Missing values are
stored as NaN and propagate only to the means that include them. A form is null until the series
has enough games to fill the window.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gameform.functions.numbers import (
    array,
    finite_or_null,
    is_finite,
    nan_if_missing,
    unpack,
)
from gameform.operators.dedup import first_per_key
from gameform.operators.frames import aggregate, union_all
from gameform.operators.joins import Lookup, skew_join
from gameform.operators.series import LATEST_FIRST, Series
from gameform.schema import FORM_WINDOW_SIZE, mean_column_names

# Columns that determine which rolling windows include a game.
SERIES_POSITION_COLUMNS = ("team", "game_id", "game_date", "sp_id")


def packed(stats: Iterable[str]) -> str:
    """Build a SQL array of a game's statistics, replacing null and infinite values with NaN."""
    return array(map(nan_if_missing, stats))


def is_complete(form: str) -> str:
    """Build a SQL predicate, never null, that checks that a form exists and its means are finite."""
    return f"coalesce({is_finite(f'array_max({form}) - array_min({form})')}, false)"


def complete_or_null(form: str) -> str:
    """Build a SQL expression that returns the form if it is complete and null otherwise."""
    return f"IF({is_complete(form)}, {form}, NULL)"


def expand_form_columns(
    df: DataFrame, id_cols: Sequence[str], stats: tuple[str, ...]
) -> DataFrame:
    """Select `id_cols` and one column per mean in `form`, replacing non-finite means with null."""
    means_df = df.selectExpr(
        "*", f"transform(form, mean -> {finite_or_null('mean')}) AS _means"
    )
    return means_df.selectExpr(*id_cols, *unpack("_means", mean_column_names(stats)))


def with_trailing_form(
    games: DataFrame,
    series: Series,
    stats_col: str,
    window_size: int = FORM_WINDOW_SIZE,
) -> DataFrame:
    """Add `form`, the rolling mean of the `stats_col` array up to and including each game."""
    form = _means(series, stats_col, window_size, newest=0)
    return series.looking_back(
        games, window_size, lambda df: df.selectExpr("*", f"{form} AS form")
    )


def with_preceding_form(
    games: DataFrame,
    series: Series,
    stats_col: str,
    output_col: str,
    window_size: int = FORM_WINDOW_SIZE,
) -> DataFrame:
    """Add the previous game's trailing form, even if that game was played on the same date.

    The new column is a struct of the previous game's `game_date`, `game_id` and `form`, or null if
    the form is incomplete.
    """
    source_expr = (
        f"struct(lag(game_date) OVER ({series.window}) AS game_date, "
        f"lag(game_id) OVER ({series.window}) AS game_id, "
        f"{_means(series, stats_col, window_size, newest=1)} AS form) AS _source"
    )
    return series.looking_back(
        games, window_size, lambda df: df.selectExpr("*", source_expr)
    ).selectExpr(
        "* EXCEPT (_source)",
        f"IF({is_complete('_source.form')}, _source, NULL) AS {output_col}",
    )


def with_prior_forms(
    games: DataFrame,
    series: Series,
    form_cols: Mapping[str, str],
    window_size: int = FORM_WINDOW_SIZE,
    last_values: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add forms computed over the most recent games dated strictly before each game.

    `form_cols` maps output columns to the arrays to average. `last_values` maps additional output
    columns to columns of the most recent prior game. All games on a date use the values computed
    for that date's first game, which prevents same-day data leakage.
    """
    new_cols = {
        name: _means(series, stats_col, window_size, newest=1)
        for name, stats_col in form_cols.items()
    }
    for name, column in (last_values or {}).items():
        new_cols[name] = f"lag({column}) OVER ({series.window})"
    per_game_exprs = [f"{expr} AS {name}" for name, expr in new_cols.items()]
    day_window = f"{series.day_window} ROWS UNBOUNDED PRECEDING"
    per_day_exprs = [
        f"first({name}) OVER ({day_window}) AS {name}" for name in new_cols
    ]

    def add_forms(df: DataFrame) -> DataFrame:
        return df.selectExpr("*", *per_game_exprs).selectExpr(
            f"* EXCEPT ({', '.join(new_cols)})", *per_day_exprs
        )

    return series.looking_back(games, window_size, add_forms)


def select_lookback_games(
    games: DataFrame,
    wanted: DataFrame,
    can_broadcast: bool,
    window_size: int = FORM_WINDOW_SIZE,
) -> DataFrame:
    """Select the games needed to compute forms for the target games in `wanted`.

    For each team, this includes all games from its first target date (`since`) through its last.
    Of the earlier games, it keeps the last `window_size` per target starter and the last
    `window_size` across all other starters, which together cover the team's own lookback window.

    `can_broadcast` indicates whether `wanted` is small enough to broadcast. `games` is scanned once
    and should contain little more than `SERIES_POSITION_COLUMNS`; fetch the statistics afterwards.
    """
    if can_broadcast:
        # Broadcast-sized data can be aggregated in one partition, avoiding a shuffle.
        wanted = wanted.coalesce(1)
    date_ranges = aggregate(
        wanted, ["team"], "min(game_date) AS since", "max(game_date) AS until"
    )
    candidates_df = (
        Lookup(date_ranges, ["team"], can_broadcast, "game_id")
        .joined(games)
        .filter("game_date <= until")
    )
    starter_keys = ["team", "sp_id"]
    starters_df = wanted.selectExpr(*starter_keys, "sp_id AS wanted_starter").distinct()
    if can_broadcast:
        flagged_df = candidates_df.join(F.broadcast(starters_df), starter_keys, "left")
    else:
        flagged_df = skew_join(candidates_df, starters_df, starter_keys, "left")
    # Each game on or after `since` is its own group, so the limit only drops earlier games.
    group_keys = ["team", "wanted_starter", "IF(game_date >= since, game_id, NULL)"]
    return first_per_key(flagged_df, group_keys, LATEST_FIRST, window_size).select(
        *games.columns, "since"
    )


def get_form_as_of(
    fixtures: DataFrame,
    games: DataFrame,
    keys: Sequence[str],
    stats_col: str,
    window_size: int = FORM_WINDOW_SIZE,
) -> DataFrame:
    """Return each key's `form` before each fixture's `game_date` using an as-of lookup.

    Fixtures do not count as history. Only the last `window_size` games of a date can contribute to
    a later form, so window partitions are bounded by the number of dates, even for hot keys.
    """
    day_keys = [*keys, "game_date"]
    stats_df = games.selectExpr(*day_keys, "game_id", f"{stats_col} AS _values")
    series = Series(tuple(keys))
    forms_df = with_trailing_form(
        first_per_key(stats_df, day_keys, "game_id DESC", window_size),
        series,
        "_values",
        window_size,
    )
    # Fixture rows have a null game_id, so they sort before games played on the same date.
    timeline_df = union_all([forms_df, fixtures.select(*day_keys).distinct()])
    latest_form = f"last(form, true) OVER ({series.window} ROWS UNBOUNDED PRECEDING)"
    forward_filled_df = timeline_df.selectExpr(
        *day_keys, "game_id", f"{latest_form} AS form"
    )
    return forward_filled_df.filter("game_id IS NULL").drop("game_id")


def get_latest_form(
    games: DataFrame, stats_col: str, window_size: int = FORM_WINDOW_SIZE
) -> DataFrame:
    """Return each team's sorted `recent` games and their `form`, shuffling only those games."""
    latest_df = first_per_key(games, ["team"], LATEST_FIRST, window_size)
    recent_expr = (
        f"sort_array(collect_list(struct(game_date, game_id, {stats_col}))) AS recent"
    )
    form = _elementwise_mean(
        [
            f"get(recent, size(recent) - {offset}).{stats_col}"
            for offset in range(window_size, 0, -1)
        ]
    )
    return aggregate(latest_df, ["team"], recent_expr).selectExpr(
        "*", f"{form} AS form"
    )


def _means(series: Series, stats_col: str, window_size: int, newest: int) -> str:
    """Build SQL for the means over `window_size` games, ending `newest` rows before the current."""
    offsets = reversed(range(newest, newest + window_size))
    return _elementwise_mean(
        [f"lag({stats_col}, {offset}) OVER ({series.window})" for offset in offsets]
    )


def _elementwise_mean(arrays: Sequence[str]) -> str:
    """Build SQL for the element-wise mean of `arrays`, given oldest first. Nulls propagate."""
    first, *rest = arrays
    total = " + ".join(["x", *(f"get({array_expr}, i)" for array_expr in rest)])
    return f"transform({first}, (x, i) -> ({total}) / {len(arrays)})"

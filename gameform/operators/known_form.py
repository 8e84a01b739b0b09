"""Point-in-time form, computed only from earlier games that had already been loaded."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from gameform.operators.dedup import first_per_key
from gameform.operators.joins import skew_join
from gameform.schema import FORM_WINDOW_SIZE
from gameform.sources.scratch import materialize

SNAPSHOT_KEY = ("team", "game_date", "load_day")

# A skewed team's games are bucketed into periods of this many days.
PERIOD_DAYS = 16

_FORM_SCHEMA = (
    "team string, game_date date, load_day date, stale boolean, form array<double>"
)
_PLAY_ORDER = [("game_date", "ascending"), ("game_id", "ascending")]


def compute_point_in_time_form(
    games: DataFrame, stats_col: str, hot: bool, window_size: int = FORM_WINDOW_SIZE
) -> DataFrame:
    """Return one row per `SNAPSHOT_KEY` for which the `form` over `stats_col` was complete.

    `stale` is true if a late-arriving game belongs in the window used to compute the form.

    The set of eligible earlier games varies by row, so a window frame cannot express it. Games
    with the same team, date and load day become available together and share a form, and only the
    last `window_size` of them can contribute to another form. Each unskewed team is processed in
    one task. If `hot` is true, teams are split into periods, and the few games that were among a
    period's most recent on any load day are replicated to all later periods.
    """
    candidates_df = first_per_key(
        games, SNAPSHOT_KEY, "game_id DESC", window_size
    ).selectExpr(*SNAPSHOT_KEY, "game_id", stats_col, "true AS own")
    grouped = (
        _assign_periods(candidates_df, window_size).groupBy("team", "period")
        if hot
        else candidates_df.groupBy("team")
    )
    return grouped.applyInArrow(
        lambda team_games: _compute_team_forms(team_games, stats_col, window_size),
        _FORM_SCHEMA,
    )


def _assign_periods(games: DataFrame, window_size: int) -> DataFrame:
    """Add `period` and replicate lookback games to later periods with `own` set to false."""

    def select_period_tail(period_games: pa.Table) -> pa.Table:
        period_games = period_games.sort_by(_PLAY_ORDER)
        load_days = period_games["load_day"].cast(pa.int32()).to_numpy()
        cutoffs = np.unique(load_days)
        indices = np.unique(
            _last_indexes_within_limit(
                load_days, np.full(len(cutoffs), len(load_days)), cutoffs, window_size
            )
        )
        return period_games.take(indices[indices >= 0])

    bucketed_df = games.selectExpr(
        "*", f"floor(unix_date(game_date) / {PERIOD_DAYS}) AS period"
    )
    bucketed_df = materialize(bucketed_df, "periods")
    tails_df = bucketed_df.groupBy("team", "period").applyInArrow(
        select_period_tail, bucketed_df.schema
    )
    periods_df = bucketed_df.selectExpr("team", "period AS later").distinct()
    replicated_df = skew_join(
        materialize(tails_df, "period-ends"), periods_df, ["team"]
    ).filter("later > period")
    return bucketed_df.unionByName(
        replicated_df.selectExpr(
            "* EXCEPT (own, period, later)", "false AS own", "later AS period"
        )
    )


def _compute_team_forms(
    team_games: pa.Table, stats_col: str, window_size: int
) -> pa.Table:
    """Return one row per snapshot with a complete form, for a team's non-replicated games."""
    team_games = team_games.sort_by(_PLAY_ORDER)
    game_days, load_days = (
        team_games[date_col].cast(pa.int32()).to_numpy()
        for date_col in SNAPSHOT_KEY[1:]
    )
    stats = (
        team_games[stats_col]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(team_games), -1)
    )
    _, snapshot_indices = np.unique(
        game_days.astype(np.int64) * 2**32 + load_days, return_index=True
    )
    snapshot_indices = snapshot_indices[team_games["own"].to_numpy()[snapshot_indices]]

    prior_counts = np.searchsorted(game_days, game_days[snapshot_indices])
    window_indices = _last_indexes_within_limit(
        load_days, prior_counts, load_days[snapshot_indices], window_size
    )
    form = stats[window_indices].sum(axis=0) / window_size
    is_complete = (window_indices[0] >= 0) & np.isfinite(form).all(axis=1)
    offsets = np.arange(len(snapshot_indices) + 1, dtype=np.int32) * stats.shape[1]
    return (
        team_games.select(SNAPSHOT_KEY)
        .take(snapshot_indices)
        .append_column(
            "stale", pa.array(window_indices[0] != prior_counts - window_size)
        )
        .append_column("form", pa.ListArray.from_arrays(offsets, form.ravel()))
        .filter(is_complete)
    )


def _last_indexes_within_limit(
    values: np.ndarray, ends: np.ndarray, limits: np.ndarray, count: int
) -> np.ndarray:
    """For each (end, limit) pair, find the last `count` indices before end with value <= limit.

    Returns `count` rows, earliest index first, with -1 for missing indices. Runs of larger values
    are skipped using binary lifting, so a long backfill takes O(log n) steps instead of O(n).
    """
    # sparse_table[k][i] is the minimum of the 2**k values ending at index i.
    sparse_table = [values]
    while (stride := 2 ** (len(sparse_table) - 1)) < len(values):
        prev = sparse_table[-1]
        sparse_table.append(
            np.concatenate([prev[:stride], np.minimum(prev[stride:], prev[:-stride])])
        )

    matches = []
    index = ends
    for _ in range(count):
        index = np.maximum(index - 1, -1)
        for level in reversed(range(len(sparse_table))):
            jump_index = np.maximum(index - 2**level, -1)
            index = np.where(sparse_table[level][index] > limits, jump_index, index)
        matches.append(index)
    return np.array(matches[::-1])

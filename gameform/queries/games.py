"""Queries that load and correct team-game records and report on their history."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from gameform.concurrency import map_concurrently
from gameform.jobs import games as jobs
from gameform.operators.frames import aggregate
from gameform.operators.history import HAS_REQUIRED_KEYS, first_loads
from gameform.plans import exports
from gameform.plans import games as plans
from gameform.queries.inputs import load_history
from gameform.schema import GAME_KEY
from gameform.sources.feeds import BOX_SCORE, LEGACY, SCHEDULE, UPDATES, Feeds
from gameform.sources.scratch import scratch_folder
from gameform.sources.table import Table
from gameform.sources.team_tables import discover_sources, store_by_team
from gameform.sources.warehouse import Warehouse
from gameform.streaming.tables import stream_form

ORIGIN = f"IF(feed = '{BOX_SCORE.name}', 'stored', 'inserted') AS origin"


def insert_if_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert updates with new keys, skip existing keys, and return the game table."""
    games, updates = _seed_game_table(spark, data_dir)
    jobs.insert_games(games, updates)
    return games.read().selectExpr(*BOX_SCORE.columns, ORIGIN)


def overlapping_inserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run daily loads three at a time; return each key and the number of loads containing it."""
    games, updates = _seed_game_table(spark, data_dir)
    jobs.insert_days_together(games, updates)
    load_counts = aggregate(
        updates.filter(HAS_REQUIRED_KEYS),
        GAME_KEY,
        f"count(DISTINCT {jobs.LOAD_DAY}) AS n",
    )
    return (
        games.read()
        .join(load_counts, list(GAME_KEY), "left")
        .selectExpr(*GAME_KEY, ORIGIN, "coalesce(n, 0) AS offers", "row_id")
    )


def upsert_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert corrections and late-arriving games; return the game table with each row's action."""
    games, updates = _seed_game_table(spark, data_dir)
    actions = jobs.apply_corrections(games, updates)
    return (
        games.read()
        .join(actions, list(GAME_KEY), "left")
        .selectExpr(*BOX_SCORE.columns, "coalesce(action, 'kept') AS action")
    )


def coerce_legacy_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the legacy text export to dates and numbers, counting invalid values per row."""
    return exports.cast_with_error_counts(Feeds(spark, data_dir).read(LEGACY))


def union_team_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write current and legacy team-games by team, then read them back as one DataFrame."""
    feeds = Feeds(spark, data_dir)
    folder = scratch_folder(spark, "team-tables")
    sources = {"current": feeds.read(BOX_SCORE), "legacy": feeds.read(LEGACY)}
    map_concurrently(
        spark, lambda name: store_by_team(sources[name], folder, name), sources
    )
    # An empty source has no team tables to discover, but the result must still include its columns.
    empty_sources = {name: df.filter("false") for name, df in sources.items()}
    discovered_sources = discover_sources(spark, folder, exports.typed)
    return exports.union_sources(empty_sources | discovered_sources).drop("loaded_at")


def split_stat_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each stat as batting or pitching by name; report its coverage and mean per team."""
    feeds = Feeds(spark, data_dir)
    sources = {"current": feeds.read(BOX_SCORE), "legacy": feeds.read(LEGACY)}
    return exports.profile_stats(exports.union_sources(sources))


def pair_game_sides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine each game's home and away rows, adding the run margin and a consistency flag."""
    return plans.compare_game_sides(first_loads(Feeds(spark, data_dir).read(BOX_SCORE)))


def game_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each game's sequence number and next game date, per team and per starter."""
    return plans.sequence_games(load_history(spark, data_dir))


def distinct_starters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each team's starting pitchers by first appearance."""
    return plans.rank_starters_by_debut(load_history(spark, data_dir))


def team_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute five-game rolling means of every stat per team, including the current game."""
    return plans.compute_team_form(load_history(spark, data_dir))


def starter_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute five-start rolling means of the pitching stats per team and starter."""
    return plans.compute_starter_form(load_history(spark, data_dir))


def stream_current_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream team-game records and return each team's current five-game form."""
    warehouse = Warehouse.temporary(spark)
    stream_form(warehouse, Feeds(spark, data_dir).stream(BOX_SCORE))
    return warehouse.current_form.read()


def season_pythagorean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Pythagorean win rate and actual record per team and season."""
    feeds = Feeds(spark, data_dir)
    return plans.compute_season_records(
        first_loads(feeds.read(BOX_SCORE)), feeds.read(SCHEDULE)
    )


def _seed_game_table(spark: SparkSession, data_dir: str) -> tuple[Table, DataFrame]:
    """Seed a game table from history, keeping source column types; return it with the updates."""
    feeds = Feeds(spark, data_dir)
    games = Warehouse.temporary(spark).games
    games = replace(games, columns=games.columns | BOX_SCORE.columns)
    jobs.seed_games(games, feeds.read(BOX_SCORE))
    return games, feeds.read(UPDATES)

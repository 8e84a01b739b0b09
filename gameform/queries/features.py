"""Queries that build, incrementally update, refresh and audit the feature tables."""

from pyspark.sql import DataFrame, SparkSession

from gameform.functions.dates import DateRange, Day
from gameform.jobs.cycle import run_daily
from gameform.jobs.features import (
    build_features,
    discover_features,
    refresh_features,
    seed_features,
)
from gameform.jobs.games import apply_corrections
from gameform.jobs.lookup import look_up_games
from gameform.plans import date_aligned
from gameform.plans import features as plans
from gameform.plans.slates import by_side
from gameform.queries.inputs import load_history, matchups_in
from gameform.schema import ATTACK, DEFENCE, Family
from gameform.sources.feeds import BOX_SCORE, FETCHES, SCHEDULE, UPDATES, Feeds
from gameform.sources.warehouse import Warehouse
from gameform.streaming.tables import stream_features


def attack_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's pre-game batting form, labelled with runs scored in that game."""
    return _build_stored_features(spark, data_dir, ATTACK)


def defence_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return starter pitching form, falling back to team form, labelled with runs allowed."""
    return _build_stored_features(spark, data_dir, DEFENCE)


def attack_features_date_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build attack features by joining on date, flagging rows with same-day data leakage."""
    return date_aligned.build_attack_rows_by_date(load_history(spark, data_dir))


def defence_features_date_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build defence features by joining on date, so a doubleheader shares one starter's form."""
    return date_aligned.build_defence_rows_by_date(load_history(spark, data_dir))


def features_as_loaded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return point-in-time attack features as of each game's load date, flagging stale rows."""
    return plans.build_point_in_time_attack_rows(load_history(spark, data_dir))


def feature_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the box-score rows that produce no feature row, with the exclusion reason."""
    return plans.find_dropped_loads(Feeds(spark, data_dir).read(BOX_SCORE))


def daily_ingest_and_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job over all dates and return the joined feature tables."""
    warehouse = Warehouse.temporary(spark)
    run_daily(warehouse, Feeds(spark, data_dir))
    return plans.join_feature_tables(warehouse.read_features()).drop(
        "attack_day", "defence_day"
    )


def incremental_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the updates and return the joined feature tables with each row's load date."""
    feeds = Feeds(spark, data_dir)
    warehouse = _seed_warehouse(feeds)
    stream_features(warehouse, feeds.stream(UPDATES))
    return plans.join_feature_tables(warehouse.read_features())


def refresh_stale_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply corrections and late-arriving games, and return the feature rows that changed."""
    feeds = Feeds(spark, data_dir)
    warehouse = _seed_warehouse(feeds)
    updates = feeds.read(UPDATES)
    apply_corrections(warehouse.games, updates)
    return refresh_features(warehouse, teams=updates)


def discovered_stat_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both families' features in long format for all stats in each team's documents."""
    feeds = Feeds(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    discover_features(warehouse, feeds.read(SCHEDULE), feeds.read(FETCHES))
    return warehouse.discovered_features.read()


def game_lookup(
    spark: SparkSession, data_dir: str, day: Day = "2023-10-01"
) -> DataFrame:
    """Look up stored features by key for both teams in each game on `day`."""
    warehouse = Warehouse.temporary(spark)
    build_features(warehouse, load_history(spark, data_dir))
    return look_up_games(
        warehouse, by_side(matchups_in(spark, data_dir, DateRange.single(day)))
    )


def _build_stored_features(
    spark: SparkSession, data_dir: str, family: Family
) -> DataFrame:
    warehouse = Warehouse.temporary(spark)
    build_features(warehouse, load_history(spark, data_dir), (family,))
    return warehouse.features[family].read().drop("stored_on")


def _seed_warehouse(feeds: Feeds) -> Warehouse:
    warehouse = Warehouse.temporary(feeds.spark)
    seed_features(warehouse, feeds.read(BOX_SCORE))
    return warehouse

"""Queries on the schedule and the fetched box-score documents."""

from pyspark.sql import DataFrame, SparkSession

from gameform.functions.dates import DateRange, Day
from gameform.jobs import documents as jobs
from gameform.plans.documents import profile_fields
from gameform.plans.schedule import compute_coverage
from gameform.queries.inputs import matchups_in
from gameform.schema import STATS
from gameform.sources.feeds import BOX_SCORE, FETCHES, SCHEDULE, Feeds
from gameform.sources.warehouse import Warehouse
from gameform.streaming.matchups import read_matches, stream_matches
from gameform.streaming.tables import stream_archive, stream_live_sides


def ingest_boxscores(
    spark: SparkSession,
    data_dir: str,
    first: Day = "2018-07-01",
    last: Day = "2018-07-11",
) -> DataFrame:
    """Archive documents by home team for the games in a date range, and return the archive."""
    feeds = Feeds(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    date_range = DateRange(first, last)
    jobs.archive_documents(
        warehouse, feeds.read(SCHEDULE), feeds.read(FETCHES), date_range
    )
    return warehouse.archive.read().drop("fetched_at")


def incremental_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream every landed document into the archive and return the archive."""
    feeds = Feeds(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    stream_archive(warehouse, feeds.stream(FETCHES), feeds.read(SCHEDULE))
    return warehouse.archive.read().drop("fetched_at")


def validate_boxscores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fetched document's validation result, quarantining any that cannot be loaded."""
    return jobs.validate_documents(
        Warehouse.temporary(spark), Feeds(spark, data_dir).read(FETCHES)
    )


def flatten_boxscores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each usable document into two typed team-game rows."""
    warehouse = Warehouse.temporary(spark)
    jobs.flatten_documents(warehouse, Feeds(spark, data_dir).read(FETCHES))
    id_columns = ("fetch_id", "side", "team", "game_id", "game_date", "sp_id")
    return warehouse.fetched_sides.read().selectExpr(*id_columns, *STATS)


def incremental_game_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the fetches and return each game's two rows from its latest usable document."""
    warehouse = Warehouse.temporary(spark)
    stream_live_sides(warehouse, Feeds(spark, data_dir).stream(FETCHES))
    return warehouse.live_sides.read()


def compact_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest document for each game, with the game's fetch and version counts."""
    warehouse = Warehouse.temporary(spark)
    jobs.compact_documents(warehouse, Feeds(spark, data_dir).read(FETCHES))
    return warehouse.latest_documents.read()


def boxscore_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the documents' statistics: when each first appeared and how often it is numeric."""
    return profile_fields(Feeds(spark, data_dir).read(FETCHES))


def archive_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each game is listed, final, fetched, usable and loaded."""
    return compute_coverage(
        *map(Feeds(spark, data_dir).read, (SCHEDULE, FETCHES, BOX_SCORE))
    )


def game_matchups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's finished regular-season games with their home and away team codes."""
    return matchups_in(spark, data_dir)


def stream_game_matchups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the schedule and fetch streams, returning every usable fetch of an eligible game.

    Only finished regular-season games are eligible.
    """
    feeds = Feeds(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    stream_matches(warehouse, feeds.stream(SCHEDULE), feeds.stream(FETCHES))
    return read_matches(warehouse)

"""Stream-stream join of schedule listings and box scores."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from gameform.operators.joins import salted_join
from gameform.plans.documents import usable, with_teams
from gameform.plans.schedule import get_eligible_listings
from gameform.sources.warehouse import Warehouse

MATCHES_SCHEMA = (
    "game_id bigint, slate_date date, fetch_id bigint, home string, away string"
)

# Stateful joins have no adaptive skew handling, so each game's fetches are salted across this many
# join keys and its listings are replicated to all of them. It must not change between restarts.
FETCH_SALT_BUCKETS = 4

# Every partition opens its own state stores, and state partitions are never coalesced.
STATE_PARTITIONS = 8

# The join state retains every listing and fetch ever seen, so keep it on disk, not on the heap.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def stream_matches(
    warehouse: Warehouse,
    listings: DataFrame,
    fetches: DataFrame,
    state_partitions: int = STATE_PARTITIONS,
) -> None:
    """Join finished games' dates to their valid fetches and append each match exactly once.

    Whichever side arrives first is buffered indefinitely in the checkpointed join state.
    `state_partitions` cannot be changed after the first run, so size it for future growth.
    """
    dates_df = get_eligible_listings(listings).distinct()
    teams_df = usable(with_teams(fetches)).select("game_id", "fetch_id", "home", "away")
    writer = (
        salted_join(
            teams_df,
            dates_df,
            ["game_id"],
            spread_by="fetch_id",
            salts=FETCH_SALT_BUCKETS,
        )
        .writeStream.format("parquet")
        .option("checkpointLocation", warehouse.progress("matches"))
        .trigger(availableNow=True)
    )
    spark = warehouse.spark
    settings = {
        name: spark.conf.get(name, value)
        for name, value in ROCKSDB_STATE_SETTINGS.items()
    }
    with _temporary_settings(
        spark, settings | {"spark.sql.shuffle.partitions": str(state_partitions)}
    ):
        query = writer.start(_matches_folder(warehouse))
    query.awaitTermination()


def read_matches(warehouse: Warehouse) -> DataFrame:
    """Read the matches written so far."""
    return warehouse.spark.read.schema(MATCHES_SCHEMA).parquet(
        _matches_folder(warehouse)
    )


def _matches_folder(warehouse: Warehouse) -> str:
    return f"{warehouse.folder}/matches"


@contextmanager
def _temporary_settings(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily override session settings so that a streaming query copies them at startup."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)

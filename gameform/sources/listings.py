"""Read and write schedule listings as JSON Lines, partitioned by season."""

from pyspark.sql import DataFrame, SparkSession

from gameform.functions.dates import DateRange
from gameform.schema import to_ddl
from gameform.sources.feeds import SCHEDULE, STRICT_READ_OPTIONS


def land_listings(listings_df: DataFrame, landing_dir: str) -> None:
    """Append listings to the landing directory."""
    with_season_df = listings_df.selectExpr(
        *SCHEDULE.columns, "year(game_date) AS season"
    )
    with_season_df.write.mode("append").partitionBy("season").json(landing_dir)


def scan_listings(
    spark: SparkSession, landing_dir: str, date_range: DateRange
) -> DataFrame:
    """Read the listings within a date range, pruning the partitions of other seasons.

    A malformed record fails the scan with an error that identifies its file.
    """
    return (
        spark.read.schema(to_ddl(SCHEDULE.columns | {"season": "int"}))
        .json(landing_dir, **STRICT_READ_OPTIONS)
        .filter(f"season IS NULL OR {date_range.holds('season', unit='year')}")
        .filter(date_range.holds("game_date"))
        .drop("season")
    )

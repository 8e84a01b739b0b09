"""Input feed schemas, with batch and streaming readers."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from gameform.operators.frames import spread
from gameform.schema import RATES, STATS, Columns, to_ddl

# Spark's default PERMISSIVE mode silently turns malformed records into nulls.
STRICT_READ_OPTIONS = {"mode": "FAILFAST"}


@dataclass(frozen=True)
class Feed:
    """An input table, defined by its file or directory name and its schema.

    If rows are expensive to process, `spread_by` names a unique column to repartition by.
    """

    name: str
    columns: Columns
    spread_by: str | None = None


# Statistics in the legacy text export, in column order.
LEGACY_STATS = tuple(
    "at_bats runs hits homers walks strikeouts ba ops fielding_pct "
    "runs_p hits_p walks_p strikeouts_p pitches_p era_p".split()
)

SCHEDULE = Feed(
    "game_schedule",
    {
        "game_id": "bigint",
        "game_date": "date",
        "game_type": "string",
        "status": "string",
        "home_name": "string",
        "away_name": "string",
        "game_num": "int",
        "note": "string",
    },
)
FETCHES = Feed(
    "boxscore_raw",
    {
        "fetch_id": "bigint",
        "game_id": "bigint",
        "game_date": "string",
        "fetched_at": "timestamp",
        "doc": "string",
    },
    spread_by="fetch_id",
)
BOX_SCORE = Feed(
    "box_score",
    {
        "row_id": "bigint",
        "team": "string",
        "side": "string",
        "game_id": "bigint",
        "game_date": "date",
        "sp_id": "bigint",
        **{stat: "double" if stat in RATES else "bigint" for stat in STATS},
        "loaded_at": "timestamp",
    },
)
UPDATES = Feed("box_score_updates", BOX_SCORE.columns)
LEGACY = Feed(
    "box_score_legacy",
    {
        "game_id": "bigint",
        "team": "string",
        "game_date": "string",
        "sp_id": "bigint",
        **dict.fromkeys(LEGACY_STATS, "string"),
    },
)
MODEL_VERSIONS = Feed(
    "model_registry",
    {"model_id": "string", "model_name": "string", "inserted_time": "timestamp"},
)
MODEL_FILES = Feed(
    "model_files",
    {
        "model_id": "string",
        "model_name": "string",
        "uploaded_at": "timestamp",
        "layers": "array<struct<kernel: array<array<float>>, bias: array<float>>>",
    },
)


@dataclass(frozen=True)
class Feeds:
    """A reader for the feeds in `folder`, each a file or directory named `<name>.<format>`."""

    spark: SparkSession
    folder: str
    format: str = "parquet"

    def read(self, feed: Feed) -> DataFrame:
        """Read an entire feed as a batch DataFrame."""
        df = self.spark.read.load(
            self.path(feed), self.format, to_ddl(feed.columns), **STRICT_READ_OPTIONS
        )
        return spread(df, feed.spread_by) if feed.spread_by else df

    def stream(self, feed: Feed, files_per_batch: int | None = None) -> DataFrame:
        """Read a feed as a file stream, processing the oldest files first."""
        reader = self.spark.readStream.format(self.format).schema(to_ddl(feed.columns))
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # By default, Spark ignores files more than a week older than the newest one seen.
        reader = reader.option("maxFileAge", "36500d")
        # The braces make the path a glob, so it can match a single file as well as a directory.
        return reader.load(
            f"{self.folder}/{{{feed.name}.{self.format}}}", **STRICT_READ_OPTIONS
        )

    def path(self, feed: Feed) -> str:
        """Return the path to a feed's file or directory."""
        return f"{self.folder}/{feed.name}.{self.format}"

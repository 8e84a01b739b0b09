"""Builders for small synthetic test inputs."""

import json
from datetime import UTC, date, datetime, timedelta
from pathlib import Path
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gameform.plans.documents import STAT_KEYS_BY_BLOCK
from gameform.schema import STATS, to_ddl
from gameform.sources.feeds import Feed

OPENING_DAY = date(2022, 4, 1)


def day(number: int) -> date:
    """Return the date of the given season day (1-based)."""
    return OPENING_DAY + timedelta(days=number - 1)


def moment(number: int, hour: int = 12) -> datetime:
    """Return a UTC timestamp on the given season day."""
    return datetime(*day(number).timetuple()[:3], hour, tzinfo=UTC)


def load(game_id: int, on: int | None = None, **changes) -> dict:
    """Build one team's box-score record for season day `on`, with every stat set to `game_id`."""
    on = on or game_id
    return {
        "row_id": game_id,
        "team": "AAA",
        "side": "home",
        "game_id": game_id,
        "game_date": day(on),
        "sp_id": 1,
        **dict.fromkeys(STATS, game_id),
        "loaded_at": moment(on + 1),
    } | changes


def listing(game_id: int, on: int | None = None, **changes) -> dict:
    """Build a schedule record for a completed regular-season game."""
    return {
        "game_id": game_id,
        "game_date": day(on or game_id),
        "game_type": "R",
        "status": "Final",
        "home_name": "Alder Anglers",
        "away_name": "Birch Bakers",
        "game_num": 1,
    } | changes


def make_document(home="AAA", away="BBB", value=1, **home_changes) -> str:
    """Build a box-score JSON document with every stat set to `value`."""
    side = {"sp_id": 1} | {
        block: dict.fromkeys(keys, value) for block, keys in STAT_KEYS_BY_BLOCK.items()
    }
    teams = {"home": {"abbreviation": home}, "away": {"abbreviation": away}}
    return json.dumps({"teamInfo": teams, "home": side | home_changes, "away": side})


def make_fetch(fetch_id: int, game_id: int | None = None, **changes) -> dict:
    """Build a valid fetch record."""
    return {
        "fetch_id": fetch_id,
        "game_id": game_id or fetch_id,
        "game_date": day(game_id or fetch_id).isoformat(),
        "fetched_at": moment(fetch_id),
        "doc": make_document(),
    } | changes


def version(model_id: str, model_name: str, on: int, hour: int = 12) -> dict:
    """Build a model registry record."""
    return {
        "model_id": model_id,
        "model_name": model_name,
        "inserted_time": moment(on, hour),
    }


def make_model_file(
    model_id: str, model_name: str, *widths: int, seed: int = 0
) -> dict:
    """Build a model file record with random, mostly positive weights."""
    rng = np.random.default_rng(seed)
    layers = [
        {
            "kernel": rng.uniform(-0.3, 0.7, (input_dim, units)).tolist(),
            "bias": rng.uniform(-0.1, 0.3, units).tolist(),
        }
        for input_dim, units in zip(widths, widths[1:])
    ]
    return {
        "model_id": model_id,
        "model_name": model_name,
        "uploaded_at": moment(1),
        "layers": layers,
    }


def make_feed_df(spark: SparkSession, feed: Feed, rows: list[dict]) -> DataFrame:
    """Create a DataFrame from `rows` using the feed's schema."""
    return spark.createDataFrame(_table(feed, rows))


def write_feed_file(data_dir: Path, feed: Feed, rows: list[dict]) -> None:
    """Append `rows` to the feed under `data_dir` as a new Parquet file."""
    feed_dir = data_dir / f"{feed.name}.parquet"
    feed_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(_table(feed, rows), feed_dir / f"{uuid4().hex}.parquet")


def lookup(df: DataFrame, key_col: str, *value_cols: str) -> dict:
    """Collect a dict by unique key, with scalar values for one column and tuples for several."""
    rows = df.selectExpr(key_col, *value_cols).collect()
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: row[1] if len(value_cols) == 1 else tuple(row[1:]) for row in rows}


def _table(feed: Feed, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        rows, to_arrow_schema(StructType.fromDDL(to_ddl(feed.columns)))
    )

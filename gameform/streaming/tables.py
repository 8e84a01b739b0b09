"""Streaming jobs that keep warehouse tables up to date.

Each micro-batch is processed by a batch job that uses the warehouse tables as its state. Spark may
replay a micro-batch after a restart, so all of these jobs are idempotent.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame

from gameform.functions.dates import DateRange
from gameform.jobs.documents import archive_documents, update_live_sides
from gameform.jobs.features import add_updates_by_day
from gameform.jobs.forecasting import Forms, forecast_games
from gameform.jobs.form import update_current_form
from gameform.jobs.games import from_feed
from gameform.models.registry import Registry
from gameform.operators.frames import spread
from gameform.operators.history import first_loads
from gameform.operators.joins import Lookup
from gameform.plans.schedule import matchups
from gameform.sources.feeds import BOX_SCORE
from gameform.sources.scratch import scratch_scope
from gameform.sources.warehouse import Warehouse


def stream_archive(
    warehouse: Warehouse, fetches: DataFrame, schedule: DataFrame
) -> None:
    """Archive a stream of fetches by home team, looked up in the static schedule."""

    def archive_batch(batch_df: DataFrame, token: str) -> None:
        listings = Lookup.of(batch_df, ["game_id"]).matching(schedule)
        archive_documents(
            warehouse, listings, spread(batch_df, "fetch_id"), token=token
        )

    _process_available_batches(fetches, warehouse.progress("archive"), archive_batch)


def stream_live_sides(warehouse: Warehouse, fetches: DataFrame) -> None:
    """Keep each game's latest home and away rows from in-play, final and corrected box scores."""

    def update_sides(batch_df: DataFrame, _: str) -> None:
        update_live_sides(warehouse, spread(batch_df, "fetch_id"))

    _process_available_batches(fetches, warehouse.progress("live_sides"), update_sides)


def stream_features(warehouse: Warehouse, updates: DataFrame) -> None:
    """Add rows to the game and feature tables from updates that arrive in load date order.

    The stream must not limit files per trigger, which could split a day across micro-batches.
    """

    def apply_updates(batch_df: DataFrame, _: str) -> None:
        add_updates_by_day(warehouse, batch_df)

    _process_available_batches(updates, warehouse.progress("features"), apply_updates)


def stream_forecasts(
    warehouse: Warehouse,
    listings: DataFrame,
    fetches: DataFrame,
    forms: Forms,
    registry: Registry,
) -> None:
    """Forecast a stream of listings. With `stored_forms`, a batch reads only the months it covers.

    Listings for the same date are scaled together, so they must be picked up by the same run and
    the stream must not limit files per trigger.
    """

    def forecast_batch(batch_df: DataFrame, _: str) -> None:
        date_range = DateRange(
            *batch_df.selectExpr("min(game_date)", "max(game_date)").first()
        )
        forecast_games(
            warehouse.forecasts,
            matchups(batch_df, fetches, date_range),
            forms,
            registry,
        )

    _process_available_batches(
        listings, warehouse.progress("forecasts"), forecast_batch
    )


def stream_form(warehouse: Warehouse, loads: DataFrame) -> None:
    """Update each team's current form from a stream of loads that may arrive out of order."""
    is_earlier_load = "old.feed = new.feed AND new.row_id < old.row_id"

    def update_form(batch_df: DataFrame, _: str) -> None:
        warehouse.games.upsert(
            from_feed(first_loads(batch_df), BOX_SCORE), is_earlier_load
        )
        update_current_form(warehouse)

    _process_available_batches(loads, warehouse.progress("current_form"), update_form)


def _process_available_batches(
    stream_df: DataFrame,
    checkpoint_path: str,
    handler: Callable[[DataFrame, str], object],
) -> None:
    """Call `handler` on each available micro-batch with a unique token that is stable on replay."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        with scratch_scope():
            handler(batch_df, f"{query_id}-{batch_id}")

    writer = stream_df.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", checkpoint_path
    )
    writer.trigger(availableNow=True).start().awaitTermination()

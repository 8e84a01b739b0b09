"""Command-line interface with one subcommand per job, for manual or scheduled runs."""

import argparse
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import partial
from inspect import signature

from pyspark.sql import DataFrame

from gameform.functions.dates import DateRange, as_date
from gameform.jobs import cycle, documents, features, games, training
from gameform.jobs.backtest import rolling_backtest
from gameform.jobs.forecasting import forecast_games, stored_forms
from gameform.jobs.lookup import look_up_games, publish_features
from gameform.jobs.training import DEFAULT_SETTINGS
from gameform.models.registry import Registry
from gameform.models.trainer import TrainingSettings
from gameform.plans.evaluation import compute_monthly_accuracy
from gameform.plans.schedule import matchups, with_eligibility
from gameform.plans.training_data import TrainingData
from gameform.queries.catalog import QUERIES
from gameform.schema import FAMILIES, TRAINING_CUTOFF
from gameform.session import build_session
from gameform.sources.feeds import BOX_SCORE, FETCHES, SCHEDULE, UPDATES, Feeds
from gameform.sources.layouts import BUCKETS
from gameform.sources.listings import scan_listings
from gameform.sources.warehouse import Warehouse
from gameform.streaming import tables as streams
from gameform.streaming.matchups import STATE_PARTITIONS, stream_matches

Arguments = argparse.Namespace
Command = Callable[[Warehouse, Feeds, Arguments], DataFrame | None]


def schedule(warehouse: None, feeds: Feeds, args: Arguments) -> DataFrame:
    """List the games in a date range and flag completed regular-season games."""
    if feeds.format == "json":
        return with_eligibility(
            scan_listings(feeds.spark, feeds.path(SCHEDULE), _get_date_range(args))
        )
    return with_eligibility(
        feeds.read(SCHEDULE).filter(_get_date_range(args).holds("game_date"))
    )


def archive(warehouse: Warehouse, feeds: Feeds, args: Arguments) -> None:
    """Archive the documents for games scheduled in a date range."""
    documents.archive_documents(
        warehouse, feeds.read(SCHEDULE), feeds.read(FETCHES), _get_date_range(args)
    )


def validate(warehouse: Warehouse, feeds: Feeds, args: Arguments) -> None:
    """Validate all documents and quarantine those that cannot be loaded."""
    documents.validate_documents(warehouse, feeds.read(FETCHES))


def flatten(warehouse: Warehouse, feeds: Feeds, args: Arguments) -> None:
    """Flatten each valid document into two team-game rows and store them."""
    documents.flatten_documents(warehouse, feeds.read(FETCHES))


def compact(warehouse: Warehouse, feeds: Feeds, args: Arguments) -> None:
    """Store the latest document for each game."""
    documents.compact_documents(warehouse, feeds.read(FETCHES))


def daily(warehouse: Warehouse, feeds: Feeds, args: Arguments) -> None:
    """Archive documents, load completed games and add their features for a date range."""
    cycle.run_daily(warehouse, feeds, _get_date_range(args))


def insert(warehouse: Warehouse, feeds: Feeds, args: Arguments) -> None:
    """Insert new games from the updates feed and add their features. Existing rows are unchanged."""
    games.seed_games(warehouse.games, feeds.read(BOX_SCORE))
    games.insert_games(warehouse.games, feeds.read(UPDATES))
    features.extend_features(warehouse)


def catch_up(warehouse: Warehouse, feeds: Feeds, args: Arguments) -> None:
    """Load one day's updates, then backfill all missing features and forecasts."""
    games.seed_games(warehouse.games, feeds.read(BOX_SCORE))
    cycle.catch_up(warehouse, feeds, warehouse.models.registry(), args.load_day)


def correct(warehouse: Warehouse, feeds: Feeds, args: Arguments) -> DataFrame:
    """Apply the updates as corrections, refresh the features and list those that changed."""
    games.seed_games(warehouse.games, feeds.read(BOX_SCORE))
    games.apply_corrections(warehouse.games, feeds.read(UPDATES))
    return features.refresh_features(warehouse, feeds.read(UPDATES))


def discover(warehouse: Warehouse, feeds: Feeds, args: Arguments) -> None:
    """Add features for all statistics found in the documents of completed games."""
    features.discover_features(warehouse, feeds.read(SCHEDULE), feeds.read(FETCHES))


def publish(warehouse: Warehouse, feeds: Feeds, args: Arguments) -> None:
    """Publish new and changed features to the lookup tables ahead of the next lookup."""
    publish_features(warehouse)


def lookup(warehouse: Warehouse, feeds: Feeds, args: Arguments) -> DataFrame:
    """Show the stored features for one or more team-games."""
    if len(args.team) != len(args.game_id):
        raise SystemExit("lookup needs one --game-id for each --team")
    return look_up_games(warehouse, zip(args.team, args.game_id))


def compact_tables(warehouse: Warehouse, feeds: Feeds, args: Arguments) -> None:
    """Compact the warehouse tables into fewer files, sorted by key."""
    warehouse.compact()


def adopt_models(warehouse: Warehouse, feeds: Feeds, args: Arguments) -> None:
    """Import the model versions bundled with the feeds into the warehouse."""
    warehouse.models.adopt(Registry.of_feeds(feeds))


def train(warehouse: Warehouse, feeds: Feeds, args: Arguments) -> None:
    """Train and register a new version of one or both models."""
    families = [
        family for family in FAMILIES if args.model in (None, family.model_name)
    ]
    if not args.linear:
        training.train_models(
            warehouse, families, args.cutoff, _get_training_settings(args)
        )
        return
    for family in families:
        data = TrainingData(warehouse.features[family].read(), family, args.cutoff)
        training.train_linear_model(warehouse, data)


def forecast(warehouse: Warehouse, feeds: Feeds, args: Arguments) -> None:
    """Forecast completed regular-season games in a date range with the latest models."""
    fallback_scaler = partial(training.stored_scaler, warehouse, cutoff=args.cutoff)
    forecast_games(
        warehouse.forecasts,
        matchups(feeds.read(SCHEDULE), feeds.read(FETCHES), _get_date_range(args)),
        stored_forms(warehouse),
        warehouse.models.registry(),
        fallback_scaler if args.scaling == "training" else None,
    )


def accuracy(warehouse: Warehouse, feeds: Feeds, args: Arguments) -> DataFrame:
    """Compute the monthly accuracy of the stored forecasts."""
    return compute_monthly_accuracy(warehouse.forecasts.read()).orderBy("month")


def full_cycle(warehouse: Warehouse, feeds: Feeds, args: Arguments) -> None:
    """Run the full pipeline from an empty warehouse to forecasts, or only selected stages."""
    cycle.run_cycle(
        warehouse, feeds, args.stages, args.cutoff, _get_training_settings(args)
    )


def backtest(warehouse: Warehouse, feeds: Feeds, args: Arguments) -> DataFrame:
    """Backtest a date range with weekly retraining, leaving the warehouse unchanged."""
    matchups_df = matchups(
        feeds.read(SCHEDULE), feeds.read(FETCHES), _get_date_range(args)
    )
    return rolling_backtest(warehouse, matchups_df, _get_training_settings(args))


def stream(warehouse: Warehouse, feeds: Feeds, args: Arguments) -> None:
    """Process the files that have landed since an incremental job last ran."""
    if args.files_per_batch and args.job in ("features", "forecasts"):
        raise SystemExit(
            f"stream {args.job} needs whole days, which --files-per-batch can split"
        )
    read_stream = partial(feeds.stream, files_per_batch=args.files_per_batch)
    match args.job:
        case "archive":
            streams.stream_archive(
                warehouse, read_stream(FETCHES), feeds.read(SCHEDULE)
            )
        case "live-sides":
            streams.stream_live_sides(warehouse, read_stream(FETCHES))
        case "matches":
            stream_matches(
                warehouse,
                read_stream(SCHEDULE),
                read_stream(FETCHES),
                args.state_partitions,
            )
        case "form":
            streams.stream_form(warehouse, read_stream(BOX_SCORE))
        case "features":
            features.seed_features(warehouse, feeds.read(BOX_SCORE))
            streams.stream_features(warehouse, read_stream(UPDATES))
        case "forecasts":
            streams.stream_forecasts(
                warehouse,
                read_stream(SCHEDULE),
                feeds.read(FETCHES),
                stored_forms(warehouse),
                warehouse.models.registry(),
            )


def query(warehouse: None, feeds: Feeds, args: Arguments) -> DataFrame:
    """Run a predefined query on Parquet feeds."""
    run_query = partial(QUERIES[args.name], feeds.spark, feeds.folder)
    if settings_param := signature(run_query).parameters.get("settings"):
        return run_query(settings=_get_training_settings(args, settings_param.default))
    if args.epochs is not None or args.shards is not None:
        raise SystemExit(
            f"{args.name} trains no network, so it takes no --epochs or --shards"
        )
    return run_query()


OPTIONS = {
    "--warehouse": {"required": True, "help": "folder of the stored tables"},
    "--first": {
        "type": as_date,
        "help": "first day, YYYY-MM-DD or MM/DD/YYYY (default: open)",
    },
    "--last": {"type": as_date, "help": "last day (default: open)"},
    "--day": {"type": as_date, "help": "a single day, in place of --first and --last"},
    "--load-day": {
        "required": True,
        "type": as_date,
        "help": "UTC day of the updates to store",
    },
    "--team": {
        "required": True,
        "action": "append",
        "help": "may be given several times",
    },
    "--game-id": {
        "required": True,
        "action": "append",
        "type": int,
        "help": "one per --team",
    },
    "--cutoff": {
        "type": as_date,
        "default": TRAINING_CUTOFF,
        "help": "train on earlier games",
    },
    "--epochs": {"type": int, "help": "passes over the training rows"},
    "--shards": {
        "type": int,
        "help": "tasks that train (default: by the number of rows)",
    },
    "--model": {"choices": [family.model_name for family in FAMILIES]},
    "--linear": {
        "action": "store_true",
        "help": "fit least squares instead of the network",
    },
    "--scaling": {"choices": ["slate", "training"], "default": "slate"},
    "--stages": {"nargs": "+", "choices": cycle.STAGES, "default": cycle.STAGES},
    "--files-per-batch": {"type": int},
    "--state-partitions": {
        "type": int,
        "default": STATE_PARTITIONS,
        "help": "for matches",
    },
    "--buckets": {
        "type": int,
        "default": BUCKETS,
        "help": "folders by team; never change it",
    },
    "--output": {
        "help": "new folder for the result as Parquet (default: print its first rows)"
    },
    "job": {
        "choices": ["archive", "live-sides", "matches", "form", "features", "forecasts"]
    },
    "name": {"choices": sorted(QUERIES), "metavar": "name"},
}
DATE_OPTIONS = ("--first", "--last", "--day")
COMMANDS: dict[Command, tuple[str, ...]] = {
    schedule: (*DATE_OPTIONS, "--output"),
    archive: ("--warehouse", "--buckets", *DATE_OPTIONS),
    validate: ("--warehouse",),
    flatten: ("--warehouse", "--buckets"),
    compact: ("--warehouse",),
    daily: ("--warehouse", "--buckets", *DATE_OPTIONS),
    insert: ("--warehouse",),
    catch_up: ("--warehouse", "--load-day"),
    correct: ("--warehouse", "--output"),
    discover: ("--warehouse",),
    publish: ("--warehouse",),
    lookup: ("--warehouse", "--team", "--game-id", "--output"),
    compact_tables: ("--warehouse", "--buckets"),
    adopt_models: ("--warehouse",),
    train: ("--warehouse", "--model", "--cutoff", "--epochs", "--shards", "--linear"),
    forecast: ("--warehouse", *DATE_OPTIONS, "--scaling", "--cutoff"),
    accuracy: ("--warehouse", "--output"),
    full_cycle: (
        "--warehouse",
        "--buckets",
        "--stages",
        "--cutoff",
        "--epochs",
        "--shards",
    ),
    backtest: ("--warehouse", *DATE_OPTIONS, "--epochs", "--shards", "--output"),
    stream: (
        "job",
        "--warehouse",
        "--buckets",
        "--files-per-batch",
        "--state-partitions",
    ),
    query: ("name", "--epochs", "--shards", "--output"),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("gameform").setLevel(logging.INFO)
    spark = build_session(args.master)
    warehouse = (
        Warehouse(spark, args.warehouse, args.buckets) if "warehouse" in args else None
    )
    result = args.command(warehouse, Feeds(spark, args.feeds, args.format), args)
    if result is not None and args.output:
        result.write.parquet(args.output)
    elif result is not None:
        result.show()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="gameform", description=__doc__)
    subcommands = parser.add_subparsers(required=True, metavar="command")
    for command, options in COMMANDS.items():
        name = command.__name__.replace("_", "-")
        subparser = subcommands.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command, buckets=BUCKETS)
        subparser.add_argument(
            "--feeds", required=True, help="folder of the input feeds"
        )
        subparser.add_argument(
            "--format", choices=["parquet", "json"], default="parquet"
        )
        subparser.add_argument(
            "--master", help="Spark master (default: that of spark-submit)"
        )
        for option in options:
            subparser.add_argument(option, **OPTIONS[option])
    return parser


def _get_date_range(args: Arguments) -> DateRange:
    return DateRange.single(args.day) if args.day else DateRange(args.first, args.last)


def _get_training_settings(
    args: Arguments, defaults: TrainingSettings = DEFAULT_SETTINGS
) -> TrainingSettings:
    overrides = {"epochs": args.epochs, "shards": args.shards}
    return replace(
        defaults,
        **{name: value for name, value in overrides.items() if value is not None},
    )

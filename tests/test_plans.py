"""Tests for the physical plan properties that job performance depends on."""

import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from gameform.functions.dates import DateRange
from gameform.operators.frames import TASK_ROWS_SETTING
from gameform.operators.history import History
from gameform.plans.diagnostics import compute_feature_importance
from gameform.plans.features import feature_rows, join_feature_tables
from gameform.queries import diagnostics, games, inputs
from gameform.schema import ATTACK
from gameform.sources.feeds import (
    BOX_SCORE,
    FETCHES,
    MODEL_FILES,
    MODEL_VERSIONS,
    SCHEDULE,
)
from gameform.streaming.tables import stream_features, stream_forecasts
from tests.samples import (
    day,
    make_document,
    make_fetch,
    make_feed_df,
    write_feed_file,
    listing,
    load,
    lookup,
    make_model_file,
    version,
)


@pytest.fixture
def plan_of(capsys, configure):
    configure("spark.sql.maxMetadataStringLength", "10000")
    configure("spark.sql.debug.maxToStringFields", "1000")

    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture
def written_plans(plan_of, configure, monkeypatch):
    """Disable auto-broadcast and capture the physical plan of every Parquet write."""
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    plans = []
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, *args, **options):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_parquet(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    return plans


def find_first_joins_or_shuffles(plans, table):
    """Return the first join or shuffle operator downstream of each scan of `table`."""
    operators = []
    for plan in plans:
        node_path = []
        for line in plan.splitlines():
            node = line.lstrip(" :+-")
            node_path = [*node_path[: (len(line) - len(node)) // 3], node]
            if node.startswith("FileScan") and table in node:
                names = (ancestor.split()[0] for ancestor in reversed(node_path))
                operators.append(
                    next(
                        (name for name in names if re.search("Join|Exchange", name)), ""
                    )
                )
    return operators


def find_column_scans(plans, table, column):
    """Return the scans of `table` that read `column`."""
    scan_lines = (
        line for plan in plans for line in plan.splitlines() if "FileScan" in line
    )
    pattern = rf"Location: .*{table}.*ReadSchema: .*\b{column}:"
    return [line for line in scan_lines if re.search(pattern, line)]


def get_scanned_months(scans):
    return {
        int(month)
        for scan in scans
        for month in re.findall(r"/month=(\d+)", scan) or [0]
    }


@pytest.mark.parametrize(
    "query", [inputs.forms_in, games.game_sequence, games.starter_form]
)
def test_deduplication_and_windows_share_one_shuffle_without_python_udfs(
    spark, tiny_dir, plan_of, query
):
    plan = plan_of(query(spark, tiny_dir))
    assert plan.count("Exchange") == plan.count("FileScan") == 1
    assert not re.search("Python|Arrow|Pandas", plan)


def test_chunked_series_avoid_single_partition_and_joins(
    spark, tiny_dir, plan_of, cut_hot_series
):
    plan = plan_of(inputs.forms_in(spark, tiny_dir))
    assert "_piece" in plan
    assert not re.search("SinglePartition|Join|CartesianProduct", plan)


def test_attack_features_prune_pitching_columns(spark, tiny_dir, plan_of):
    plan = plan_of(feature_rows(inputs.load_history(spark, tiny_dir), ATTACK))
    assert "_p:" not in plan.split("ReadSchema")[1]


def test_matchup_filters_are_pushed_down_and_applied_before_parsing(
    spark, tiny_dir, plan_of
):
    plan = plan_of(inputs.matchups_in(spark, tiny_dir, DateRange.single("2023-10-01")))
    assert re.search(
        r"PushedFilters: \[[^]]*status,Final[^]]*game_date,2023-10-01", plan
    )
    assert plan.count("from_json") == 2
    assert plan.rindex("from_json") < plan.index("LeftSemi")


def test_lookback_keeps_five_games_by_same_starter_and_five_by_others(spark):
    loads_df = make_feed_df(
        spark, BOX_SCORE, [load(game_id, sp_id=game_id % 4) for game_id in range(1, 60)]
    )
    lookback_df = History.behind(
        loads_df, loads_df.where("game_id = 40").select("team", "game_id")
    ).games
    assert sorted(lookup(lookback_df, "game_id", "runs")) == [
        20,
        24,
        28,
        32,
        *range(34, 41),
    ]


def test_duplicate_game_uses_date_and_starter_from_first_load(spark):
    first_loads = [
        load(game_id, sp_id=None if game_id == 3 else game_id // 10)
        for game_id in range(1, 30)
    ]
    duplicates = [
        load(3, on=19, row_id=90, sp_id=2),
        load(20, on=9, row_id=91, sp_id=0),
    ]
    loads_df = make_feed_df(
        spark,
        BOX_SCORE,
        [*duplicates, *first_loads, load(18, row_id=0, game_date=None)],
    )
    lookback_df = History.behind(
        loads_df, loads_df.where("game_id = 20").select("team", "game_id")
    ).games
    assert lookup(lookback_df, "game_id", "row_id") == {
        game_id: game_id for game_id in range(15, 21)
    }


@pytest.mark.parametrize(
    "query", [diagnostics.scorer_disagreements, inputs.matchups_in]
)
def test_parsed_documents_are_not_auto_broadcast(spark, tmp_path, plan_of, query):
    write_feed_file(tmp_path, BOX_SCORE, [load(1)])
    write_feed_file(tmp_path, SCHEDULE, [listing(1)])
    write_feed_file(tmp_path, FETCHES, [make_fetch(1)])
    assert "Broadcast" not in plan_of(query(spark, str(tmp_path)))


def generate_league_loads(num_teams, num_games):
    """Generate box-score records for `num_teams` teams, each playing one game per day."""
    game_keys = [
        (team, game_id)
        for team in range(num_teams)
        for game_id in range(1, num_games + 1)
    ]
    return [
        load(game_id, row_id=row_id, team=f"T{team}")
        for row_id, (team, game_id) in enumerate(game_keys)
    ]


def test_partition_size_stays_bounded_for_large_history(spark, configure):
    configure(TASK_ROWS_SETTING, "50")
    games_df = History.of_loads(
        make_feed_df(spark, BOX_SCORE, generate_league_loads(1000, 2))
    ).games
    counts_df = (
        games_df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
    )
    partition_sizes = lookup(counts_df, "task", "count").values()
    assert sum(partition_sizes) == 2000 and max(partition_sizes) <= 100


@pytest.fixture
def as_if_large(configure, monkeypatch):
    """Simulate a large dataset by lowering the rows per task and disabling broadcasts."""
    configure(TASK_ROWS_SETTING, "10")
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr("gameform.operators.joins.MAX_BROADCAST_BYTES", -1)


def test_both_scaling_methods_share_one_document_scan(spark, tmp_path, written_plans):
    write_feed_file(tmp_path, BOX_SCORE, generate_league_loads(2, 12))
    write_feed_file(tmp_path, SCHEDULE, [listing(10)])
    write_feed_file(tmp_path, FETCHES, [make_fetch(10, doc=make_document("T0", "T1"))])
    write_feed_file(
        tmp_path, MODEL_VERSIONS, [version("a", "att", 1), version("d", "def", 1)]
    )
    write_feed_file(
        tmp_path,
        MODEL_FILES,
        [make_model_file("a", "att", 15, 1), make_model_file("d", "def", 17, 1)],
    )
    diagnostics.forecast_scaling_gap(spark, str(tmp_path))
    assert len(find_first_joins_or_shuffles(written_plans, "boxscore_raw.parquet")) == 1
    assert set(find_first_joins_or_shuffles(written_plans, "gameform-features")) == {
        "BroadcastHashJoin"
    }

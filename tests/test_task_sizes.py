"""Check that stages buffering player rows in memory scale by adding tasks, keeping partition sizes bounded."""

import re

import pytest
from pyspark.sql import functions as F

from scrimlake.jobs import JOBS
from scrimlake.operators import merge, partitions
from scrimlake.staging.tables import STAGING_TABLES
from scrimlake.staging.views import Staging
from tests.support import (
    assert_same_rows,
    read_input_rows,
    run_reference_sql,
    write_inputs,
)

# Physical plan operators that do not buffer rows in memory.
NARROW_OPERATORS = {"Project", "Filter", "Generate"}


@pytest.fixture
def tasks(spark, hostile_dir, monkeypatch) -> int:
    """Lower TASK_ROWS so the player rows need more tasks than there are cores, and return the expected task count."""
    row_count = len(read_input_rows(hostile_dir, "raw_game_players"))
    monkeypatch.setattr(
        partitions,
        "TASK_ROWS",
        max(row_count // (spark.sparkContext.defaultParallelism + 2), 1),
    )
    return row_count // partitions.TASK_ROWS + 1


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def operators_before_repartition(plan: str, num_partitions: int) -> set[str]:
    """Return the operators between the player row scan and the repartition by key into `num_partitions` partitions."""
    (subplan,) = re.findall(
        rf"champion#\d+[A-Z ]*, {num_partitions}\), REPARTITION_BY_NUM(.*?)\+- \w*Scan",
        plan,
        re.DOTALL,
    )
    return set(re.findall(r"\+- (\w+)", subplan))


def test_references_are_counted_in_bounded_partitions(spark, hostile_dir, tasks):
    report_df = JOBS["dq_references"](spark, hostile_dir)
    assert operators_before_repartition(get_executed_plan(report_df), tasks) <= {
        "Project",
        "Filter",
    }
    assert_same_rows(report_df, run_reference_sql(hostile_dir, "dq_references"))


def test_games_join_uses_range_partitioning_instead_of_broadcast(
    spark, hostile_dir, tasks, written_plans
):
    JOBS["champion_recommendations"](spark, hostile_dir)
    assert "Broadcast" not in written_plans[0]
    assert re.search(
        rf"rangepartitioning\(game_url#\d+ ASC NULLS FIRST, {tasks}\)", written_plans[0]
    )


def test_column_profile_does_not_sort_player_rows_before_repartition(
    spark, hostile_dir, tasks
):
    report_df = JOBS["dq_column_profile"](spark, hostile_dir)
    assert operators_before_repartition(get_executed_plan(report_df), tasks) <= {
        "Project",
        "Filter",
    }


@pytest.mark.parametrize("job", ["stream_game_players_upsert"])
def test_initial_load_does_not_sort_player_rows_before_repartition(
    spark, hostile_dir, tasks, written_plans, job
):
    assert_same_rows(JOBS[job](spark, hostile_dir), run_reference_sql(hostile_dir, job))
    assert operators_before_repartition("".join(written_plans), tasks) <= {
        "Project",
        "Filter",
    }


def test_bi_refresh_aggregates_player_rows_range_partitioned_by_game(
    spark, hostile_dir, written_plans
):
    JOBS["bi_report_refresh"](spark, hostile_dir)
    (facts_plan,) = [plan for plan in written_plans if "collect_list(entry" in plan]
    assert facts_plan.partition("Exchange ")[2].startswith("rangepartitioning(game_url")


def test_repartition_by_key_does_not_coalesce_small_partitions(spark, monkeypatch):
    monkeypatch.setattr(partitions, "TASK_ROWS", 1000)
    repartitioned_df = partitions.repartition_by_key(spark.range(1500), ["id"], 1500)
    sizes = [
        size
        for (size,) in repartitioned_df.groupBy(F.spark_partition_id())
        .count()
        .select("count")
        .collect()
    ]
    assert sum(sizes) == 1500 and max(sizes) <= 1000


def test_reference_counts_need_no_extra_shuffle_or_sort(spark, hostile_dir):
    plan = get_executed_plan(JOBS["dq_references"](spark, hostile_dir))
    operators = re.findall(r"\+- (\w+)", plan.partition("+- Union")[0])
    assert operators.count("Exchange") == 1 and "Sort" not in operators


def operators_before_first_shuffle(plan: str) -> set[str]:
    """Return the operators between each table scan and its first shuffle."""
    subplans = re.findall(
        r"- Exchange ((?:(?!- Exchange ).)*?)- \w*Scan", plan, re.DOTALL
    )
    assert subplans
    return set(re.findall(r"[+:]- (\w+)", "".join(subplans)))


def test_column_profile_does_not_sort_any_table_before_first_shuffle(
    spark, hostile_dir
):
    assert (
        operators_before_first_shuffle(
            get_executed_plan(JOBS["dq_column_profile"](spark, hostile_dir))
        )
        <= NARROW_OPERATORS
    )


@pytest.mark.parametrize("table", STAGING_TABLES, ids=lambda table: table.name)
def test_archived_records_are_merged_in_bounded_partitions(
    spark, hostile_dir, monkeypatch, table
):
    monkeypatch.setattr(partitions, "TASK_ROWS", 1)
    num_partitions = max(
        table.archived_records(spark, hostile_dir).count() + 1,
        spark.sparkContext.defaultParallelism,
    )
    last_shuffle = re.search(
        "Exchange .*", get_executed_plan(Staging(spark, hostile_dir).read(table))
    )[0]
    assert f", {num_partitions}), REPARTITION_BY_NUM" in last_shuffle


def test_stream_backlog_is_merged_in_bounded_partitions(
    spark, tmp_path, warehouse, monkeypatch
):
    def ingest_batch(games, kills):
        player_rows = [
            {
                "game_url": f"g{game}",
                "player_name": "Ana",
                "champion": "Axe",
                "kills": kills,
            }
            for game in games
        ]
        return JOBS["stream_game_players_upsert"](
            spark, write_inputs(tmp_path, raw_game_players=player_rows), warehouse
        )

    def fold_spy(df, *args):
        partition_sizes.extend(
            size for _, size in df.groupBy(F.spark_partition_id()).count().collect()
        )
        return merge.fold(df, *args)

    partition_sizes = []
    ingest_batch(range(10), kills=1)
    monkeypatch.setattr(partitions, "TASK_ROWS", 100)
    monkeypatch.setattr("scrimlake.staging.tables.fold", fold_spy)
    assert_same_rows(
        ingest_batch(range(5, 1000), kills=2),
        run_reference_sql(str(tmp_path), "stream_game_players_upsert"),
    )
    assert max(partition_sizes) < 150

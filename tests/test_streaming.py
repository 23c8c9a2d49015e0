import random
import shutil

import pytest
from pyspark.errors import StreamingQueryException

from scrimlake.jobs import JOBS
from scrimlake.sources.store import Store
from scrimlake.streaming.crawler import stream_fetch_health
from scrimlake.streaming.games import stream_game_completion, stream_game_players_upsert
from tests.support import (
    assert_same_rows,
    at,
    list_table_files,
    read_input_rows,
    small_files_session,
    run_reference_sql,
    tuples,
    write_inputs,
)

SOURCES = {
    "stream_game_players_upsert": ["raw_game_players"],
    "stream_champion_weekly": ["raw_game_players"],
    "stream_game_completion": ["raw_game_teams", "raw_game_players"],
    "stream_fetch_queue": ["raw_matches"],
    "stream_fetch_health": ["site_pages"],
}


def make_shuffled_batches(data_dir, tables, num_batches):
    rows_by_table = {table: read_input_rows(data_dir, table) for table in tables}
    for rows in rows_by_table.values():
        random.Random(3).shuffle(rows)
    return [
        {table: rows[index::num_batches] for table, rows in rows_by_table.items()}
        for index in range(num_batches)
    ]


def fail_once(monkeypatch, after_commit):
    original_commit = Store.commit

    def failing_commit(store):
        monkeypatch.setattr(Store, "commit", original_commit)
        if after_commit:
            original_commit(store)
        raise OSError("simulated failure")

    monkeypatch.setattr(Store, "commit", failing_commit)


@pytest.mark.parametrize("name", SOURCES)
def test_stream_matches_batch_result_despite_out_of_order_data_and_failures(
    spark, hostile_dir, tmp_path, warehouse, monkeypatch, name
):
    batches = make_shuffled_batches(hostile_dir, SOURCES[name], 5)
    data_dir = write_inputs(tmp_path, **batches.pop())
    JOBS[name](spark, data_dir, warehouse)
    for after_commit in (False, True):
        write_inputs(tmp_path, **batches.pop())
        write_inputs(tmp_path, **batches.pop())
        fail_once(monkeypatch, after_commit)
        with pytest.raises(StreamingQueryException, match="simulated failure"):
            JOBS[name](spark, data_dir, warehouse, files_per_batch=1)
        assert_same_rows(
            JOBS[name](spark, data_dir, warehouse, files_per_batch=1),
            run_reference_sql(data_dir, name),
        )
    assert_same_rows(
        JOBS[name](spark, data_dir, warehouse), run_reference_sql(hostile_dir, name)
    )


def test_late_fetch_merges_adjacent_sessions(spark, tmp_path, warehouse):
    def ingest_and_get_session_sizes(*timestamps):
        fetches = [
            {"kind": "game", "fetched_at": timestamp, "html": "<p>"}
            for timestamp in timestamps
        ]
        return tuples(
            stream_fetch_health(
                spark, write_inputs(tmp_path, site_pages=fetches), warehouse
            ),
            "fetches",
        )

    assert ingest_and_get_session_sizes(
        at(minutes=0), at(minutes=30), at(minutes=60, microseconds=1)
    ) == [(1,), (2,)]
    assert ingest_and_get_session_sizes(at(minutes=45)) == [(4,)]


def test_missing_checkpoint_raises_instead_of_skipping_rows(spark, tmp_path, warehouse):
    data_dir = write_inputs(tmp_path, site_pages=[{"kind": "game"}])
    stream_fetch_health(spark, data_dir, warehouse)
    warehouse_copy = shutil.copytree(
        warehouse, tmp_path / "copy", ignore=shutil.ignore_patterns("_streams")
    )
    with pytest.raises(LookupError, match="cannot resume"):
        stream_fetch_health(spark, data_dir, str(warehouse_copy))


def test_micro_batch_rewrites_state_files_only_for_affected_games(
    spark, tmp_path, warehouse
):
    def ingest_and_list_files(team_rows):
        stream_game_completion(
            small_files_session(spark, 2),
            write_inputs(tmp_path, raw_game_teams=team_rows),
            warehouse,
        )
        return [
            list_table_files(spark, warehouse, table)
            for table in ("game_members", "game_completion")
        ]

    files_before = ingest_and_list_files(
        [{"game_url": f"g{game}", "team": "Owls"} for game in range(10)]
    )
    files_after = ingest_and_list_files(
        [{"game_url": "g3", "team": "Newts"}, {"game_url": "g8", "team": "Owls"}]
    )
    assert [len(old - new) for old, new in zip(files_before, files_after)] == [0, 1]

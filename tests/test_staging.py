import json

import pytest
from scrimlake.operators import merge
from scrimlake.sources.store import Store
from scrimlake.staging.batches import stage_games_atomic
from scrimlake.staging.tables import LINES, SIDES
from tests.support import (
    at,
    tuples,
    write_inputs,
)

ANA = {"player_name": "Ana", "champion": "Axe"}
OWLS = {"team_name": "Owls", "region": "EU", "season": "S9", "split": "All"}


def test_invalid_player_row_rejects_its_batch_in_both_tables(
    spark, tmp_path, warehouse
):
    valid_batch = {"scraped_at": at(days=1), "kills": 1}
    invalid_batch = {"scraped_at": at(days=2), "kills": 2}
    data_dir = write_inputs(
        tmp_path,
        raw_game_teams=[
            valid_batch | {"team": "Owls"},
            invalid_batch | {"team": "Owls"},
        ],
        raw_game_players=[
            valid_batch | ANA,
            invalid_batch | ANA,
            invalid_batch | {"player_name": "Bo"},
        ],
    )
    stage_games_atomic(spark, data_dir, warehouse)
    store = Store(spark, warehouse)
    assert [tuples(store.read(table.name), "kills") for table in (SIDES, LINES)] == [
        [(1,)],
        [(1,)],
    ]
    assert tuples(store.read("games_staging_rejects"), "reason") == [("voided_batch",)]
    assert tuples(store.read("players_data_staging_rejects"), "reason") == [
        ("missing_champion",),
        ("voided_batch",),
    ]


@pytest.mark.parametrize(
    ("broadcast_rows", "most_found"), [(merge.BROADCAST_ROWS, 5450), (2, 50_000)]
)
def test_bloom_filter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, broadcast_rows, most_found
):
    monkeypatch.setattr(merge, "BROADCAST_ROWS", broadcast_rows)
    candidates, unmatched = map(
        tuples,
        merge.split_by_bloom_filter(
            spark.range(50_000), spark.range(0, 50_000, 10), 5000
        ),
    )
    assert sorted(candidates + unmatched) == [(key,) for key in range(50_000)]
    assert all(key % 10 for (key,) in unmatched) and len(candidates) <= most_found


def test_valid_batches_bypass_rejected_batch_join(spark, tmp_path, monkeypatch):
    joined_rows = []

    def lookup_spy(df, *args):
        joined_rows.extend(tuples(df, "game_url"))
        return merge.lookup(df, *args)

    monkeypatch.setattr("scrimlake.staging.batches.lookup", lookup_spy)
    player_rows = [
        *(ANA | {"game_url": f"g{game}"} for game in range(20)),
        {"game_url": "bad"},
    ]
    report_df = stage_games_atomic(
        spark, write_inputs(tmp_path, raw_game_players=player_rows)
    )
    assert tuples(report_df, "is_committed", "lines_inserted") == [
        (False, 0),
        *[(True, 1)] * 20,
    ]
    assert joined_rows == [("bad",)]

import pytest
from scrimlake.warehouse.facts import player_game_facts
from scrimlake.warehouse.serial_keys import serial_player_keys
from tests.support import assert_same_rows, run_reference_sql, tuples, write_inputs

MATCH_KEY = ("match_name", "tournament_name", "match_date")
# Maps each foreign key to the columns in the same row that hold the parent's natural key.
NATURAL_KEYS = {
    "team_id": ("team_name",),
    "team1_id": ("team1",),
    "team2_id": ("team2",),
    "winner_id": ("winner",),
    "blue_team_id": ("blue_team",),
    "red_team_id": ("red_team",),
    "winner_team_id": ("winner_team",),
    "tournament_id": ("tournament_name",),
    "match_id": MATCH_KEY,
    "game_id": ("game_url",),
    "player_id": ("player_name",),
    "champion_id": ("champion",),
}


@pytest.mark.parametrize("loads", [1, 5])
def test_serial_keys_are_independent_of_load_count(spark, hostile_dir, loads):
    assert_same_rows(
        serial_player_keys(spark, hostile_dir, loads=loads),
        run_reference_sql(hostile_dir, "serial_player_keys"),
    )


def test_serial_keys_continue_from_max_existing_key(spark, tmp_path, warehouse):
    for names in (["Zed", "Ana"], ["Ana", "Bo", "Zed"]):
        data_dir = write_inputs(
            tmp_path, raw_game_players=[{"player_name": name} for name in names]
        )
        keys_df = serial_player_keys(spark, data_dir, warehouse)
    assert tuples(keys_df, "serial_key", "player_name") == [
        (1, "Zed"),
        (2, "Ana"),
        (3, "Bo"),
    ]


def test_facts_filtered_by_season_are_read_from_matching_partition(spark, hostile_dir):
    season_df = player_game_facts(spark, hostile_dir).filter("season = 'S15'")
    files = tuples(season_df.selectExpr("input_file_name()").distinct())
    assert files and all("/season=S15/" in file for (file,) in files)

import json
from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pandas as pd
import pytest

from scrimlake.models.classifiers import (
    draft_win_model,
    compute_roc_auc,
    role_classifier,
)
from scrimlake.models.ratings import team_elo, team_strength
from scrimlake.models.styles import player_style_clusters, similar_players
from scrimlake.models.suggestions import champion_recommendations
from scrimlake.sources.store import Store
from scrimlake.vocabulary import ROLES
from tests.support import (
    assert_same_rows,
    read_input_rows,
    collect_rows,
    run_reference_sql,
    tuples,
    write_inputs,
)

HOLDOUT_START = date(2025, 1, 1)
PLAYER_SEASON_KEY = ["player_name", "season", "split"]


def test_elo_matches_python_reference(spark, input_dir):
    results_by_quarter = defaultdict(list)
    for result in run_reference_sql(input_dir, "match_results"):
        match_date = result["match_date"]
        results_by_quarter[
            date(match_date.year, (match_date.month - 1) // 3 * 3 + 1, 1)
        ].append(result)
    ratings = defaultdict(lambda: 1500.0)
    expected = []
    for quarter in sorted(results_by_quarter):
        residuals_by_team = defaultdict(list)
        for result in results_by_quarter[quarter]:
            win_prob = 1 / (
                1
                + 10 ** ((ratings[result["opponent"]] - ratings[result["team"]]) / 400)
            )
            residuals_by_team[result["team"]].append(
                (result["winner"] == result["team"]) - win_prob
            )
        for team, residuals in residuals_by_team.items():
            ratings[team] += min(32, 640 / len(residuals)) * sum(residuals)
            metrics = {"match_count": len(residuals), "rating": ratings[team]}
            expected.append({"team": team, "quarter_start": quarter} | metrics)
    assert_same_rows(team_elo(spark, input_dir), expected)


def test_team_strength_matches_python_reference(spark, input_dir):
    opponents, wins = defaultdict(list), Counter()
    for result in run_reference_sql(input_dir, "match_results"):
        opponents[result["team"]].append(result["opponent"])
        wins[result["team"]] += result["winner"] == result["team"]
    strength = dict.fromkeys(opponents, 1.0)
    for _ in range(20):
        strength = {
            team: (wins[team] + 1)
            / (
                2 / (prev + 1)
                + sum(1 / (prev + strength[other]) for other in opponents[team])
            )
            for team, prev in strength.items()
        }
    expected = [
        {
            "team": team,
            "match_count": len(opponents[team]),
            "wins": wins[team],
            "strength": strength[team],
        }
        for team in strength
    ]
    assert_same_rows(team_strength(spark, input_dir), expected)


def standardise(profiles):
    return (
        (profiles - profiles.mean())
        / profiles.std(ddof=0).where(profiles.nunique() > 1)
    ).fillna(0.0)


def test_standardisation_does_not_overflow_on_large_values(spark, tmp_path):
    def run_models(scale):
        players = [
            {
                "name": name,
                "season": "S9",
                "split": "Spring",
                "kp": "1",
                "fb_pct": "1",
                "kda": kda * scale,
            }
            for name, kda in zip("ABCDEFG", (-9, -8, 0, 3, 7, 12, 17.5))
        ]
        data_dir = write_inputs(
            tmp_path / str(scale),
            raw_players=[{"payload": json.dumps(row)} for row in players],
        )
        return similar_players(spark, data_dir).drop(
            "neighbour_no"
        ), player_style_clusters(spark, data_dir)

    for scaled_df, baseline_df in zip(run_models(1e307), run_models(1)):
        assert_same_rows(scaled_df, baseline_df)


def test_role_classifier_holdout_accuracy_meets_threshold(spark, sample_dir, warehouse):
    predictions = collect_rows(role_classifier(spark, sample_dir, warehouse))
    is_correct = [
        row["predicted_role"] == row["player_role"]
        for row in predictions
        if row["data_use"] == "test"
    ]
    assert len(is_correct) >= 500 and np.mean(is_correct) >= 0.9
    score_df = Store(spark, warehouse).read("role_predictions_score")
    assert tuples(score_df) == [(len(is_correct), pytest.approx(np.mean(is_correct)))]


def test_style_clusters_are_independent_of_shuffle_partition_count(spark, sample_dir):
    expected = collect_rows(player_style_clusters(spark, sample_dir))
    for num_partitions in (2, 200):
        session = spark.newSession()
        session.conf.set("spark.sql.shuffle.partitions", num_partitions)
        assert_same_rows(player_style_clusters(session, sample_dir), expected)


def test_roc_auc_distinguishes_nearly_equal_probabilities(spark):
    rows = [(0.5, False), (0.5 + 1e-12, True), (0.7, True), (0.7, False)]
    assert tuples(
        compute_roc_auc(
            spark.createDataFrame(rows, "chance double, won boolean"), "chance", "won"
        )
    ) == [(4, 0.625)]


def test_draft_model_learns_separate_weight_per_team(spark, tmp_path, warehouse):
    games = [
        ("Owls", "Newts", "2024"),
        ("Owls", "Newts", "2025"),
        ("Owls", "Unseen", "2025"),
        ("Kites", "Unseen", "2025"),
    ]
    match_rows, team_rows = [], []
    for url, (blue, red, year) in zip("abcd", games):
        match_rows.append(
            {"match_name": url, "match_date": f"{year}-01-01", "game_urls": url}
        )
        team_rows.append(
            {"game_url": url, "team": blue, "team_side": "blue", "game_result": "WIN"}
        )
        team_rows.append({"game_url": url, "team": red, "team_side": "red"})
    result_df = draft_win_model(
        spark,
        write_inputs(tmp_path, raw_matches=match_rows, raw_game_teams=team_rows),
        warehouse,
    )
    assert tuples(Store(spark, warehouse).read("draft_team_records")) == [
        ("Newts", 0, 1),
        ("Owls", 1, 0),
    ]
    # The blue side, the Owls' win and the Newts' loss each multiply the odds by 51/50.
    odds = [
        win_prob / (1 - win_prob)
        for _, win_prob in tuples(result_df, "game_url", "blue_win_prob")
    ]
    assert odds == pytest.approx([1.02**3, 1.02**3, 1.02**2, 1.02])


def held_out_games(data_dir):
    return {
        game["game_url"]
        for game in run_reference_sql(data_dir, "match_games")
        if game["match_date"] >= HOLDOUT_START
    }


def copy_with_modified_holdout(source_dir, target_dir, table, get_overrides):
    holdout_urls = held_out_games(source_dir)
    rows = [
        row | get_overrides(row) if row["game_url"] in holdout_urls else row
        for row in read_input_rows(source_dir, table)
    ]
    return write_inputs(
        target_dir,
        raw_matches=read_input_rows(source_dir, "raw_matches"),
        **{table: rows},
    )


def test_role_classifier_predicts_all_edge_case_rows_without_label_leakage(
    spark, hostile_dir, tmp_path
):
    def get_expected_split(row):
        if row["player_role"] not in ROLES:
            return "unlabelled"
        return (
            "test"
            if row["match_date"] and row["match_date"] >= HOLDOUT_START
            else "train"
        )

    result_df = role_classifier(spark, hostile_dir)
    columns = ("game_url", "player_name", "champion", "player_role")
    expected = [
        {name: row[name] for name in columns} | {"data_use": get_expected_split(row)}
        for row in run_reference_sql(hostile_dir, "player_game_facts")
    ]
    assert_same_rows(result_df.drop("predicted_role"), expected)
    assert {role for (role,) in tuples(result_df, "predicted_role")} <= set(ROLES)

    modified_dir = copy_with_modified_holdout(
        hostile_dir, tmp_path, "raw_game_players", lambda _: {"player_role": "Mid"}
    )
    label_columns = ("player_role", "data_use")
    assert tuples(role_classifier(spark, modified_dir).drop(*label_columns)) == tuples(
        result_df.drop(*label_columns)
    )


def test_role_classifier_predicts_null_until_one_labelled_row_exists(spark, tmp_path):
    unlabelled_dir = write_inputs(
        tmp_path, raw_game_players=[{"player_name": "Ana", "champion": "Axe"}]
    )
    assert tuples(role_classifier(spark, unlabelled_dir), "predicted_role") == [(None,)]
    labelled_dir = write_inputs(
        tmp_path,
        raw_game_players=[
            {"player_name": "Bo", "champion": "Bow", "player_role": "Mid"}
        ],
    )
    assert tuples(role_classifier(spark, labelled_dir), "predicted_role") == [
        ("Mid",),
        ("Mid",),
    ]


def test_draft_model_holdout_auc_meets_threshold(spark, large_dir, warehouse):
    games = pd.DataFrame(
        collect_rows(draft_win_model(spark, large_dir, warehouse))
    ).query("data_use == 'test'")
    pos_scores, neg_scores = (
        games.blue_win_prob[games.blue_won == outcome].to_numpy()
        for outcome in (True, False)
    )
    auc = (1 + np.sign(pos_scores[:, None] - neg_scores).mean()) / 2
    assert len(games) >= 1000 and auc >= 0.7
    score_df = Store(spark, warehouse).read("draft_predictions_score")
    assert tuples(score_df) == [(len(games), pytest.approx(auc, abs=1e-12))]


def test_draft_model_predicts_even_odds_without_training_data(spark, tiny_dir):
    assert set(
        tuples(
            draft_win_model(spark, tiny_dir, hold_out_from=date(2000, 1, 1)),
            "blue_win_prob",
        )
    ) == {(0.5,)}


def pools_and_suggestions(spark, data_dir, warehouse):
    train_pools = defaultdict(set)
    holdout_pools = defaultdict(set)
    recommendations = defaultdict(list)
    for row in run_reference_sql(data_dir, "player_game_facts"):
        if row["champion"] and row["match_date"]:
            (train_pools if row["match_date"] < HOLDOUT_START else holdout_pools)[
                row["player_name"]
            ].add(row["champion"])
    for player, rank, champion in tuples(
        champion_recommendations(spark, data_dir, warehouse)
    ):
        recommendations[player].append(champion)
        assert rank == len(recommendations[player])
    known_champions = set().union(*train_pools.values())
    return (
        {player: known_champions - pool for player, pool in train_pools.items()},
        holdout_pools,
        recommendations,
    )


def test_recommendation_hit_rate_meets_threshold(spark, large_dir, warehouse):
    unplayed, holdout, recommended = pools_and_suggestions(spark, large_dir, warehouse)
    hits = [
        bool(holdout[player] & set(recommended[player]))
        for player in unplayed
        if holdout[player] & unplayed[player]
    ]
    assert len(hits) >= 500 and np.mean(hits) >= 0.6
    score_df = Store(spark, warehouse).read("champion_suggestions_score")
    assert tuples(score_df) == [(len(hits), pytest.approx(np.mean(hits)))]


def test_recommends_up_to_five_unplayed_champions_without_holdout_leakage(
    spark, hostile_dir, tmp_path, warehouse
):
    unplayed, _, recommended = pools_and_suggestions(spark, hostile_dir, warehouse)
    assert recommended.keys() <= unplayed.keys()
    for player, champions in unplayed.items():
        assert (
            len(recommended[player])
            == len(champions & set(recommended[player]))
            == min(5, len(champions))
        )

    modified_dir = copy_with_modified_holdout(
        hostile_dir, tmp_path, "raw_game_players", lambda _: {"champion": "New"}
    )
    assert tuples(champion_recommendations(spark, modified_dir)) == tuples(
        champion_recommendations(spark, hostile_dir)
    )

"""Reports on game-by-game progression within a series."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scrimlake.analytics.shapes import win_rate_aggregates
from scrimlake.functions.expressions import alias_columns, named_struct
from scrimlake.functions.measures import is_win
from scrimlake.operators.joins import lookup
from scrimlake.operators.merge import aggregate_by
from scrimlake.registry import job
from scrimlake.staging.tables import MATCHES, SIDES
from scrimlake.staging.views import Staging
from scrimlake.warehouse.facts import get_decided_matches


def _get_game_winners(staging: Staging) -> DataFrame:
    """Return games with exactly one winning side, with that team as `game_winner`."""
    winning_sides = staging.read(SIDES, *SIDES.key, "game_result").filter(is_win())
    games = aggregate_by(
        winning_sides,
        ["game_url"],
        *alias_columns(game_winner=F.max("team"), winners=F.count("*")),
    )
    return games.filter(F.col("winners") == 1).drop("winners")


@job
def series_win_chances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the series win rate from each non-final series score.

    Only decided best-of-3 or longer matches are included. Every listed game must be staged and won by
    one of the two teams, the match winner must reach the required wins in the last game, and the loser
    must never reach them. Each series is counted from both teams' perspectives.
    """
    staging = Staging(spark, data_dir)
    series_games = (
        get_decided_matches(staging, *MATCHES.key, "bo", "game_urls")
        .filter(F.col("bo") >= 3)
        .select("*", F.posexplode("game_urls").alias("games_before", "game_url"))
    )
    # Each window partition contains only the games listed for one match.
    series_window = Window.partitionBy(*MATCHES.key).orderBy("games_before")
    full_window = series_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    preceding_window = series_window.rowsBetween(Window.unboundedPreceding, -1)
    won_by = {
        team: F.col("game_winner").eqNullSafe(F.col(team))
        for team in ("team1", "team2")
    }
    required_wins = (F.col("bo").cast("bigint") + 1) / 2
    won_by_match_winner = F.col("game_winner").eqNullSafe(F.col("winner"))
    is_decided_in_last_game = (
        F.count_if(won_by_match_winner).over(full_window) == required_wins
    ) & F.last(won_by_match_winner).over(full_window)
    is_valid_series = is_decided_in_last_game & (
        F.count_if(~won_by_match_winner).over(full_window) < required_wins
    )
    games = lookup(series_games, _get_game_winners(staging), "game_url").select(
        F.col("bo").alias("best_of"),
        (F.col("winner") == F.col("team1")).alias("team1_won"),
        (
            F.every(won_by["team1"] | won_by["team2"]).over(full_window)
            & is_valid_series
        ).alias("is_complete"),
        *(
            F.count_if(won).over(preceding_window).cast("int").alias(f"{team}_games")
            for team, won in won_by.items()
        ),
    )
    team_perspectives = F.array(
        named_struct(
            own_games="team1_games",
            opponent_games="team2_games",
            won=F.col("team1_won"),
        ),
        named_struct(
            own_games="team2_games",
            opponent_games="team1_games",
            won=~F.col("team1_won"),
        ),
    )
    return (
        games.filter("is_complete")
        .select("best_of", F.inline(team_perspectives))
        .groupBy("best_of", "own_games", "opponent_games")
        .agg(*win_rate_aggregates("series", F.col("won")))
    )

"""Reports on player history across games. Stat lines may be heavily skewed toward a single player name."""

from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F

from scrimlake.functions.expressions import alias_columns
from scrimlake.functions.measures import is_win, kda_ratio, percent
from scrimlake.operators.ordering import (
    POSITION,
    with_bounded_window_columns,
    with_position,
    with_running_aggregates,
    with_consecutive_runs,
)
from scrimlake.registry import job
from scrimlake.staging.views import Staging
from scrimlake.warehouse.facts import build_line_facts


@job
def player_form(
    spark: SparkSession, data_dir: str, recent_games: int = 10
) -> DataFrame:
    """Compute each player's rolling KDA, rolling win rate and win streak after every game.

    The rolling window covers the last `recent_games` games, ordered by date and game number within the
    match. Stat lines with no date or result are excluded. The streak includes the current game.
    """
    order_columns = ("player_name", "match_date", "game_number", "game_url", "champion")
    lines = (
        build_line_facts(
            Staging(spark, data_dir),
            *order_columns,
            "kills",
            "deaths",
            "assists",
            "game_result",
        )
        .filter(F.col("match_date").isNotNull() & F.col("game_result").isNotNull())
        .select(
            *order_columns,
            "deaths",
            *alias_columns(
                takedowns=F.col("kills").cast("bigint") + F.col("assists"), won=is_win()
            ),
        )
    )

    def build_rolling_metrics(player_window: WindowSpec) -> dict[str, Column]:
        rolling_window = player_window.rowsBetween(1 - recent_games, 0)
        return {
            "form_kda": kda_ratio(
                F.sum("takedowns").over(rolling_window),
                F.sum("deaths").over(rolling_window),
            ),
            "form_win_pct": percent(
                F.count_if("won").over(rolling_window),
                F.count("*").over(rolling_window),
            ),
        }

    position = F.col(POSITION)
    games = with_bounded_window_columns(
        with_position(lines, order_columns),
        ["player_name"],
        recent_games - 1,
        build_rolling_metrics,
    )
    loss_position = F.when(~F.col("won"), position)
    games = with_running_aggregates(
        games,
        ["player_name"],
        debut=(F.min, position),
        last_loss=(F.max, loss_position),
    )
    career_game = position - F.col("debut") + 1
    return games.select(
        "player_name",
        career_game.alias("career_game"),
        *("game_url", "champion", "match_date", "form_kda", "form_win_pct"),
        F.coalesce(position - F.col("last_loss"), career_game).alias("win_streak"),
    )


@job
def player_team_stints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each player's transfer history as stints of consecutive games with one team.

    Inactivity doesn't end a stint, and returning to a former team starts a new one. Teams played for
    on the same day are ordered by name.
    """
    daily_counts = (
        build_line_facts(Staging(spark, data_dir), "player_name", "match_date", "team")
        .filter(F.col("match_date").isNotNull() & F.col("team").isNotNull())
        .groupBy("player_name", "match_date", "team")
        .count()
    )
    return (
        with_consecutive_runs(
            daily_counts, ["player_name"], ["match_date", "team"], F.col("team")
        )
        .groupBy("player_name", F.col("run_no").alias("stint_no"), "team")
        .agg(
            *alias_columns(
                first_date=F.min("match_date"), last_date=F.max("match_date")
            ),
            *alias_columns(games=F.sum("count"), next_team=F.max("next_run.team")),
        )
    )

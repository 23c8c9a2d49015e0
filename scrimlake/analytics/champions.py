"""Reports on champion performance."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scrimlake.analytics.shapes import (
    SCOPE_COLUMNS,
    explode_sides,
    explode_scopes,
    win_rate_aggregates,
)
from scrimlake.functions.expressions import alias_columns
from scrimlake.functions.measures import is_win
from scrimlake.functions.text import is_non_empty
from scrimlake.registry import job
from scrimlake.staging.views import Staging
from scrimlake.vocabulary import ROLES, TEAM_SIDES
from scrimlake.warehouse.facts import pivot_team_sides, build_line_facts


def _read_decided_lines(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read `champion`, `game_result` and `columns` from stat lines with a non-empty champion and a known result."""
    lines = build_line_facts(
        Staging(spark, data_dir), "champion", "game_result", *columns
    )
    return lines.filter(F.col("game_result").isNotNull() & is_non_empty("champion"))


@job
def champion_win_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each champion's games, wins and win rate, overall and per tournament.

    Stat lines with an unknown result are excluded, and unlisted games count only toward the overall
    scope. There is no minimum sample size, so interpret `win_pct` alongside `games`.
    """
    lines = explode_scopes(
        _read_decided_lines(spark, data_dir, "tournament_name"),
        "all",
        tournament="tournament_name",
    )
    return lines.groupBy(*SCOPE_COLUMNS, "champion").agg(
        *win_rate_aggregates("games", is_win())
    )


@job
def champion_game_lengths(
    spark: SparkSession, data_dir: str, band_minutes: int = 5
) -> DataFrame:
    """Compute each champion's win rate by game duration, to distinguish early-game from late-game champions.

    Games are binned into intervals of `band_minutes`, each labeled with its lower bound in minutes.
    """
    from_minute = (
        F.floor(F.col("duration_seconds") / (60 * band_minutes)) * band_minutes
    ).cast("int")
    return (
        _read_decided_lines(spark, data_dir, "duration_seconds")
        .filter(F.col("duration_seconds") > 0)
        .groupBy("champion", from_minute.alias("from_minute"))
        .agg(*win_rate_aggregates("games", is_win()))
    )


@job
def champion_matchups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each champion's win rate and average creep score lead against each opponent in the same role.

    A matchup requires exactly one stat line per side for a game and role, with different champions.
    Each matchup is counted once from each side's perspective.
    """
    lines = _read_decided_lines(
        spark, data_dir, "game_url", "player_role", "team_side", "cs"
    )
    valid_lines = lines.filter(
        F.col("player_role").isin(*ROLES) & F.col("team_side").isin(*TEAM_SIDES)
    )
    matchups = pivot_team_sides(
        valid_lines, ["game_url", "player_role"], ["champion", "game_result", "cs"]
    )
    return (
        explode_sides(
            matchups.filter(F.col("blue.champion") != F.col("red.champion")),
            "player_role",
        )
        .groupBy(
            "player_role",
            *alias_columns(champion="own.champion", opponent="other.champion"),
        )
        .agg(
            *win_rate_aggregates("games", is_win("own")),
            F.avg(F.col("own.cs").cast("bigint") - F.col("other.cs")).alias(
                "avg_cs_lead"
            ),
        )
    )

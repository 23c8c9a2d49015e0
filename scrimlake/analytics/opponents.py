"""Compare players who faced each other in the same role."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scrimlake.analytics.shapes import unpivot_comparison
from scrimlake.functions.expressions import alias_columns
from scrimlake.operators.joins import lookup
from scrimlake.registry import job
from scrimlake.staging.tables import PLAYERS
from scrimlake.staging.views import Staging
from scrimlake.vocabulary import PROFILE_METRICS, ROLES, TEAM_SIDES
from scrimlake.warehouse.facts import pivot_team_sides, build_line_facts

LANE_COLUMNS = ("game_url", "season", "player_role", "team_side", "player_name")


def compare_opponents(staging: Staging, lines: DataFrame) -> DataFrame:
    """Compare metrics for each pair of lane opponents, given line facts containing LANE_COLUMNS.

    Pairs are derived from games (at most five per game), which avoids a self-join of each season's players.
    """
    is_valid_line = (
        F.isnotnull("season")
        & F.col("player_role").isin(*ROLES)
        & F.col("team_side").isin(*TEAM_SIDES)
    )
    matchups = pivot_team_sides(
        lines.filter(is_valid_line),
        ["game_url", "season", "player_role"],
        ["player_name"],
    )
    blue_player = F.col("blue.player_name")
    red_player = F.col("red.player_name")
    pairs = (
        matchups.filter(blue_player != red_player)
        .groupBy(
            "season",
            *alias_columns(
                player_a=F.least(blue_player, red_player),
                player_b=F.greatest(blue_player, red_player),
            ),
        )
        .agg(F.count_distinct("game_url").alias("meetings"))
    )
    profiles = staging.read(PLAYERS, *PLAYERS.key, *PROFILE_METRICS).select(
        *PLAYERS.key, F.struct(*PROFILE_METRICS)
    )
    profiles_a, profiles_b = (
        profiles.toDF(f"player_{side}", "season", "split", side) for side in "ab"
    )
    pairs = lookup(
        lookup(pairs, profiles_a, ["player_a", "season"], "inner"),
        profiles_b,
        ["player_b", "season", "split"],
        "inner",
    )
    columns = (
        "season",
        "split",
        "player_a",
        "player_b",
        "subject",
        "meetings",
        "value_a",
        "value_b",
        "leader",
    )
    return unpivot_comparison(pairs, PROFILE_METRICS, "player").select(*columns)


@job
def player_opponent_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare season metrics for each pair of lane opponents and identify the leader in each metric.

    Two players are lane opponents if they have a game's only blue and only red stat line for a role.
    `meetings` counts those games over the whole season. Each pair has eight rows per split in
    which the source site lists both players.
    """
    staging = Staging(spark, data_dir)
    staging.merge_once(PLAYERS)
    return compare_opponents(staging, build_line_facts(staging, *LANE_COLUMNS))

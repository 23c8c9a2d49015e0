"""Reports on five-player lineups and each player's share of team totals."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scrimlake.analytics.shapes import win_rate_aggregates
from scrimlake.functions.expressions import alias_columns
from scrimlake.functions.measures import is_win, per_minute, percent
from scrimlake.operators.joins import lookup
from scrimlake.registry import job
from scrimlake.sources.scratch import materialize
from scrimlake.staging.views import Staging
from scrimlake.vocabulary import KDA_COLUMNS, LINES_PER_SIDE
from scrimlake.warehouse.facts import build_line_facts

_SIDE_KEY = ("game_url", "team_side")
# Share name -> source column, for shares whose denominator is the sum over the side's stat lines.
_SHARE_METRICS = {"damage": "damage_dealt", "gold": "gold_earned"}
# Per-minute vision rate -> source column.
_VISION_RATES = {"vspm": "vision_score", "wpm": "wards_placed", "wcpm": "wards_killed"}


@job
def player_team_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute kill participation, damage share, gold share and per-minute vision rates by player and tournament.

    The source site reports these metrics only per split, so they are derived from game data as
    ratios of totals. Each share is reported with its game count and covers only sides with exactly
    five stat lines, and only lines whose value is between 0 and the team total.

    Kill participation uses the staged team kills as its denominator. It excludes 0/0/0 lines, since
    that is how unparseable KDAs are stored. Damage and gold must be non-null for all five lines.
    """
    metrics = (
        *KDA_COLUMNS,
        "team_kills",
        *_SHARE_METRICS.values(),
        *_VISION_RATES.values(),
        "duration_seconds",
    )
    facts = build_line_facts(
        Staging(spark, data_dir), *_SIDE_KEY, "player_name", "tournament_name", *metrics
    )
    lines = materialize(facts.dropna(subset="tournament_name"))
    side_totals = lines.groupBy(*_SIDE_KEY).agg(
        (F.count("*") == LINES_PER_SIDE).alias("is_complete"),
        *(
            F.when(F.count(metric) == F.count("*"), F.sum(metric)).alias(
                f"team_{metric}"
            )
            for metric in _SHARE_METRICS.values()
        ),
    )

    def build_share_aggs(
        prefix: str, player_value: Column, team_total: Column
    ) -> list[Column]:
        is_valid = F.col("is_complete") & player_value.between(0, team_total)
        share_pct = percent(
            F.sum(F.when(is_valid, player_value)),
            F.sum(F.when(is_valid, team_total.cast("double"))),
        )
        return [
            share_pct.alias(f"{prefix}_pct"),
            F.count_if(is_valid).alias(f"{prefix}_games"),
        ]

    has_kda = F.array(*KDA_COLUMNS) != F.lit([0, 0, 0])
    takedowns = F.when(has_kda, F.col("kills").cast("bigint") + F.col("assists"))
    share_aggs = build_share_aggs("kill_participation", takedowns, F.col("team_kills"))
    for name, metric in _SHARE_METRICS.items():
        share_aggs += build_share_aggs(name, F.col(metric), F.col(f"team_{metric}"))
    rate_aggs = (
        per_minute(metric).alias(rate) for rate, metric in _VISION_RATES.items()
    )
    grouped = lookup(lines, side_totals, _SIDE_KEY).groupBy(
        "player_name", "tournament_name"
    )
    return grouped.agg(F.count("*").alias("games"), *share_aggs, *rate_aggs)


@job
def team_lineups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the record of each lineup a team has fielded, with the dates of its first and last listed game.

    A side counts as a lineup if it has exactly five stat lines with five distinct player names.
    """
    side_columns = ("team", "game_result", "match_date")
    lines = build_line_facts(
        Staging(spark, data_dir), *_SIDE_KEY, "player_name", *side_columns
    ).dropna(subset="team")
    # A sixth stat line is enough to disqualify a side, so each task needs to shuffle at most six rows per side.
    row_number = F.row_number().over(
        Window.partitionBy(*_SIDE_KEY).orderBy("player_name")
    )
    is_valid_lineup = (F.size("players") == LINES_PER_SIDE) & (
        F.size(F.array_distinct("players")) == LINES_PER_SIDE
    )
    return (
        lines.withColumn("seat", row_number)
        .filter(F.col("seat") <= LINES_PER_SIDE + 1)
        .groupBy(*_SIDE_KEY, *side_columns)
        .agg(F.sort_array(F.collect_list("player_name")).alias("players"))
        .filter(is_valid_lineup)
        .groupBy("team", "players")
        .agg(
            *win_rate_aggregates("games", is_win()),
            *alias_columns(
                first_date=F.min("match_date"), last_date=F.max("match_date")
            ),
        )
    )

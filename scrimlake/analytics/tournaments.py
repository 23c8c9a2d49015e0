"""Tournament reports."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scrimlake.analytics.shapes import with_previous_season
from scrimlake.functions.expressions import alias_columns
from scrimlake.functions.measures import percent, total
from scrimlake.operators.joins import lookup
from scrimlake.registry import job
from scrimlake.sources.scratch import materialize
from scrimlake.staging.tables import MATCHES, SIDES, TOURNAMENTS
from scrimlake.staging.views import Staging
from scrimlake.warehouse.facts import listed_games, match_results


@job
def tournament_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the teams in each tournament by wins, then game difference; tied teams share a rank.

    An open ladder can contain most of the teams and skew the window partition, so the ranking runs
    over distinct (wins, game_diff) pairs, each weighted by its team count.
    """
    standing_keys = ("tournament_name", "wins", "game_diff")
    team_stats = (
        match_results(Staging(spark, data_dir), "tournament_name")
        .groupBy("tournament_name", "team")
        .agg(
            *alias_columns(wins=F.count_if("won"), losses=F.count_if(~F.col("won"))),
            total(F.col("own_score") - F.col("opponent_score")).alias("game_diff"),
        )
    )
    higher_ranked_window = (
        Window.partitionBy("tournament_name")
        .orderBy(F.desc("wins"), F.desc("game_diff"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    rank = (F.coalesce(F.sum("count").over(higher_ranked_window), F.lit(0)) + 1).cast(
        "int"
    )
    team_stats = materialize(team_stats)
    ranks = (
        team_stats.groupBy(*standing_keys)
        .count()
        .select(*standing_keys, rank.alias("place"))
    )
    return lookup(team_stats, ranks, standing_keys, "inner").select(
        *team_stats.columns, "place"
    )


def compute_regional_trends(staging: Staging) -> DataFrame:
    """Aggregate tournament count, games and mean duration by region and season, with previous-season values."""
    games = F.col("number_of_games")
    seconds = F.col("duration_seconds")
    weight = F.when((games > 0) & (seconds > 0), games.cast("double"))
    season_stats = (
        staging.read(
            TOURNAMENTS, "region", "season", "number_of_games", "duration_seconds"
        )
        .filter(F.col("region").isNotNull())
        .groupBy("region", "season")
        .agg(
            F.count("*").alias("tournament_count"),
            total(games).alias("games"),
            (F.sum(weight * seconds) / F.sum(weight)).alias("avg_seconds"),
        )
    )
    return with_previous_season(season_stats, ["region"], "games", "avg_seconds")


@job
def tournament_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report season-over-season trends in tournament count, game count and mean game duration per region.

    The mean duration is weighted by each tournament's game count.
    """
    return compute_regional_trends(Staging(spark, data_dir))


@job
def tournament_match_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each tournament's staged matches and games with the game count announced by the site.

    `coverage_pct` measures crawl completeness per tournament. Tournaments with no matches are
    included.
    """
    staging = Staging(spark, data_dir)
    match_counts = (
        staging.read(MATCHES, "tournament_name")
        .groupBy("tournament_name")
        .agg(F.count("*").alias("match_count"))
    )
    staged_urls = (
        staging.key_values(SIDES, "game_url")
        .distinct()
        .withColumn("is_staged", F.lit(True))
    )
    game_counts = (
        lookup(listed_games(staging, "tournament_name"), staged_urls, "game_url")
        .groupBy("tournament_name")
        .agg(
            *alias_columns(listed_games=F.count("*"), staged_games=F.count("is_staged"))
        )
    )
    announced_games = F.col("announced_games")
    return (
        staging.read(TOURNAMENTS, "tournament_name", "number_of_games")
        .withColumnRenamed("number_of_games", "announced_games")
        .join(match_counts, "tournament_name", "left")
        .join(game_counts, "tournament_name", "left")
        .fillna(0, ["match_count", "listed_games", "staged_games"])
        .withColumn(
            "coverage_pct",
            F.when(announced_games > 0, percent("staged_games", announced_games)),
        )
    )

"""Reports on player performance."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scrimlake.analytics.shapes import (
    SCOPE_COLUMNS,
    explode_scopes,
    compute_season_changes,
    win_rate_aggregates,
)
from scrimlake.functions.expressions import alias_columns
from scrimlake.functions.measures import is_win, per_minute, percent, total_kda
from scrimlake.functions.text import is_non_empty
from scrimlake.operators.joins import lookup
from scrimlake.operators.ordering import with_position, with_running_aggregates
from scrimlake.registry import job
from scrimlake.sources.scratch import materialize
from scrimlake.staging.tables import PLAYERS
from scrimlake.staging.views import Staging
from scrimlake.vocabulary import KDA_COLUMNS, PROFILE_METRICS, ROLES
from scrimlake.warehouse.facts import build_line_facts


@job
def player_kda(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's KDA and average kills, deaths and assists per career, season and tournament.

    KDA is (total kills + total assists) / total deaths, so one deathless game cannot dominate it. A
    stat line with no season or tournament is excluded from that scope only.
    """
    group_keys = ("player_name", "season", "tournament_name")
    sum_aggs = [F.sum(metric).alias(metric) for metric in KDA_COLUMNS]
    lines = build_line_facts(Staging(spark, data_dir), *group_keys, *KDA_COLUMNS)
    tournament_totals = lines.groupBy(*group_keys).agg(
        F.count("*").alias("games"), *sum_aggs
    )
    return (
        explode_scopes(
            tournament_totals, "career", season="season", tournament="tournament_name"
        )
        .groupBy("player_name", *SCOPE_COLUMNS)
        .agg(
            F.sum("games").alias("games"),
            *sum_aggs,
            *(
                (F.sum(metric) / F.sum("games")).alias(f"avg_{metric}")
                for metric in KDA_COLUMNS
            ),
            total_kda().alias("kda"),
        )
    )


@job
def gold_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute gold, damage and creep score per minute for each player and tournament, as ratios of totals.

    Games with an unknown duration are excluded, and each rate covers only the games in which its metric
    is non-null.
    """
    columns = (
        "player_name",
        "tournament_name",
        "duration_seconds",
        "gold_earned",
        "damage_dealt",
        "cs",
    )
    return (
        build_line_facts(Staging(spark, data_dir), *columns)
        .filter(F.col("tournament_name").isNotNull() & (F.col("duration_seconds") > 0))
        .groupBy("player_name", "tournament_name")
        .agg(
            *alias_columns(
                games=F.count("*"), seconds_played=F.sum("duration_seconds")
            ),
            *alias_columns(
                gpm=per_minute("gold_earned"),
                dpm=per_minute("damage_dealt"),
                csm=per_minute("cs"),
            ),
        )
    )


@job
def player_champion_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute games, win rate, KDA, share of games and rank for each champion in a player's pool.

    Champions are ranked by games, then wins, then name. Stat lines with an unknown result are excluded.
    """
    champion_stats = (
        build_line_facts(
            Staging(spark, data_dir),
            "player_name",
            "champion",
            "game_result",
            *KDA_COLUMNS,
        )
        .filter(F.col("game_result").isNotNull() & is_non_empty("champion"))
        .groupBy("player_name", "champion")
        .agg(*win_rate_aggregates("games", is_win()), total_kda().alias("kda"))
    )
    # Window partitions are bounded by the number of champions, regardless of a player's game count.
    player_window = Window.partitionBy("player_name").orderBy(
        F.desc("games"), F.desc("wins"), "champion"
    )
    total_games = F.sum("games").over(
        player_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return champion_stats.select(
        "*",
        *alias_columns(
            pool_pct=percent("games", total_games),
            pool_rank=F.row_number().over(player_window),
        ),
    )


@job
def player_leaderboards(
    spark: SparkSession, data_dir: str, places: int = 10, min_games: int = 10
) -> DataFrame:
    """Return the top players by KDA per season and role, requiring at least `min_games` games in that group.

    Ties are broken by most games, then by name in ascending order.
    """
    qualified = (
        build_line_facts(
            Staging(spark, data_dir),
            "season",
            "player_role",
            "player_name",
            *KDA_COLUMNS,
        )
        .filter(F.col("season").isNotNull() & F.col("player_role").isin(*ROLES))
        .groupBy("season", "player_role", "player_name")
        .agg(*alias_columns(games=F.count("*"), kda=total_kda()))
        .filter(F.col("games") >= min_games)
    )
    # Spark pushes the rank limit down, so each task prunes its rows before the shuffle.
    rank_window = Window.partitionBy("season", "player_role").orderBy(
        F.desc("kda"), F.desc("games"), "player_name"
    )
    ranked = qualified.withColumn("place", F.row_number().over(rank_window)).filter(
        F.col("place") <= places
    )
    return ranked.select(
        "season", "player_role", "place", "player_name", "games", "kda"
    )


def compute_season_trends(staging: Staging) -> DataFrame:
    """Return each player's key metrics per season and split, with their season-over-season changes."""
    metrics = ("kda", "gpm", "winrate")
    return compute_season_changes(
        staging.read(PLAYERS, *PLAYERS.key, *metrics), ("player_name", "split"), metrics
    )


@job
def player_season_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the season-over-season change in each player's KDA, gold per minute and win rate, per split.

    The baseline is the player's previous numbered season in that split, even if the seasons aren't consecutive.
    """
    return compute_season_trends(Staging(spark, data_dir))


@job
def player_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's percentile rank within a season and split for the eight profile metrics.

    A single split can contain most players. To handle this skew, distinct values are ranked across
    the cluster, each weighted by the number of players with that value.
    """
    peer_keys = ("season", "split", "subject")
    value_keys = (*peer_keys, "stat_value")
    player_metrics = (
        materialize(
            Staging(spark, data_dir).read(PLAYERS, *PLAYERS.key, *PROFILE_METRICS)
        )
        .unpivot(list(PLAYERS.key), list(PROFILE_METRICS), "subject", "stat_value")
        .dropna(subset="stat_value")
    )
    value_counts = with_position(
        player_metrics.groupBy(*value_keys).agg(F.count("*").alias("holders")),
        value_keys,
    )
    peer_counts = value_counts.groupBy(*peer_keys).agg(F.sum("holders").alias("peers"))
    cumulative_counts = lookup(
        with_running_aggregates(
            value_counts, peer_keys, up_to_here=(F.sum, F.col("holders"))
        ),
        peer_counts,
        peer_keys,
    )
    percentile_rank = F.coalesce(
        percent(F.col("up_to_here") - F.col("holders"), F.col("peers") - 1), F.lit(0.0)
    )
    percentiles = cumulative_counts.select(
        *value_keys, "peers", percentile_rank.alias("percentile_pct")
    )
    return lookup(player_metrics, percentiles, value_keys).select(
        *PLAYERS.key, "subject", "stat_value", "peers", "percentile_pct"
    )

"""Team ratings. Each iteration joins the ratings to team matchups, so no single task holds an entire league."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scrimlake.operators.graph import connected_components
from scrimlake.operators.joins import lookup, union_by_name
from scrimlake.registry import job
from scrimlake.sources.scratch import materialize
from scrimlake.staging.views import Staging
from scrimlake.warehouse.facts import match_results, meetings

_ELO_INITIAL_RATING = 1500.0
_ELO_SCALE = 400.0
# Maximum rating change per match and per quarter, respectively.
_ELO_K_FACTOR = 32.0
_ELO_MAX_QUARTER_CHANGE = 640.0


def _aggregate_matchups(results: DataFrame, *period_cols: str) -> DataFrame:
    """Count matches and wins by team and opponent, giving two rows per pair of teams in each period."""
    return results.groupBy(*period_cols, "team", "opponent").agg(
        F.count("*").alias("matches"), F.count_if("won").alias("wins")
    )


def _with_ratings(matchups: DataFrame, ratings: DataFrame) -> DataFrame:
    """Add `rating` and `opponent_rating` from a (team, rating) DataFrame."""
    return lookup(
        lookup(matchups, ratings, "team"),
        ratings.toDF("opponent", "opponent_rating"),
        "opponent",
    )


@job
def team_elo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's Elo rating at the end of every quarter in which it played.

    All matches in a quarter use the ratings from the start of that quarter, so the iteration count
    depends on the number of quarters, not matches. Each iteration reads that quarter's matchups and
    one row per team, and writes one row per team.
    """
    # Spark codegen inlines date literals but passes strings by reference, so a string lets iterations reuse compiled code.
    quarter_start = F.trunc("match_date", "quarter").cast("string")
    results = match_results(Staging(spark, data_dir), "match_date").withColumn(
        "quarter", quarter_start
    )
    matchups = materialize(
        _aggregate_matchups(results, "quarter").sortWithinPartitions("quarter")
    )
    quarters = sorted(
        row.quarter for row in matchups.select("quarter").distinct().collect()
    )

    match_count = F.sum("matches")
    expected_wins = F.col("matches") / (
        1 + F.pow(10.0, (F.col("opponent_rating") - F.col("rating")) / _ELO_SCALE)
    )
    k_factor = F.least(F.lit(_ELO_K_FACTOR), _ELO_MAX_QUARTER_CHANGE / match_count)
    rating_delta = F.coalesce(
        k_factor * F.sum(F.col("wins") - expected_wins), F.lit(0.0)
    )
    rating_aggs = (
        F.max(F.col("quarter").cast("date")).alias("quarter_start"),
        match_count.alias("match_count"),
        (F.max("rating") + rating_delta).alias("rating"),
    )

    def update_ratings(ratings: DataFrame, quarter_matchups: DataFrame) -> DataFrame:
        """Return updated ratings for all teams. Inactive teams keep their rating and have a null `quarter_start`."""
        ratings = ratings.select("team", "rating")
        return (
            union_by_name([_with_ratings(quarter_matchups, ratings), ratings])
            .groupBy("team")
            .agg(*rating_aggs)
        )

    ratings = (
        matchups.select("team")
        .distinct()
        .withColumn("rating", F.lit(_ELO_INITIAL_RATING))
    )
    # Seed with an empty DataFrame so the result has a schema even when there are no matches.
    history = [update_ratings(ratings, matchups).limit(0)]
    for quarter in quarters:
        ratings = materialize(
            update_ratings(ratings, matchups.filter(F.col("quarter") == quarter))
        )
        history.append(ratings)
    return union_by_name(history).filter(F.col("quarter_start").isNotNull())


@job
def team_strength(
    spark: SparkSession, data_dir: str, iterations: int = 20
) -> DataFrame:
    """Estimate each team's Bradley-Terry strength using minorisation-maximisation (Hunter, 2004).

    As a prior, every team gets one win and one loss against a team of strength 1, which keeps the
    estimate finite and positive for unbeaten or winless teams.
    """
    matchups = materialize(_aggregate_matchups(match_results(Staging(spark, data_dir))))
    rating = F.col("rating")
    opponent_rating = F.col("opponent_rating")
    totals = (F.sum("matches").alias("match_count"), F.sum("wins").alias("wins"))
    updated_rating = (
        (F.sum("wins") + 1)
        / (
            2 / (F.max(rating) + 1)
            + F.sum(F.col("matches") / (rating + opponent_rating))
        )
    ).alias("rating")

    ratings = matchups.groupBy("team").agg(*totals, F.lit(1.0).alias("rating"))
    for _ in range(iterations):
        rated_matchups = _with_ratings(matchups, ratings.select("team", "rating"))
        ratings = materialize(
            rated_matchups.groupBy("team").agg(*totals, updated_rating)
        )
    return ratings.withColumnRenamed("rating", "strength")


@job
def team_circuits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group teams into circuits, the connected components of the match graph.

    Ratings are only comparable within a circuit. Each circuit is identified by its lexicographically
    smallest team name. Every match counts as an edge, regardless of its result.
    """
    members = connected_components(meetings(Staging(spark, data_dir))).toDF(
        "team", "circuit"
    )
    sizes = members.groupBy("circuit").agg(F.count("*").alias("circuit_size"))
    return lookup(members, sizes, "circuit", "inner").select(
        "team", "circuit", "circuit_size"
    )

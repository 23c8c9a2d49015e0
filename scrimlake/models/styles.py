"""Similarity search and play-style clustering of player seasons, based on the eight profile metrics."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scrimlake.functions.expressions import named_struct
from scrimlake.operators.joins import lookup
from scrimlake.operators.neighbours import (
    BLOCK_POINTS,
    NUM_CURVES,
    find_nearest_neighbours,
)
from scrimlake.registry import job
from scrimlake.sources.scratch import materialize
from scrimlake.sources.store import open_store
from scrimlake.staging.tables import PLAYERS
from scrimlake.staging.views import Staging
from scrimlake.vocabulary import PROFILE_METRICS

PLAYER_STYLES = "player_styles"
STYLE_SUMMARY = "style_summary"

_SPLIT_KEY = ("season", "split")
_SEED = 7
_MAX_ITERATIONS = 40
# K-means has converged when no centroid moves by more than this many standard deviations.
_TOLERANCE = 0.01


def _read_complete_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(
        Staging(spark, data_dir).read(PLAYERS, *PLAYERS.key, *PROFILE_METRICS).dropna()
    )


def _scaling_stats() -> Column:
    """Aggregate each metric's mean and standard deviation. The deviation is null for a constant metric.

    Both are divided by a scale factor, `unit`, which is 1 unless squaring an extreme outlier could overflow.
    """

    def metric_stats(name: str) -> Column:
        metric = F.col(name)

        def scaled_stats(unit: float) -> Column:
            stddev = F.when(F.min(metric) < F.max(metric), F.stddev_pop(metric / unit))
            return named_struct(
                unit=F.lit(unit), mean=F.avg(metric / unit), deviation=stddev
            )

        return F.when(F.max(F.abs(metric)) < 1e100, scaled_stats(1.0)).otherwise(
            scaled_stats(1e200)
        )

    return F.array(*map(metric_stats, PROFILE_METRICS))


def _z_scores() -> Column:
    """Return the row's metrics as an array of z-scores, using the statistics in the `scales` column."""

    def z_score(metric: Column, stats: Column) -> Column:
        return F.coalesce(
            F.try_divide(metric / stats.unit - stats.mean, stats.deviation), F.lit(0.0)
        )

    return F.zip_with(F.array(*PROFILE_METRICS), "scales", z_score)


@job
def similar_players(
    spark: SparkSession,
    data_dir: str,
    neighbours: int = 5,
    block_points: int = BLOCK_POINTS,
    curves: int = NUM_CURVES,
) -> DataFrame:
    """Find each player's nearest neighbours in the same season and split, for comparison or scouting.

    Distances use the eight profile metrics, standardised within the split, so players missing a metric
    are excluded. The search is approximate: a player is only compared with the `block_points` nearby points
    on each of the `curves`, so a few true neighbours may be missed. Reported distances are always exact.
    """
    profiles = _read_complete_profiles(spark, data_dir)
    profiles_with_stats = lookup(
        profiles,
        profiles.groupBy(*_SPLIT_KEY).agg(_scaling_stats().alias("scales")),
        _SPLIT_KEY,
    )
    points = materialize(
        profiles_with_stats.select(*PLAYERS.key, _z_scores().alias("vector"))
    )
    return find_nearest_neighbours(
        points, _SPLIT_KEY, "player_name", neighbours, block_points, curves
    )


def _assign_style_clusters(
    points: DataFrame, styles: int, partitions: int
) -> DataFrame:
    """Run k-means on `vector` and add each row's cluster ID as `style_no`."""
    if points.isEmpty():
        return points.withColumn("style_no", F.lit(0))
    points = points.withColumn("features", array_to_vector(F.col("vector")))
    # Initial centroids are sampled per partition, so reproducibility requires deterministic partitioning and row order.
    train_df = points.repartition(partitions, *PLAYERS.key).sortWithinPartitions(
        *PLAYERS.key
    )
    k_means = KMeans(
        k=styles,
        seed=_SEED,
        maxIter=_MAX_ITERATIONS,
        tol=_TOLERANCE,
        predictionCol="style_no",
    )
    return k_means.fit(train_df).transform(points).drop("features")


@job
def player_style_clusters(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    styles: int = 5,
    partitions: int = 4,
) -> DataFrame:
    """Cluster player seasons into play styles with k-means, and save each cluster's size and mean metrics.

    The eight profile metrics are standardised first, and seasons missing a metric are excluded.
    `distance` is the distance from a player season to its cluster centroid. Initial centroids are sampled
    per partition, so the clusters depend on `partitions` but not on any Spark session setting.
    """
    profiles = _read_complete_profiles(spark, data_dir)
    profiles_with_stats = profiles.withColumn(
        "scales", profiles.agg(_scaling_stats()).scalar()
    )
    points = profiles_with_stats.select(*profiles.columns, _z_scores().alias("vector"))
    assignments = materialize(_assign_style_clusters(points, styles, partitions))

    dimensions = range(len(PROFILE_METRICS))
    summary = assignments.groupBy("style_no").agg(
        F.count("*").alias("player_seasons"),
        *(F.avg(name).alias(name) for name in PROFILE_METRICS),
        F.array(*(F.avg(F.get("vector", dim)) for dim in dimensions)).alias("centre"),
    )
    store = open_store(spark, warehouse)
    store.write(STYLE_SUMMARY, summary)
    with_centroids = lookup(
        assignments, store.read(STYLE_SUMMARY).select("style_no", "centre"), "style_no"
    )
    squared_distance = sum(
        (F.get("vector", dim) - F.get("centre", dim)) ** 2 for dim in dimensions
    )
    return store.save(
        PLAYER_STYLES,
        with_centroids.select(
            *PLAYERS.key, "style_no", F.sqrt(squared_distance).alias("distance")
        ),
    )

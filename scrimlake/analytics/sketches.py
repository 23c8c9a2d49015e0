"""Approximate champion statistics using mergeable sketches. Each task shuffles a few kilobytes per group."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scrimlake.functions.expressions import alias_columns, named_struct
from scrimlake.functions.text import is_non_empty
from scrimlake.functions.values import utc_date
from scrimlake.registry import job
from scrimlake.sources.inputs import read_input
from scrimlake.staging.tables import LINES
from scrimlake.staging.views import Staging

# 2^13 HyperLogLog buckets give a standard error of about 1.2%.
_SKETCH_LG_K = 13
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000
_QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}
_BENCHMARK_METRICS = ("kills", "deaths", "assists", "cs", "gold_earned", "damage_dealt")


def _hash_sketch_input(column: str) -> Column:
    """Hash non-null strings for a sketch. Hashes are more compact, and the sketch would otherwise ignore ''."""
    return F.when(F.col(column).isNotNull(), F.xxhash64(column))


@job
def approx_champion_players(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate distinct players and games for each champion, per crawl year and overall ('all').

    The counts are HyperLogLog estimates with a standard error near 1%. Duplicates from repeated crawls
    don't affect them, so the archive is read without merging.
    """
    hashed_columns = {
        "players": _hash_sketch_input("player_name"),
        "games": _hash_sketch_input("game_url"),
    }
    return (
        read_input(spark, input_dir, LINES.archive)
        .filter(is_non_empty("champion"))
        .select(
            "champion",
            F.year(utc_date("scraped_at")).alias("year"),
            *alias_columns(**hashed_columns)
        )
        .groupBy("champion", "year")
        .agg(
            *(
                F.hll_sketch_agg(name, _SKETCH_LG_K).alias(name)
                for name in hashed_columns
            )
        )
        .withColumn(
            "period_name",
            F.explode(F.array(F.col("year").cast("string"), F.lit("all"))),
        )
        .groupBy("champion", "period_name")
        .agg(
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in hashed_columns
            )
        )
    )


@job
def approx_stat_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of per-game metrics for each champion, as player benchmarks.

    Each quantile is an observed value whose rank is within about 0.1% of the true rank.
    `value_count` is exact.
    """

    def summarize_metric(metric: str) -> Column:
        quantiles = F.percentile_approx(
            metric, list(_QUANTILES.values()), _QUANTILE_ACCURACY
        )
        return named_struct(
            stat_name=F.lit(metric), value_count=F.count(metric), quantiles=quantiles
        )

    lines = (
        Staging(spark, data_dir)
        .read(LINES, "champion", *_BENCHMARK_METRICS)
        .filter(is_non_empty("champion"))
    )
    return (
        lines.groupBy("champion")
        .agg(F.array(*map(summarize_metric, _BENCHMARK_METRICS)).alias("summaries"))
        .select("champion", F.inline("summaries"))
        .filter(F.col("value_count") > 0)
        .withColumns(
            {name: F.get("quantiles", index) for index, name in enumerate(_QUANTILES)}
        )
        .drop("quantiles")
    )

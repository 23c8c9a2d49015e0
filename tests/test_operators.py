import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from scrimlake.operators import neighbours, ordering
from scrimlake.operators.graph import connected_components
from scrimlake.operators.itemsets import find_frequent_itemsets
from scrimlake.operators.joins import lookup
from tests.support import assert_same_rows, tuples


@pytest.fixture
def skewed(spark):
    """Return a DataFrame with a pseudorandom sort key and half of its rows in one group."""
    return spark.range(600).select(
        F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id") % 41).alias("group"),
        F.xxhash64("id").alias("time"),
        F.nullif(F.pmod(F.hash("id"), F.lit(3)), F.lit(2)).alias("value"),
    )


def test_with_position_assigns_global_row_numbers(cluster_like):
    df = cluster_like.range(5000).select(F.xxhash64("id").alias("time"))
    numbered_rows = tuples(ordering.with_position(df, ["time"]))
    assert [position for _, position in numbered_rows] == list(range(5000))


@pytest.mark.parametrize("block_rows", [1, 2, 7, 1000])
def test_blockwise_windows_match_native_windows(skewed, monkeypatch, block_rows):
    monkeypatch.setattr(ordering, "BLOCK_ROWS", block_rows)
    value = F.col("value")
    group_window = Window.partitionBy("group").orderBy("time")

    def build_bounded_columns(window):
        return {
            "recent": F.sum(value).over(window.rowsBetween(-3, 0)),
            "ahead": F.lead("time", 3).over(window),
        }

    result_df = ordering.with_bounded_window_columns(
        ordering.with_position(skewed, ["group", "time"]),
        ["group"],
        3,
        build_bounded_columns,
    )
    result_df = ordering.with_running_aggregates(
        result_df,
        ["group"],
        total=(F.sum, value),
        least=(F.min, value),
        most=(F.max, value),
    )
    running_aggs = {
        "total": F.sum(value).over(group_window),
        "least": F.min(value).over(group_window),
        "most": F.max(value).over(group_window),
    }
    assert_same_rows(
        result_df.drop("position"),
        skewed.withColumns(build_bounded_columns(group_window) | running_aggs),
    )


def test_lookup_enables_aqe_skew_join_unlike_plain_join(cluster_like):
    cluster_like.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    cluster_like.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    skewed_key = F.when(F.col("id") % 3 > 0, 0).otherwise(F.col("id"))
    df = cluster_like.range(60_000, numPartitions=12).withColumn("key", skewed_key)
    lookup_df = df.groupBy("key").count()

    def uses_skew_join(joined_df):
        assert len(joined_df.collect()) == 60_000
        return "skew=true" in joined_df._jdf.queryExecution().executedPlan().toString()

    assert uses_skew_join(lookup(df, lookup_df, "key"))
    assert not uses_skew_join(df.join(lookup_df, "key", "left"))


def test_connected_components_handles_chain_ring_and_star_graphs(spark):
    nodes = random.Random(1).sample(range(10_000), 2500)
    chain = nodes[:1500]
    ring = nodes[1500:2000]
    star = nodes[2000:]
    edges = [
        *zip(chain, chain[1:]),
        *zip(ring, ring[1:] + ring[:1]),
        *((star[0], leaf) for leaf in star[1:]),
    ]
    components_df = connected_components(
        spark.createDataFrame(edges * 2, "a int, b int")
    )
    assert tuples(components_df) == sorted(
        (node, min(group)) for group in (chain, ring, star) for node in group
    )


def test_frequent_itemsets_match_brute_force_with_oversized_basket(spark):
    rng = random.Random(2)
    baskets = [sorted(rng.sample(range(12), rng.randint(0, 7))) for _ in range(150)]
    counts = Counter(
        subset
        for basket in [*baskets, range(12)]
        for size in range(1, 5)
        for subset in combinations(basket, size)
    )
    df = spark.createDataFrame(
        [(basket,) for basket in [*baskets, list(range(2000))]], "items array<int>"
    )
    assert tuples(find_frequent_itemsets(df, 6, 4)) == sorted(
        (list(items), n) for items, n in counts.items() if n >= 6
    )


def collect_neighbours(spark, points):
    rows = [
        ("all", f"{index:06d}", point) for index, point in enumerate(points.tolist())
    ]
    points_df = spark.createDataFrame(
        rows, "league string, name string, vector array<double>"
    )
    neighbours_df = neighbours.find_nearest_neighbours(points_df, ["league"], "name", 5)
    return tuples(neighbours_df, "name", "neighbour_no", "neighbour", "distance")


def compute_neighbour_recall(spark, points):
    results = collect_neighbours(spark, points)
    assert len(results) == 5 * len(points)
    hits = []
    for index in range(0, len(points), 40):
        distances = np.linalg.norm(points - points[index], axis=1)
        for _, _, neighbour, distance in results[5 * index : 5 * index + 5]:
            assert int(neighbour) != index and distance == pytest.approx(
                distances[int(neighbour)]
            )
            hits.append(distance <= np.partition(distances, 5)[5] + 1e-9)
    return np.mean(hits)


def test_neighbour_recall_meets_threshold_across_blocks(spark):
    points = np.random.default_rng(3).normal(size=(40 * neighbours.BLOCK_POINTS, 8))
    assert compute_neighbour_recall(spark, points) >= 0.95


def test_neighbour_recall_meets_threshold_for_dense_cluster_spanning_blocks(spark):
    points = np.random.default_rng(4).normal(size=(6 * neighbours.BLOCK_POINTS, 8))
    points[100:] *= 1e-5
    assert compute_neighbour_recall(spark, points) >= 0.95


def test_identical_points_spanning_blocks_get_five_distinct_neighbours(spark):
    results = collect_neighbours(spark, np.zeros((2 * neighbours.BLOCK_POINTS + 1, 8)))
    assert len(
        {(name, neighbour) for name, _, neighbour, _ in results if name != neighbour}
    ) == len(results)
    assert len(results) == 5 * (2 * neighbours.BLOCK_POINTS + 1)

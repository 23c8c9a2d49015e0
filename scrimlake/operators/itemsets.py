"""Level-wise frequent itemset mining, based on Apriori (Agrawal and Srikant, 1994)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scrimlake.operators.joins import lookup, union_by_name
from scrimlake.sources.scratch import materialize


def find_frequent_itemsets(
    baskets: DataFrame, min_support: int, max_size: int, *aggregates: Column
) -> DataFrame:
    """Find all itemsets of up to `max_size` items that appear in at least `min_support` baskets.

    `baskets` must have a sorted, deduplicated `items` array. The result contains `itemset`, `support`
    and the `aggregates` over the baskets containing each itemset. Only frequent itemsets are
    extended, which avoids enumerating every subset of a basket. Only counts are shuffled,
    provided the frequent itemsets are few enough for Spark to broadcast.
    """
    prefixes = baskets.withColumns(
        {"itemset": F.slice("items", 1, 0), "rest": F.col("items")}
    ).drop("items")
    levels = []
    for _ in range(max_size):
        candidates = prefixes.select(
            "*", F.posexplode("rest").alias("_at", "_item")
        ).withColumns(
            {
                "itemset": F.array_append("itemset", F.col("_item")),
                "rest": F.slice("rest", F.col("_at") + 2, F.size("rest")),
            }
        )
        support_counts = candidates.groupBy("itemset").agg(
            F.count("*").alias("support"), *aggregates
        )
        levels.append(
            materialize(support_counts.filter(F.col("support") >= min_support))
        )
        if levels[-1].isEmpty():
            break
        extensible = candidates.drop("_at", "_item").filter(F.size("rest") > 0)
        prefixes = lookup(
            extensible, levels[-1].select("itemset"), "itemset", "left_semi"
        )
    return union_by_name(levels)

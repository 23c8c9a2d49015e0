"""Sample a training mix with target token proportions by domain, language and source.

The levels form a tree with documents at the leaves. The token budget is allocated top-down by
weight. A node's shortfall is redistributed to its siblings first, and only moves up the tree once
they are all at capacity. Each leaf then samples its documents epoch by epoch, using a different
seeded order for each epoch, until it reaches its budget.

Implemented entirely with DataFrame expressions, without sorting or collecting a leaf's documents.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scrimlake.functions.expressions import alias_columns
from scrimlake.llm.corpus import (
    DOC_KEY,
    WORD_PATTERN,
    document_key,
    pack_rows,
    unpack_rows,
)
from scrimlake.operators.joins import lookup
from scrimlake.sources.scratch import materialize

# Radix selection finds each leaf's 64-bit cutoff hash in three passes: the top 8 bits, the next 12, then the rest.
_RADIX_SHIFTS = (56, 44, 0)


@dataclass(frozen=True)
class MixLevel:
    """One level of the mix hierarchy: a grouping column and node weights relative to their siblings.

    Weights are looked up by full path, such as `web/en`, falling back to the node name. Null names
    are treated as ''. Nodes with weight 0 are excluded.
    """

    column: str
    weights: Mapping[str, float] = field(default_factory=dict)
    default_weight: float = 1.0

    def __post_init__(self) -> None:
        if not all(
            0 <= weight < float("inf")
            for weight in (*self.weights.values(), self.default_weight)
        ):
            raise ValueError("weights must be finite and not negative")

    def weight(self, path: Column) -> Column:
        weight_map = F.create_map(
            *(
                F.lit(item)
                for name, weight in self.weights.items()
                for item in (name, float(weight))
            )
        )
        weight_map = weight_map.cast("map<string, double>")
        keys = (F.array_join(path, "/"), F.element_at(path, -1))
        return F.coalesce(
            *(F.try_element_at(weight_map, key) for key in keys),
            F.lit(float(self.default_weight))
        )


@dataclass(frozen=True)
class MixConfig:
    """Configuration for a training mix.

    The budget is `tokens` if set, otherwise `corpus_share` times the corpus token count.
    Each leaf is sampled for at most `max_epochs` epochs.
    """

    levels: Sequence[MixLevel]
    tokens: int | None = None
    corpus_share: float = 1.0
    max_epochs: float = 1.0
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            not self.levels
            or min(self.tokens or 0, self.corpus_share, self.max_epochs) < 0
        ):
            raise ValueError(
                "a recipe needs a level, and its amounts may not be negative"
            )


def mix(docs: DataFrame, config: MixConfig, tokens: Column | None = None) -> DataFrame:
    """Return one row each time a document is sampled, with its one-based `epoch` and `n_tokens`.

    `tokens` is the per-document token count and defaults to the word count. Documents are sampled until
    their leaf's budget is reached, so a leaf exceeds its budget by less than one document.
    If the corpus cannot fill the budget, all available data is returned.

    Documents with no tokens, such as null or empty texts, are never sampled. Rows with the same id and text
    each count towards the budget and are sampled together. The result does not depend on partitioning.
    """
    token_count = (
        F.regexp_count("text", F.lit(WORD_PATTERN)) if tokens is None else tokens
    )
    sampling_columns = {
        "path": F.array(
            *(
                F.coalesce(F.col(level.column).cast("string"), F.lit(""))
                for level in config.levels
            )
        ),
        "n_tokens": F.greatest(token_count.cast("bigint"), F.lit(0)),
        **document_key(),
    }
    doc_sizes = materialize(docs.select(*alias_columns(**sampling_columns))).filter(
        F.col("n_tokens") > 0
    )
    leaves = materialize(
        doc_sizes.groupBy("path").agg(F.sum("n_tokens").alias("tokens"))
    )
    epoch_columns = alias_columns(
        full_epochs=F.expr("budget div tokens"),
        wanted=F.col("budget") % F.col("tokens"),
    )
    plan = materialize(
        compute_leaf_budgets(leaves, config).select("path", *epoch_columns)
    )

    sample_hash = F.xxhash64(F.lit(config.seed), F.col("full_epochs") + 1, *DOC_KEY)
    plan = materialize(
        plan.join(
            _find_sampling_cutoffs(doc_sizes, plan, sample_hash), "path", "left"
        ).drop("wanted")
    )
    n_epochs = F.col("full_epochs") + F.coalesce(
        (sample_hash <= F.col("last_draw")).cast("int"), F.lit(0)
    )
    epochs = F.when(
        (F.col("n_tokens") > 0) & (n_epochs > 0),
        F.sequence(F.lit(1), n_epochs.cast("int")),
    )
    sampled = lookup(pack_rows(docs, **sampling_columns), plan, "path").withColumn(
        "epoch", F.explode(epochs)
    )
    return unpack_rows(sampled, epoch="epoch", n_tokens="n_tokens")


def compute_leaf_budgets(leaves: DataFrame, config: MixConfig) -> DataFrame:
    """Add an integer token `budget` to each leaf, given its `path` and `tokens` columns."""
    path = F.col("path")
    weights = [
        level.weight(F.slice(path, 1, depth))
        for depth, level in enumerate(config.levels, 1)
    ]
    is_included = reduce(and_, (weight > 0 for weight in weights))
    capacity = F.sum(
        F.when(is_included, F.floor(F.col("tokens") * config.max_epochs))
    ).alias("supply")

    total = (
        F.round(F.sum("tokens") * config.corpus_share)
        if config.tokens is None
        else F.max(F.lit(config.tokens))
    )
    nodes = leaves.groupBy(F.slice(path, 1, 0).alias("path")).agg(
        total.cast("bigint").alias("budget")
    )
    for depth, level in enumerate(config.levels, 1):
        children = (
            leaves.groupBy(F.slice(path, 1, depth).alias("path"))
            .agg(capacity)
            .filter(F.col("supply") > 0)
        )
        children = children.select(
            "*",
            *alias_columns(
                parent=F.slice(path, 1, depth - 1), weight=level.weight(path)
            )
        )
        nodes = _allocate_budget(
            children.join(nodes.withColumnRenamed("path", "parent"), "parent")
        )
    return leaves.join(nodes, "path", "left").fillna({"budget": 0})


def _allocate_budget(children: DataFrame) -> DataFrame:
    """Allocate each parent's budget by weighted water-filling: each child gets `min(supply, weight * level)`.

    Children saturate in order of `supply / weight`. Each child's candidate level assumes that all earlier
    siblings are saturated. It never exceeds the true shared level and is exact for the first unsaturated child.
    """
    sibling_window = Window.partitionBy("parent")
    asc_window = sibling_window.orderBy(F.col("supply") / F.col("weight"), "path")
    desc_window = sibling_window.orderBy(
        (F.col("supply") / F.col("weight")).desc(), F.desc("path")
    )
    remaining_budget = (
        F.col("budget") - F.sum("supply").over(asc_window) + F.col("supply")
    )
    levels = children.withColumn(
        "level", remaining_budget / F.sum("weight").over(desc_window)
    )
    shares = levels.withColumn(
        "share",
        F.least(F.col("supply"), F.col("weight") * F.max("level").over(sibling_window)),
    )
    # Round the running total so that the integer budgets sum to the parent's budget.
    totals = shares.withColumn(
        "so_far", F.round(F.sum("share").over(asc_window)).cast("bigint")
    )
    return totals.select(
        "path",
        (F.col("so_far") - F.lag("so_far", 1, 0).over(asc_window)).alias("budget"),
    )


def _find_sampling_cutoffs(
    doc_sizes: DataFrame, plan: DataFrame, sample_hash: Column
) -> DataFrame:
    """Find `last_draw` for each leaf with a partial epoch: the hash at which cumulative tokens reach `wanted`.

    Uses radix selection. Each pass sums tokens per hash-prefix bucket and keeps only the bucket
    in which the running total, in hash order, reaches the target.
    """
    partial_leaves = plan.filter(F.col("wanted") > 0)
    in_bucket = F.lit(True)
    for shift in _RADIX_SHIFTS:
        bucket = F.shiftright(sample_hash, shift)
        candidates = lookup(doc_sizes, partial_leaves, "path", "inner").filter(
            in_bucket
        )
        buckets = candidates.groupBy(
            "path", "full_epochs", "wanted", bucket.alias("band")
        ).agg(F.sum("n_tokens").alias("tokens"))
        preceding_tokens = F.sum("tokens").over(
            Window.partitionBy("path").orderBy("band")
        ) - F.col("tokens")
        buckets = buckets.withColumn("wanted", F.col("wanted") - preceding_tokens)
        partial_leaves = materialize(
            buckets.filter(F.col("wanted").between(1, F.col("tokens"))).drop("tokens")
        )
        in_bucket = bucket == F.col("band")
    return partial_leaves.select("path", F.col("band").alias("last_draw"))

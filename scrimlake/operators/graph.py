"""Connected components by star contraction (Kiveris et al., "Connected Components in MapReduce and Beyond")."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scrimlake.functions.expressions import alias_columns, named_struct
from scrimlake.operators.joins import lookup
from scrimlake.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` and its `component`, given a two-column edge DataFrame without self-loops.

    A component is identified by its smallest node. The iteration count grows with the logarithm of
    the component's size, not with its diameter, and a node's neighbours are never
    collected in a single task.
    """
    graph = materialize(
        edges.select(
            *alias_columns(high=F.greatest(*edges.columns), low=F.least(*edges.columns))
        ).distinct()
    )
    while not _is_star_forest(graph):
        graph = materialize(_small_star(materialize(_large_star(graph))))
    assignments = F.array(
        named_struct(node="high", component="low"),
        named_struct(node="low", component="low"),
    )
    return graph.select(F.inline(assignments)).distinct()


def _find_min_neighbours(edges: DataFrame, node_alias: str) -> DataFrame:
    return edges.groupBy(F.col("high").alias(node_alias)).agg(
        F.min("low").alias("smallest")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    edges_with_min = lookup(edges, _find_min_neighbours(edges, "low"), "low")
    return edges_with_min.select(
        "high", F.coalesce("smallest", "low").alias("low")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node and its smaller neighbours to the smallest of those neighbours."""
    edges_with_min = lookup(edges, _find_min_neighbours(edges, "high"), "high")
    high = F.when(F.col("low") == F.col("smallest"), F.col("high")).otherwise(
        F.col("low")
    )
    return edges_with_min.select(*alias_columns(high=high, low="smallest")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.unpivot([], ["high", "low"], "end", "node")
    is_unconverged = F.bool_or(F.col("end") == "high") & (F.count("*") > 1)
    return (
        endpoints.groupBy("node")
        .agg(is_unconverged.alias("unsettled"))
        .filter("unsettled")
        .isEmpty()
    )

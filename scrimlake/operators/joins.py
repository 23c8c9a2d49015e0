"""Joins and unions."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scrimlake.operators.partitions import repartition_by_key

KEY_HASH = "_key_hash"


def key_hash(key: Sequence[str]) -> Column:
    """Return a 64-bit hash of the key columns, aliased as KEY_HASH. Collisions are possible."""
    return F.xxhash64(*key).alias(KEY_HASH)


def lookup(
    df: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a potentially skewed DataFrame to a lookup table with one row per key.

    Adaptive query execution splits a skewed join only if both sides come directly from a shuffle and
    nothing downstream relies on its partitioning. A table that was just aggregated by the join key
    does not qualify, so a hot key would stay in one task. Adding the key's hash to the join keys
    satisfies both conditions. It also provides a selective sort prefix for keys such as URLs, which
    share their leading characters. Spark can still broadcast a small lookup table.

    The join keys must have the same types on both sides.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    hash_col = key_hash(join_keys)
    return (
        df.select("*", hash_col)
        .join(lookup_df.select("*", hash_col), [KEY_HASH, *join_keys], how)
        .drop(KEY_HASH)
    )


def lookup_in_order(
    df: DataFrame, key: Sequence[str], row_count: int, **tables: DataFrame
) -> DataFrame:
    """Add one struct column per lookup table, matched on the first key column and null if unmatched.

    `row_count` is the approximate size of `df`. A single shuffle covers all tables and leaves the rows
    clustered by key, which must not contain nulls. Unlike in `lookup`, all rows with the same join key
    stay in one task, so use this only for small groups such as games.
    """
    partitioned_df = repartition_by_key(
        union_by_name([df, union_lookup_tables(key[0], tables)]),
        key[:1],
        row_count,
        in_order=True,
    )
    return forward_fill(partitioned_df, key[:1], key[1:], tables).filter(
        F.isnotnull(key[1])
    )


def union_lookup_tables(on: str, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union the tables, keeping the join key `on` and packing the other columns into a struct named after each table."""
    return union_by_name(
        table.select(on, F.struct(*table.drop(on).columns).alias(name))
        for name, table in tables.items()
    )


def forward_fill(
    df: DataFrame, group: Sequence[str], order: Sequence[str], columns: Iterable[str]
) -> DataFrame:
    """Forward-fill each column with its group's first non-null value. Lookup rows are null in `order`, so they sort first."""
    running_window = (
        Window.partitionBy(*group)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return df.withColumns(
        {name: F.first(name, ignorenulls=True).over(running_window) for name in columns}
    )


def disable_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join to prevent a broadcast. Spark uses the on-disk size, which can be far below the in-memory size."""
    return df.hint("merge")


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)

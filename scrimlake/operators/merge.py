"""Merge records by key, within a DataFrame or into a stored table.

Each file of a stored table covers a key range. A batch therefore reads only the files that
may contain its keys, and rewrites only those with changed rows.
"""

from collections.abc import Callable, Sequence
from posixpath import dirname
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scrimlake.operators.joins import KEY_HASH, key_hash, lookup, disable_broadcast
from scrimlake.operators.partitions import repartition_by_key
from scrimlake.session import kept_once_computed
from scrimlake.sources.store import FILE, Store

# A table's newest folders are compacted into one when this many of them are all small.
_COMPACTION_FOLDER_THRESHOLD = 16
_SMALL_FOLDER_BYTES = 128 << 20
# Rewritten files with at most this many rows in total are reclustered with the changed rows to limit the file count.
_RECLUSTER_ROW_THRESHOLD = 100_000
# A batch's keys are broadcast only as a Bloom filter of at most this many rows, each holding eight 64-bit words.
BROADCAST_ROWS = 250_000
_FILTER_WORDS = 8
_KEYS_PER_FILTER_ROW = 32


def aggregate_by(rows: DataFrame, key: Sequence[str], *aggregates: Column) -> DataFrame:
    """Run groupBy(key).agg(...) for string or struct aggregates, for which Spark uses sort-based aggregation.

    Grouping by the key's hash first lets the sort compare a numeric prefix instead of
    long keys that share their leading characters.
    """
    return rows.groupBy(key_hash(key), *key).agg(*aggregates).drop(KEY_HASH)


class ColumnPick(NamedTuple):
    """Columns taken together from the row with the lowest (F.min) or highest (F.max) `stamp`, an ordering struct column."""

    choose: Callable[[Column], Column]
    stamp: str
    columns: Sequence[str]


def fold(
    rows: DataFrame,
    key: Sequence[str],
    picks: Sequence[ColumnPick],
    in_order: bool = False,
) -> DataFrame:
    """Deduplicate to one row per key, as if the rows were upserted one by one; nulls in the selected row are preserved.

    The ordering columns are retained, so the result can be merged again with more rows. The result is
    independent of batching, row order and duplicates, and hot keys are partially aggregated
    before the shuffle. Input that is already partitioned by the key needs no shuffle.
    With `in_order`, each task sorts by the key itself instead of its hash.
    """
    if not picks:
        return rows.select(*key).distinct()
    aggregates, select_exprs = [], []
    for agg_func, order_col, columns in picks:
        # A flat struct is cheaper to compare, copy and shuffle than one with a nested ordering struct.
        aggregates.append(
            agg_func(F.struct(f"{order_col}.*", *columns)).alias(order_col)
        )
        order_fields = ", ".join(
            f"{order_col}.{field}" for field in rows.schema[order_col].dataType.names
        )
        select_exprs += [
            f"struct({order_fields}) AS {order_col}",
            *(f"{order_col}.{column}" for column in columns),
        ]
    aggregated_df = (
        rows.groupBy(*key).agg(*aggregates)
        if in_order
        else aggregate_by(rows, key, *aggregates)
    )
    return aggregated_df.selectExpr(*key, *select_exprs)


def cluster_by_key(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Range-partition and sort rows so that each output file holds one sorted key range."""
    return rows.repartitionByRange(*key).sortWithinPartitions(*key)


def split_by_bloom_filter(
    rows: DataFrame, wanted: DataFrame, key_count: int
) -> tuple[DataFrame, DataFrame]:
    """Split `rows`, without shuffling them, into possible matches and definite non-matches for the `key_count` keys in `wanted`.

    The first DataFrame contains every match plus some false positives. The false positive rate is under 1%
    for up to eight million keys. Beyond that the rate grows, while the filter size on the driver stays capped.
    """
    empty_df = rows.filter(F.lit(False))
    if not key_count:
        return empty_df, rows
    if BROADCAST_ROWS <= 0:
        return rows, empty_df
    hash_col = key_hash(wanted.columns)
    block_id = F.pmod(
        F.xxhash64(KEY_HASH),
        F.lit(min(key_count // _KEYS_PER_FILTER_ROW + 1, BROADCAST_ROWS)),
    )
    masks = {
        f"_word{i}": f"shiftleft(1L, int(shiftright({KEY_HASH}, {6 * i}) & 63))"
        for i in range(_FILTER_WORDS)
    }
    words = (F.expr(f"bit_or({mask}) AS {word}") for word, mask in masks.items())
    bloom_df = F.broadcast(
        wanted.select(hash_col).groupBy(block_id.alias("_block")).agg(*words)
    )
    might_match = (block_id == F.col("_block")) & F.expr(
        " AND ".join(f"({word} & {mask}) != 0" for word, mask in masks.items())
    )
    candidates_df, unmatched_df = (
        rows.select("*", hash_col).join(bloom_df, might_match, how)
        for how in ("left_semi", "left_anti")
    )
    return candidates_df.drop(KEY_HASH), unmatched_df.drop(KEY_HASH)


def read_matching_rows(
    store: Store, name: str, wanted: DataFrame, exact: bool = True
) -> DataFrame:
    """Read the stored rows that match a row of `wanted` on all its columns, including their FILE column.

    A range filter on the first column is pushed down to the scan to skip files outside it. Only the
    candidates from `split_by_bloom_filter` are shuffled. With `exact=False`, the result may include
    the filter's false positives. `wanted` is evaluated several times.
    """
    key = wanted.columns
    key_count, min_key, max_key = wanted.agg(
        F.count("*"), F.min(key[0]), F.max(key[0])
    ).first()
    stored_df = store.read_with_files(name).filter(
        F.col(key[0]).between(min_key, max_key)
    )
    candidates_df, _ = split_by_bloom_filter(stored_df, wanted, key_count)
    if not exact and key_count <= BROADCAST_ROWS * _KEYS_PER_FILTER_ROW:
        return candidates_df
    keys_df = repartition_by_key(wanted, key, key_count).distinct()
    return lookup(candidates_df, disable_broadcast(keys_df), key, "left_semi").select(
        *stored_df.columns
    )


def upsert(
    store: Store,
    name: str,
    rows: DataFrame,
    key: Sequence[str],
    combine: Callable[[DataFrame], DataFrame],
) -> None:
    """Upsert rows into a stored table, creating it if missing; `combine` must return one row per key.

    The leading key column should span a narrow range within a batch. Unchanged rows trigger
    no writes. `rows` is evaluated several times, so it should be cached.
    """
    if not store.has(name):
        store.append(name, cluster_by_key(combine(rows), key))
        return
    with kept_once_computed(
        read_matching_rows(store, name, rows.select(*key), exact=False)
    ) as stored_df:
        merged_df = combine(stored_df.drop(FILE).unionByName(rows))
        row_struct = F.struct(*merged_df.columns)
        joined_df = lookup(
            merged_df,
            disable_broadcast(
                stored_df.select(*key, FILE, row_struct.alias("_before"))
            ),
            key,
        )
        with kept_once_computed(
            joined_df.filter(~row_struct.eqNullSafe(F.col("_before"))).drop("_before")
        ) as changed_df:
            replace_rows(
                store,
                name,
                key,
                leaving=changed_df.dropna(subset=FILE),
                coming=changed_df,
            )


def replace_rows(
    store: Store, name: str, key: Sequence[str], leaving: DataFrame, coming: DataFrame
) -> None:
    """Delete the `leaving` rows, identified by key and FILE, from a stored table and insert the `coming` rows.

    Apart from compaction, only files with deleted rows are rewritten. If they hold few rows, the remaining rows
    are reclustered with the inserts. Otherwise unaffected rows are copied as is, so little beyond the changes is shuffled.
    """
    # One row per affected file, plus a row with a null file if there are any inserts.
    file_counts = (
        leaving.select(FILE)
        .union(coming.select(F.lit(None)))
        .groupBy(FILE)
        .count()
        .collect()
    )
    if not file_counts:
        return
    folders = _select_folders_to_compact(store, name)
    files = [file for file, _ in file_counts if file and dirname(file) not in folders]
    columns = store.schema(name).names
    delete_keys_df = leaving.select(*key)
    compaction_df = store.read(name, folders)
    candidates_df = store.read(name, files)
    if files and candidates_df.count() > _RECLUSTER_ROW_THRESHOLD:
        candidates_df, unchanged_df = split_by_bloom_filter(
            candidates_df,
            delete_keys_df,
            sum(count for file, count in file_counts if file),
        )
        store.append(name, unchanged_df, copied_from=files)
    retained_df = lookup(
        compaction_df.union(candidates_df),
        disable_broadcast(delete_keys_df),
        key,
        "left_anti",
    )
    rows = cluster_by_key(
        retained_df.select(*columns).union(coming.select(*columns)), key
    )
    store.append(name, rows, replacing=[*folders, *files])


def insert_missing(
    store: Store, name: str, rows: DataFrame, key: Sequence[str]
) -> None:
    """Insert rows whose key is not yet stored, leaving existing rows unchanged; `rows` must be unique by key.

    A direct anti-join would shuffle all stored keys, so they are first pruned to possible
    matches with a Bloom filter, which requires only a scan.
    """
    if store.has(name):
        keys_df = rows.select(*key)
        existing_keys_df, _ = split_by_bloom_filter(
            store.read(name).select(*key), keys_df, keys_df.count()
        )
        rows = lookup(
            rows, disable_broadcast(existing_keys_df), key, "left_anti"
        ).select(*rows.columns)
    extend(store, name, rows)


def extend(
    store: Store,
    name: str,
    rows: DataFrame,
    combine: Callable[[DataFrame], DataFrame] = lambda rows: rows,
) -> None:
    """Append `combine(rows)` to a stored table, compacting its small folders once enough accumulate."""
    folders = _select_folders_to_compact(store, name)
    if folders:
        rows = store.read(name, folders).unionByName(rows)
    store.append(name, combine(rows), replacing=folders)


def _select_folders_to_compact(store: Store, name: str) -> list[str]:
    """Return the newest folders if compaction is due, skipping older ones that are larger than all later ones combined."""
    if not store.has(name) or len(store.folders(name)) < _COMPACTION_FOLDER_THRESHOLD:
        return []
    sizes = store.sizes(name, newest=_COMPACTION_FOLDER_THRESHOLD)
    if max(sizes) > _SMALL_FOLDER_BYTES:
        return []
    start_index = next(
        (i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])),
        len(sizes) - 1,
    )
    return store.folders(name)[start_index - len(sizes) :]

"""Read the staging tables from a warehouse or directly from the archive."""

from collections.abc import Callable, Iterable
from copy import copy
from functools import cache, partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scrimlake.operators.joins import union_by_name
from scrimlake.operators.merge import read_matching_rows
from scrimlake.sources.scratch import materialize
from scrimlake.sources.store import Store
from scrimlake.staging.tables import STAGING_TABLES, StagingTable


class _TableSource(NamedTuple):
    """A table's rows, a row count function and, if not yet unique by key, a function to merge the requested columns."""

    rows: DataFrame
    size: Callable[[], int]
    merge: Callable[..., DataFrame] | None = None


def _source_from_merged(df: DataFrame) -> _TableSource:
    return _TableSource(df, cache(df.count))


class Staging:
    """Reader for the staging tables in a data directory.

    If the directory is a warehouse, all stored tables are read as of the same commit. If it contains
    the crawler's tables, staging tables are derived from the archive as part of the query plan. Every
    report can therefore run on either kind of directory.
    """

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self.spark = spark
        self._data_dir = data_dir
        self.store = Store(spark, data_dir)
        self._sources: dict[str, _TableSource] = {}

    def read(self, table: StagingTable, *columns: str) -> DataFrame:
        """Return one row per key with the given columns, or all columns by default."""
        columns = columns or table.columns
        df, _, merge = self._source(table)
        return (merge(columns) if merge else df).select(*columns)

    def size(self, table: StagingTable) -> int:
        """Return the table's row count, or its input record count if it has not been merged yet."""
        return self._source(table).size()

    def key_values(self, table: StagingTable, column: str) -> DataFrame:
        """Return the values of a key column, possibly with duplicates. Unlike `read`, this needs no merge."""
        if column not in table.key:
            raise ValueError(f"{column} is not in the key of {table.name}")
        return self._source(table).rows.select(column)

    def merge_once(self, table: StagingTable, *value_columns: str) -> None:
        """Materialize the merged table in scratch space for reuse, optionally limited to its key and `value_columns`."""
        if merge := self._source(table).merge:
            columns = table.key + (value_columns or table.values)
            self._sources[table.name] = _source_from_merged(
                materialize(merge(columns, in_order=table.come_typed).select(*columns))
            )

    def of_games(
        self, games_df: DataFrame, tables: Iterable[StagingTable]
    ) -> "Staging":
        """Return a copy with the given stored tables filtered to the game_url values in `games_df`."""
        filtered_staging = copy(self)
        filtered_staging._sources = {
            table.name: _source_from_merged(
                materialize(
                    read_matching_rows(self.store, table.name, games_df).select(
                        *table.columns
                    )
                )
            )
            for table in tables
        }
        return filtered_staging

    def folders(self, tables: Iterable[StagingTable]) -> dict[str, list[str]]:
        """Return the folders of each stored table in `tables`. Every change adds a folder, so they identify its version."""
        return {
            table.name: self.store.folders(table.name)
            for table in tables
            if self.store.has(table.name)
        }

    def inventory(self) -> DataFrame:
        """Return the row count and distinct name count for each table."""
        return union_by_name(
            self.read(table, table.subject).agg(
                F.lit(table.name).alias("table_name"),
                F.count("*").alias("row_count"),
                F.count_distinct(table.subject).alias("distinct_names"),
            )
            for table in STAGING_TABLES
        )

    def _source(self, table: StagingTable) -> _TableSource:
        if table.name not in self._sources:
            self._sources.setdefault(table.name, self._open(table))
        return self._sources[table.name]

    def _open(self, table: StagingTable) -> _TableSource:
        if self.store.tables():
            return _source_from_merged(self.store.read(table.name))
        records_df = table.archived_records(self.spark, self._data_dir)
        df = table.stamped(records_df)
        count_records = cache(partial(table.archived_count, self.spark, self._data_dir))
        return _TableSource(
            df,
            count_records,
            lambda columns, **kwargs: table.merged_records(
                records_df, count_records(), columns, **kwargs
            ),
        )

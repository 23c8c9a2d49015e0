"""Separate successful fetches from failed ones, and report pages skipped during extraction."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scrimlake.functions.text import is_non_empty
from scrimlake.operators.joins import lookup
from scrimlake.operators.partitions import ensure_min_parallelism
from scrimlake.sources.inputs import read_input
from scrimlake.sources.store import REASON, open_store

# Lineage columns that link each extracted row to its source fetch.
FETCH_COLUMNS = ("page_id", "fetched_at", "url")


def site_pages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read all fetches. If the table is partitioned by `kind`, partition pruning limits each job to its own kind."""
    return read_input(spark, input_dir, "site_pages")


def fetch_failure_reason() -> Column:
    """Return the failure reason (e.g. 'timeout', 'http_404', 'empty'), or null for a successful fetch."""
    status = F.col("http_status")
    return (
        F.when(status.isNull(), "timeout")
        .when(status != 200, F.concat(F.lit("http_"), status))
        .when(~is_non_empty("html"), "empty")
    )


def filter_by_kind(pages: DataFrame, kind: str) -> DataFrame:
    return pages.filter(F.col("kind") == kind)


def filter_successful_fetches(pages: DataFrame, kind: str) -> DataFrame:
    """Return the successful fetches of the given kind; the filter is pushed down to the Parquet scan."""
    return (
        filter_by_kind(pages, kind)
        .filter((F.col("http_status") == 200) & is_non_empty("html"))
        .select(*FETCH_COLUMNS, "html")
    )


def prepare_pages(pages: DataFrame, kind: str) -> DataFrame:
    """Return the successful fetches of the given kind, with enough partitions for parallel parsing."""
    return ensure_min_parallelism(filter_successful_fetches(pages, kind), "page_id")


def prepare_pages_with_failures(pages: DataFrame, kind: str) -> DataFrame:
    """Like `prepare_pages`, but keep failed fetches, with empty HTML and the reason in `failure`.

    This lets a single scan of the HTML serve both the extraction and the report of skipped pages.
    """
    fetches = filter_by_kind(pages, kind).withColumn("failure", fetch_failure_reason())
    html = F.when(F.isnull("failure"), F.col("html")).otherwise("")
    return ensure_min_parallelism(
        fetches.select(*FETCH_COLUMNS, "failure", html.alias("html")), "page_id"
    )


def never_fetched(
    expected_keys: DataFrame, pages: DataFrame, page_key: Column
) -> DataFrame:
    """Return the rows of the single-column `expected_keys` that match no fetch's `page_key`."""
    (join_key,) = expected_keys.columns
    fetched_keys = pages.select(page_key.alias(join_key)).distinct()
    return lookup(expected_keys, fetched_keys, join_key, "left_anti").withColumn(
        REASON, F.lit("never_fetched")
    )


def store_extract(
    spark: SparkSession, warehouse: str | None, table_name: str, df: DataFrame
) -> DataFrame:
    """Write the valid extracted rows and a report of the skipped ones, then return the valid rows."""
    store = open_store(spark, warehouse)
    store.write_sorted_out(table_name, df)
    store.commit()
    return store.read(table_name).drop("fetched_at", "url")

"""Streaming jobs that populate the crawler's fetch queue and monitor its health.

Each job resumes from its checkpoint in the warehouse, reads `files_per_batch` files per micro-batch,
and stops once it has caught up, unless `every` sets a trigger interval to keep it running.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scrimlake.extract.pages import fetch_failure_reason
from scrimlake.functions.expressions import alias_columns
from scrimlake.functions.measures import percent
from scrimlake.functions.text import is_non_empty
from scrimlake.functions.urls import parse_url_list, site_game_id
from scrimlake.operators.merge import insert_missing
from scrimlake.registry import job
from scrimlake.session import cached
from scrimlake.sources.inputs import stream_input
from scrimlake.sources.store import Store
from scrimlake.streaming.runner import run_stream

FETCH_QUEUE = "fetch_queue"
CRAWL_RUNS = "crawl_runs"

# A longer gap between consecutive fetches of the same page kind starts a new run.
_RUN_GAP_SECONDS = 30 * 60


def _enqueue_game_urls(store: Store, matches: DataFrame) -> None:
    urls_df = matches.select(
        F.explode(parse_url_list(F.col("game_urls"))).alias("game_url")
    ).filter(is_non_empty("game_url"))
    with cached(urls_df):
        distinct_urls_df = urls_df.distinct().withColumn(
            "site_game_id", site_game_id("game_url")
        )
        insert_missing(store, FETCH_QUEUE, distinct_urls_df, ["game_url"])


@job
def stream_fetch_queue(
    spark: SparkSession,
    input_dir: str,
    warehouse: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Queue each game URL for the crawler once, when it first appears in a match record.

    All records are processed, including those that staging ignores, so games are still fetched for
    a match that was first listed as unplayed.
    """
    matches_df = stream_input(spark, input_dir, "raw_matches", files_per_batch)
    return run_stream(
        matches_df, warehouse, FETCH_QUEUE, _enqueue_game_urls, every
    ).read(FETCH_QUEUE)


def _aggregate_spans(spans_df: DataFrame, group_column: str) -> DataFrame:
    return (
        spans_df.groupBy("kind", group_column)
        .agg(
            *alias_columns(started_at=F.min("started_at"), ended_at=F.max("ended_at")),
            *alias_columns(fetches=F.sum("fetches"), failures=F.sum("failures")),
        )
        .drop(group_column)
    )


def _merge_runs(store: Store, pages: DataFrame) -> None:
    """Merge the micro-batch's fetches into the stored runs; a late-arriving fetch may connect two runs.

    Fetches in the same `_RUN_GAP_SECONDS` time bucket always share a run. They are pre-aggregated, so the
    window below has at most one row per bucket and per stored run, regardless of the number of fetches.
    """
    fetches_df = pages.select(
        "kind",
        F.floor(F.unix_seconds("fetched_at") / _RUN_GAP_SECONDS).alias("slot"),
        *alias_columns(started_at="fetched_at", ended_at="fetched_at"),
        *alias_columns(
            fetches=F.lit(1), failures=fetch_failure_reason().isNotNull().cast("int")
        ),
    )
    spans_df = _aggregate_spans(fetches_df, "slot")
    if store.has(CRAWL_RUNS):
        spans_df = spans_df.unionByName(
            store.read(CRAWL_RUNS).select(*spans_df.columns)
        )
    window = Window.partitionBy("kind").orderBy("started_at")
    max_previous_end = F.max(F.unix_micros("ended_at")).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_run = (
        F.unix_micros("started_at") - max_previous_end > _RUN_GAP_SECONDS * 1_000_000
    )
    sessionized_df = spans_df.withColumn("after_pause", is_new_run).withColumn(
        "run", F.count_if("after_pause").over(window)
    )
    store.write(
        CRAWL_RUNS,
        _aggregate_spans(sessionized_df, "run").withColumn(
            "failure_pct", percent("failures", "fetches")
        ),
    )


@job
def stream_fetch_health(
    spark: SparkSession,
    input_dir: str,
    warehouse: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Sessionize fetches into crawl runs per page kind, with each run's time span and failure rate.

    An inactivity gap of more than 30 minutes ends a run.
    """
    pages_df = stream_input(spark, input_dir, "site_pages", files_per_batch)
    return run_stream(pages_df, warehouse, CRAWL_RUNS, _merge_runs, every).read(
        CRAWL_RUNS
    )

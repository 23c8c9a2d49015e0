"""Reports on failed fetches, missing games and redundant recrawls."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scrimlake.extract.pages import fetch_failure_reason, site_pages
from scrimlake.functions.expressions import alias_columns
from scrimlake.functions.measures import percent
from scrimlake.operators.merge import aggregate_by
from scrimlake.registry import job
from scrimlake.sources.scratch import materialize
from scrimlake.sources.store import REASON, open_store
from scrimlake.staging.tables import LINES, SIDES
from scrimlake.staging.views import Staging
from scrimlake.vocabulary import LINES_PER_GAME, SIDES_PER_GAME
from scrimlake.warehouse.facts import listed_games


@job
def failed_pages(
    spark: SparkSession, input_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Save failed fetches and report each failed URL's latest failure reason and recovery status.

    A failure is a timeout, a non-200 status or an empty page. A URL has recovered if its latest
    fetch succeeded; the remaining URLs should be retried.
    """
    # Detecting empty pages requires scanning the html column, so materialize once for both outputs.
    fetches = materialize(
        site_pages(spark, input_dir).select(
            "page_id", "fetched_at", "url", "kind", fetch_failure_reason().alias(REASON)
        )
    )
    has_failed = F.col(REASON).isNotNull()
    open_store(spark, warehouse).save("failed_fetches", fetches.filter(has_failed))
    fetch_struct = F.struct("fetched_at", "page_id", "kind", REASON)
    url_stats = aggregate_by(
        fetches,
        ["url"],
        *alias_columns(fetches=F.count("*"), failures=F.count(REASON)),
        *alias_columns(
            last=F.max(fetch_struct), failure=F.max(F.when(has_failed, fetch_struct))
        ),
    )
    return url_stats.filter(F.col("failures") > 0).select(
        *("url", "failure.kind", "fetches", "failures"),
        *alias_columns(
            last_reason=f"failure.{REASON}",
            last_failed_at="failure.fetched_at",
            recovered=F.col(f"last.{REASON}").isNull(),
        ),
    )


@job
def game_backlog(
    spark: SparkSession, input_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Report listed games that are missing or incomplete in staging, with the fetch status of their pages.

    Staging data comes from `warehouse` if given, otherwise from the archive alone.
    """
    staging = Staging(spark, warehouse or input_dir)
    games = listed_games(staging, "tournament_name")
    for table, count_column in ((SIDES, "sides"), (LINES, "line_count")):
        counts = (
            staging.read(table, "game_url")
            .groupBy("game_url")
            .agg(F.count("*").alias(count_column))
        )
        games = games.join(counts, "game_url", "left").fillna(0, count_column)
    fetch_stats = (
        site_pages(spark, input_dir)
        .groupBy(F.col("url").alias("game_url"))
        .agg(
            F.count("*").alias("fetches"),
            F.when(F.bool_or(fetch_failure_reason().isNull()), "stored")
            .otherwise("failed")
            .alias("page_state"),
        )
    )
    incomplete_games = games.filter(
        (F.col("sides") < SIDES_PER_GAME) | (F.col("line_count") < LINES_PER_GAME)
    )
    return incomplete_games.join(fetch_stats, "game_url", "left").fillna(
        {"fetches": 0, "page_state": "unfetched"}
    )


@job
def recrawl_yield(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count refetches per page kind and how many of them returned a new version of the page.

    Kinds with a low yield can be crawled less often. Only successful fetches are counted. Pages
    are compared by a hash of their full content to avoid shuffling the HTML.
    """
    page_versions = (
        site_pages(spark, input_dir)
        .filter(fetch_failure_reason().isNull())
        .groupBy(
            "kind", "url", F.sha2("html", 256), F.octet_length("html").alias("bytes")
        )
        .count()
    )
    url_count = F.count_distinct("url")
    return (
        page_versions.groupBy("kind")
        .agg(
            url_count.alias("urls"),
            (F.sum("count") - url_count).alias("refetches"),
            (F.count("*") - url_count).alias("new_versions"),
            F.sum((F.col("count") - 1) * F.col("bytes")).alias("repeated_bytes"),
        )
        .withColumn("yield_pct", percent("new_versions", "refetches"))
    )

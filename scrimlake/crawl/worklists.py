"""Work lists for the crawler."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scrimlake.extract.menus import Scope, player_list_scope, team_list_scope
from scrimlake.extract.pages import fetch_failure_reason, site_pages
from scrimlake.functions.expressions import alias_columns
from scrimlake.functions.text import first_word
from scrimlake.operators.joins import union_by_name
from scrimlake.operators.ordering import POSITION, with_position
from scrimlake.registry import job
from scrimlake.sources.store import open_store
from scrimlake.staging.tables import FIRST_SEEN, MATCHES, TOURNAMENTS
from scrimlake.staging.views import Staging


def _build_season_split_combinations(
    spark: SparkSession, scope: Scope, kind: str, outer: str, inner: str
) -> DataFrame:
    """Build the cross product of a menu's seasons and splits, numbered by `outer`, then `inner`."""
    dimensions = {"season": scope.seasons, "split": scope.splits}
    combinations = spark.range(1)
    for name in (outer, inner):
        combinations = combinations.select(
            "*",
            F.posexplode(F.lit(dimensions[name]).cast("array<string>")).alias(
                f"{name}_at", name
            ),
        )
    plan_no = F.col(f"{outer}_at") * len(dimensions[inner]) + F.col(f"{inner}_at") + 1
    return combinations.select(
        *alias_columns(kind=F.lit(kind), plan_no=plan_no), "season", "split"
    )


@job
def list_crawl_plan(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the season/split pages required by the player and team jobs, with attempted and stored URL counts.

    `plan_no` is the crawl order: player lists by season, team lists by split. A list with no
    stored URL still needs to be fetched.
    """
    pages = site_pages(spark, input_dir)
    plan = union_by_name(
        [
            _build_season_split_combinations(
                spark,
                player_list_scope(pages),
                "player_list",
                outer="season",
                inner="split",
            ),
            _build_season_split_combinations(
                spark,
                team_list_scope(pages),
                "team_list",
                outer="split",
                inner="season",
            ),
        ]
    )
    paths = F.array_distinct(
        F.regexp_extract_all("url", F.lit(r"(?s)(?=(/season-.*?/split-[^/]*/))"), 1)
    )
    coverage = (
        pages.filter(F.col("kind").isin("player_list", "team_list"))
        .groupBy("kind", "url")
        .agg(F.bool_or(fetch_failure_reason().isNull()).alias("is_stored"))
        .select("kind", "is_stored", F.explode(paths).alias("path"))
        .groupBy("kind", "path")
        .agg(
            *alias_columns(tried_urls=F.count("*"), stored_urls=F.count_if("is_stored"))
        )
    )
    planned_paths = plan.withColumn(
        "path", F.format_string("/season-%s/split-%s/", "season", "split")
    )
    return (
        planned_paths.join(coverage, ["kind", "path"], "left")
        .drop("path")
        .fillna(0, ["tried_urls", "stored_urls"])
    )


@job
def game_fetch_batches(
    spark: SparkSession, data_dir: str, batch_size: int = 500
) -> DataFrame:
    """Assign all listed game URLs to download batches, in match arrival order.

    Only the last batch can be partial. A URL listed by several matches appears once per match.
    """
    game_urls = (
        Staging(spark, data_dir)
        .read(MATCHES, FIRST_SEEN, "game_urls")
        .select(f"{FIRST_SEEN}.*", F.posexplode("game_urls").alias("index", "game_url"))
    )
    position = F.col(POSITION)
    return with_position(game_urls, game_urls.drop("game_url").columns).select(
        *alias_columns(
            list_pos=position,
            game_url="game_url",
            batch_no=F.floor(position / batch_size) + 1,
            batch_pos=(position % batch_size).cast("int"),
        )
    )


@job
def tournament_keyword_filter(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    season: str = "S15",
    keywords: Sequence[str] = ("VKL", "ZPX", "QEL", "WNX"),
) -> DataFrame:
    """Filter a season's tournaments by circuit keyword and save them as CSV.

    A keyword must match the entire first word of the tournament name, case-insensitively.
    """
    tournaments = Staging(spark, data_dir).read(
        TOURNAMENTS, "tournament_name", "region", "season"
    )
    selected_tournaments = (
        tournaments.filter(F.col("season") == season)
        .select(
            "tournament_name",
            F.upper(first_word("tournament_name")).alias("keyword"),
            "region",
        )
        .filter(F.col("keyword").isin([keyword.upper() for keyword in keywords]))
    )
    return open_store(spark, warehouse).save(
        "selected_tournaments", selected_tournaments, "csv"
    )

"""Dashboard tables for performance, comparisons, and player and tournament trends.

Ratios are non-additive, so a dashboard cannot derive a season's KDA from its tournaments' KDAs. The
performance tables therefore pre-aggregate every measure for each filter combination on the page,
with `filter_level` identifying which filters are set.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scrimlake.analytics.opponents import LANE_COLUMNS, compare_opponents
from scrimlake.analytics.players import compute_season_trends
from scrimlake.analytics.teams import compare_rivals
from scrimlake.analytics.tournaments import compute_regional_trends
from scrimlake.functions.expressions import alias_columns, named_struct
from scrimlake.functions.measures import is_win, percent, timed_totals, total_kda
from scrimlake.functions.text import is_non_empty
from scrimlake.functions.values import valid_role
from scrimlake.operators.joins import union_by_name
from scrimlake.registry import job
from scrimlake.session import side_by_side
from scrimlake.sources.scratch import materialize
from scrimlake.sources.store import open_store
from scrimlake.staging.tables import LINES, PLAYERS
from scrimlake.staging.views import Staging
from scrimlake.vocabulary import KDA_COLUMNS
from scrimlake.warehouse.facts import build_line_facts

FILTERS = ("season", "region", "tournament_name", "player_role")
# Filter combinations supported by the dashboard pages.
FILTER_LEVELS = {
    "all": (),
    "season": ("season",),
    "role": ("season", "player_role"),
    "region": ("season", "region"),
    "tournament": ("season", "region", "tournament_name"),
}
# Maps each performance page to the line fact column that it groups by.
PERFORMANCE_PAGES = {
    "player_performance": "player_name",
    "champion_performance": "champion",
}

# Maps each per-minute metric to its source column.
_PER_MINUTE_METRICS = {"gpm": "gold_earned", "dpm": "damage_dealt", "csm": "cs"}
_METRIC_COLUMNS = (
    *KDA_COLUMNS,
    *_PER_MINUTE_METRICS.values(),
    "game_result",
    "duration_seconds",
)


def report_table_name(page: str) -> str:
    return f"report_{page}"


def _filter_values(level: str) -> Column:
    """Return a struct of a row's filter values at `level`, or null if the level's most granular filter column is null."""
    active_filters = FILTER_LEVELS[level]
    values = {
        name: F.col(name) if name in active_filters else F.lit(None).cast("string")
        for name in FILTERS
    }
    filter_struct = named_struct(filter_level=F.lit(level), **values)
    return (
        F.when(F.col(active_filters[-1]).isNotNull(), filter_struct)
        if active_filters
        else filter_struct
    )


def aggregate_performance(lines: DataFrame, dimension: str) -> DataFrame:
    """Aggregate performance measures by the `dimension` column, aliased as `name`, for every filter combination.

    Lines are pre-aggregated once at the finest grain, and only those totals are exploded per level.
    """
    totals = alias_columns(
        games=F.count("*"), decided=F.count("game_result"), wins=F.count_if(is_win())
    )
    totals += [F.sum(column).alias(column) for column in KDA_COLUMNS]
    totals += [
        timed_totals(column).alias(rate) for rate, column in _PER_MINUTE_METRICS.items()
    ]
    measures = alias_columns(
        games=F.sum("games"),
        win_pct=percent(F.sum("wins"), F.sum("decided")),
        kda=total_kda(),
    )
    measures += [
        (60.0 * F.sum(f"{rate}.amount") / F.sum(f"{rate}.seconds")).alias(rate)
        for rate in _PER_MINUTE_METRICS
    ]
    return (
        lines.filter(is_non_empty(dimension))
        .groupBy(F.col(dimension).alias("name"), *FILTERS)
        .agg(*totals)
        .withColumn("setting", F.explode(F.array(*map(_filter_values, FILTER_LEVELS))))
        .filter(F.col("setting").isNotNull())
        .groupBy(*(f"setting.{name}" for name in ("filter_level", *FILTERS)), "name")
        .agg(*measures)
    )


def _get_ordered_line_facts(staging: Staging) -> DataFrame:
    """Materialize the line facts that the dashboard pages need, ordered by game.

    Consecutive games tend to share a tournament and players, so partial aggregation reduces the shuffle size.
    """
    columns = dict.fromkeys(
        [*PERFORMANCE_PAGES.values(), *FILTERS, *_METRIC_COLUMNS, *LANE_COLUMNS]
    )
    staging.merge_once(LINES, *(name for name in columns if name in LINES.values))
    facts_df = build_line_facts(staging, *columns, in_order=True)
    return materialize(facts_df.withColumn("player_role", valid_role("player_role")))


@job
def bi_report_refresh(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Refresh all dashboard tables in one commit, and return the rows of the performance pages.

    The tables are report_player_performance, report_champion_performance, report_player_comparison,
    report_team_comparison, report_player_trends and report_tournament_trends. The single commit
    ensures that all dashboard pages show the same snapshot.
    """
    staging = Staging(spark, data_dir)
    store = open_store(spark, warehouse)
    with side_by_side(spark) as submit:
        lines_future = submit(_get_ordered_line_facts, staging)
        submit(
            store.write, report_table_name("team_comparison"), compare_rivals(staging)
        )
        submit(
            store.write,
            report_table_name("tournament_trends"),
            compute_regional_trends(staging),
        )
        staging.merge_once(PLAYERS)
        submit(
            store.write,
            report_table_name("player_trends"),
            compute_season_trends(staging),
        )
        submit(
            store.write,
            report_table_name("player_comparison"),
            compare_opponents(staging, lines_future.result()),
        )
        for page, dimension in PERFORMANCE_PAGES.items():
            submit(
                store.write,
                report_table_name(page),
                aggregate_performance(lines_future.result(), dimension),
                "parquet",
                ["filter_level"],
            )
    store.commit()
    return union_by_name(
        store.read(report_table_name(page)).select(F.lit(page).alias("page"), "*")
        for page in PERFORMANCE_PAGES
    )

"""Reports on drafts: each side's champion picks and bans."""

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scrimlake.analytics.shapes import (
    SCOPE_COLUMNS,
    explode_sides,
    explode_scopes,
    win_rate_aggregates,
)
from scrimlake.functions.expressions import alias_columns
from scrimlake.functions.measures import is_win, percent
from scrimlake.functions.text import distinct_names, concat_arrays
from scrimlake.operators.itemsets import find_frequent_itemsets
from scrimlake.operators.joins import lookup
from scrimlake.operators.merge import aggregate_by
from scrimlake.registry import job
from scrimlake.sources.scratch import materialize
from scrimlake.staging.tables import SIDES
from scrimlake.staging.views import Staging
from scrimlake.vocabulary import LINES_PER_SIDE, SIDES_PER_GAME
from scrimlake.warehouse.facts import listed_games, get_two_sided_games

_DRAFT_COLUMNS = ("picks", "bans")


def _aggregate_game_drafts(staging: Staging) -> DataFrame:
    """Combine the `picks` and `bans` of all sides into one row per staged game.

    A game normally has two sides, so min and max capture both drafts without exploding any arrays
    before the shuffle. A bad URL can have any number of sides. Those games fall back to exploding
    the arrays and collecting sets, whose size is bounded by the number of champions.
    """
    sides = staging.read(SIDES, "game_url", *_DRAFT_COLUMNS).withColumns(
        {column: concat_arrays(column) for column in _DRAFT_COLUMNS}
    )
    draft = F.struct(*_DRAFT_COLUMNS)
    draft_aggs = alias_columns(
        one=F.min(draft), other=F.max(draft), is_crowded=F.count("*") > SIDES_PER_GAME
    )
    merged_columns = (
        F.array_union(f"one.{column}", f"other.{column}").alias(column)
        for column in _DRAFT_COLUMNS
    )
    games = materialize(
        aggregate_by(sides, ["game_url"], *draft_aggs).select(
            "game_url", "is_crowded", *merged_columns
        )
    )

    regular_games = games.filter(~F.col("is_crowded")).drop("is_crowded")
    games_with_extra_sides = games.filter("is_crowded").select("game_url")
    if games_with_extra_sides.isEmpty():
        return regular_games
    return regular_games.unionByName(
        lookup(sides, games_with_extra_sides, "game_url", "left_semi")
        .select("game_url", F.inline_outer(F.arrays_zip(*_DRAFT_COLUMNS)))
        .groupBy("game_url")
        .agg(*(F.collect_set(column).alias(column) for column in _DRAFT_COLUMNS))
    )


def _contains_champion(array_column: str) -> Column:
    return F.array_contains(array_column, F.col("champion"))


@job
def pick_ban_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each champion's pick, ban and presence (picked or banned) rates, overall and per tournament.

    A champion counts once per game, even if it is listed multiple times. `presence_pct` is the standard
    measure of a champion's draft priority.
    """
    staging = Staging(spark, data_dir)
    drafts = lookup(
        _aggregate_game_drafts(staging),
        listed_games(staging, "tournament_name"),
        "game_url",
    )
    # Append an empty-string sentinel to every draft; its count gives the total number of games.
    exploded = drafts.withColumn(
        "champion",
        F.explode(F.array_append(distinct_names(F.concat(*_DRAFT_COLUMNS)), "")),
    )
    flagged = exploded.withColumns(
        {
            "is_picked": _contains_champion("picks"),
            "is_banned": _contains_champion("bans"),
        }
    )
    counts = (
        explode_scopes(flagged, "all", tournament="tournament_name")
        .groupBy(*SCOPE_COLUMNS, "champion")
        .agg(
            *alias_columns(
                picked=F.count_if("is_picked"),
                banned=F.count_if("is_banned"),
                contested=F.count("*"),
            )
        )
    )
    # Each window partition has one row per champion, regardless of the number of games in the scope.
    return (
        counts.withColumn(
            "scope_games", F.max("contested").over(Window.partitionBy(*SCOPE_COLUMNS))
        )
        .filter(F.col("champion") != "")
        .select(
            *(
                *SCOPE_COLUMNS,
                "champion",
                "scope_games",
                "picked",
                "banned",
                "contested",
            ),
            percent("picked", "scope_games").alias("pick_pct"),
            percent("banned", "scope_games").alias("ban_pct"),
            percent("contested", "scope_games").alias("presence_pct"),
        )
    )


@job
def champion_patch_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each champion's pick rate and win rate per patch, alongside the previous patch's rates.

    Patches are sorted in release order (15.2 before 15.10), and those not in major.minor format are
    excluded. A champion not picked in the previous patch has a previous pick rate of 0 and a null
    previous win rate.
    """
    staging = Staging(spark, data_dir)
    game_patches = listed_games(staging, "patch").filter(
        F.col("patch").rlike(r"\A[0-9]+\.[0-9]+\z")
    )
    sides = materialize(
        lookup(
            staging.read(SIDES, "game_url", "picks", "game_result"),
            game_patches,
            "game_url",
            "inner",
        )
    )
    major, minor = (
        F.substring_index("patch", ".", count).try_cast("decimal(38,0)")
        for count in (1, -1)
    )
    release_order = (major, minor, "patch")
    # Both windows are bounded: each partition has at most one row per released patch.
    patches = (
        sides.groupBy("patch")
        .agg(F.count_distinct("game_url").alias("games"))
        .withColumn("prev_patch", F.lag("patch").over(Window.orderBy(*release_order)))
    )
    champion_window = Window.partitionBy("champion").orderBy(*release_order)
    rates = (
        sides.withColumn("champion", F.explode(distinct_names("picks")))
        .groupBy("patch", "champion")
        .agg(*win_rate_aggregates("pick_count", is_win()))
        .join(patches, "patch")
        .withColumn("pick_pct", percent("pick_count", "games"))
    )

    def get_previous_patch_rate(rate_column: str) -> Column:
        return F.when(
            F.lag("patch").over(champion_window) == F.col("prev_patch"),
            F.lag(rate_column).over(champion_window),
        )

    return rates.select(
        *("patch", "champion", "pick_count", "pick_pct", "win_pct", "prev_patch"),
        get_previous_patch_rate("pick_pct")
        .when(F.col("prev_patch").isNotNull(), 0.0)
        .alias("prev_pick_pct"),
        get_previous_patch_rate("win_pct").alias("prev_win_pct"),
    )


@job
def frequent_pick_sets(
    spark: SparkSession, data_dir: str, min_sides: int = 3, one_in: int = 1000
) -> DataFrame:
    """Find sets of champions that are frequently picked together, with their win rates.

    To meet minimum support, a set must appear in at least `min_sides` lineups and 1 / `one_in` of all lineups.
    """
    sides = Staging(spark, data_dir).read(SIDES, "picks", "game_result")
    lineups = materialize(
        sides.select(
            *alias_columns(items=F.sort_array(distinct_names("picks")), won=is_win())
        ).filter(F.size("items") > 0)
    )
    min_support = max(min_sides, math.ceil(lineups.count() / one_in))
    itemsets = find_frequent_itemsets(
        lineups, min_support, LINES_PER_SIDE, F.count_if("won").alias("wins")
    )
    return itemsets.filter(F.size("itemset") > 1).select(
        *alias_columns(
            champions="itemset", set_size=F.size("itemset"), sides="support"
        ),
        "wins",
        percent("wins", "support").alias("win_pct"),
    )


@job
def team_draft_habits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count picks, bans and opponent bans per team, season and champion.

    Only listed games with a season and exactly two sides, blue and red, are included. `wins` and
    `win_pct` cover the games in which the team picked the champion.
    """
    staging = Staging(spark, data_dir)
    seasons = listed_games(staging, "season").dropna()
    games = lookup(
        get_two_sided_games(staging, "team", "game_result", *_DRAFT_COLUMNS),
        seasons,
        "game_url",
        "inner",
    )
    is_picked = _contains_champion("own.picks")
    return (
        explode_sides(games, "season")
        .withColumn(
            "champion",
            F.explode(
                distinct_names(concat_arrays("own.picks", "own.bans", "other.bans"))
            ),
        )
        .groupBy("own.team", "season", "champion")
        .agg(
            F.count_if(is_picked).alias("picked"),
            F.count_if(is_picked & is_win("own")).alias("wins"),
            F.count_if(_contains_champion("own.bans")).alias("banned"),
            F.count_if(_contains_champion("other.bans")).alias("banned_against"),
        )
        .withColumn("win_pct", percent("wins", "picked"))
    )

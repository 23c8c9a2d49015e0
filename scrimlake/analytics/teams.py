"""Reports on teams."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scrimlake.analytics.shapes import (
    unpivot_comparison,
    compute_season_changes,
    win_rate_aggregates,
)
from scrimlake.functions.expressions import alias_columns, named_struct
from scrimlake.functions.measures import is_win, percent
from scrimlake.functions.text import distinct_names, is_non_empty
from scrimlake.operators.joins import lookup
from scrimlake.operators.merge import aggregate_by
from scrimlake.registry import job
from scrimlake.staging.tables import MATCHES, SIDES, TEAMS, TOURNAMENTS
from scrimlake.staging.views import Staging
from scrimlake.warehouse.facts import match_results, meetings

_COMPARISON_METRICS = (
    "winrate",
    "kda",
    "gpm",
    "gdm",
    "dpm",
    "gd_at15",
    "fb_pct",
    "ft_pct",
)


@job
def team_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's record in decided matches, blue-side games and red-side games.

    A win rate is null if the team has no matches or games in that category.
    """
    staging = Staging(spark, data_dir)
    matches = match_results(staging).select(
        "team", "won", F.lit(True).alias("is_match")
    )
    sides = staging.read(SIDES, "team", "team_side", "game_result").filter(
        is_non_empty("team")
    )

    def build_record_aggs(
        prefix: str, count_alias: str, condition: Column
    ) -> list[Column]:
        row_count = F.count_if(condition)
        win_count = F.count_if(condition & F.col("won"))
        return alias_columns(
            **{
                count_alias: row_count,
                f"{prefix}_wins": win_count,
                f"{prefix}_win_pct": percent(win_count, row_count),
            }
        )

    return (
        matches.unionByName(
            sides.select("team", "team_side", is_win().alias("won")),
            allowMissingColumns=True,
        )
        .groupBy("team")
        .agg(
            *build_record_aggs("match", "match_count", F.col("is_match")),
            *build_record_aggs("blue", "blue_games", F.col("team_side") == "blue"),
            *build_record_aggs("red", "red_games", F.col("team_side") == "red"),
        )
    )


@job
def head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the head-to-head record for each pair of teams that have played a decided match.

    `team_a` is the name that sorts first. The output includes match wins, game wins, the date range
    and the most recent winner.
    """
    results = match_results(Staging(spark, data_dir), *MATCHES.key).filter(
        F.col("team") < F.col("opponent")
    )
    winner = F.when(F.col("won"), F.col("team")).otherwise(F.col("opponent"))
    return results.groupBy(*alias_columns(team_a="team", team_b="opponent")).agg(
        *alias_columns(
            match_count=F.count("*"),
            wins_a=F.count_if("won"),
            wins_b=F.count_if(~F.col("won")),
            games_a=F.sum("own_score"),
            games_b=F.sum("opponent_score"),
            first_date=F.min("match_date"),
            last_date=F.max("match_date"),
            last_winner=F.max_by(
                winner, F.struct("match_date", "tournament_name", "match_name")
            ),
        )
    )


@job
def team_season_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the season-over-season change in each team's win rate, KDA and gold per minute, per region and split.

    The baseline is the previous numbered season, even if the seasons aren't consecutive. A team has no
    baseline for its first season in a new region.
    """
    metrics = ("winrate", "kda", "gpm")
    seasons = Staging(spark, data_dir).read(TEAMS, *TEAMS.key, *metrics)
    return compute_season_changes(seasons, ("team_name", "region", "split"), metrics)


def compare_rivals(staging: Staging) -> DataFrame:
    """Compare full-season metrics for each pair of teams that played each other that season, one row per metric."""
    seasons = staging.read(TOURNAMENTS, "tournament_name", "season")
    pairs = (
        lookup(
            meetings(staging, "tournament_name"), seasons, "tournament_name", "inner"
        )
        .select(
            "season",
            *alias_columns(
                team_a=F.least("team1", "team2"), team_b=F.greatest("team1", "team2")
            ),
        )
        .distinct()
    )
    metrics_struct = F.struct(
        *(F.col(metric).cast("double").alias(metric) for metric in _COMPARISON_METRICS)
    )
    profiles = (
        staging.read(TEAMS, *TEAMS.key, *_COMPARISON_METRICS)
        .filter(F.col("split") == "All")
        .groupBy("team_name", "season")
        .agg(F.min_by(metrics_struct, "region").alias("profile"))
    )
    for side in "ab":
        side_profiles = profiles.withColumnsRenamed(
            {"team_name": f"team_{side}", "profile": side}
        )
        pairs = lookup(pairs, side_profiles, [f"team_{side}", "season"], "inner")
    comparison = unpivot_comparison(pairs, _COMPARISON_METRICS, "team")
    return comparison.select(
        "season", "team_a", "team_b", "subject", "value_a", "value_b", "leader"
    )


@job
def team_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare season metrics for each pair of teams that played each other and identify the leader in each metric.

    Metrics come from the source site's full-season profiles. A pair is excluded if either team has no
    such profile.
    """
    return compare_rivals(Staging(spark, data_dir))


@job
def objective_win_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute win rates by side, first blood, first tower, baron count and dragon count (total and per type).

    There is one row per objective and amount, with booleans encoded as 1 and 0. Only games
    with two sides and one winner are included.
    """
    objective_columns = (
        "team_side",
        "first_blood",
        "first_tower",
        "dragons",
        "barons",
        "dragon_types",
    )
    sides = Staging(spark, data_dir).read(
        SIDES, "game_url", "game_result", *objective_columns
    )
    # The struct sorts by `won` first (false before true), so min gives the loser and max the winner.
    side_struct = F.struct(is_win().alias("won"), *objective_columns)
    games = aggregate_by(
        sides,
        ["game_url"],
        *alias_columns(
            loser=F.min(side_struct), winner=F.max(side_struct), sides=F.count("*")
        ),
    )
    decided_games = games.filter(
        (F.col("sides") == 2) & F.col("winner.won") & ~F.col("loser.won")
    )

    def count_dragons(dragon_type: Column) -> Column:
        amount = F.size("dragon_types") - F.size(
            F.array_remove("dragon_types", dragon_type)
        )
        return named_struct(
            objective=F.concat(F.lit("dragon:"), dragon_type), amount=amount
        )

    amounts = {
        name: F.col(name).cast("int")
        for name in ("first_blood", "first_tower", "dragons", "barons")
    }
    amounts["blue_side"] = F.when(F.col("team_side") == "blue", 1).when(
        F.col("team_side") == "red", 0
    )
    objectives = F.concat(
        F.array(
            *(
                named_struct(objective=F.lit(name), amount=amount)
                for name, amount in amounts.items()
            )
        ),
        F.transform(distinct_names("dragon_types"), count_dragons),
    )
    return (
        decided_games.select(F.inline(F.array("loser", "winner")))
        .select("won", F.inline(objectives))
        .filter(F.col("amount").isNotNull())
        .groupBy("objective", "amount")
        .agg(*win_rate_aggregates("sides", F.col("won")))
    )

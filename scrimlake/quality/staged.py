"""Consistency checks across the staging tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scrimlake.functions.expressions import first_true_name, alias_columns, named_struct
from scrimlake.functions.measures import is_win, total
from scrimlake.operators.joins import lookup, union_by_name
from scrimlake.registry import job
from scrimlake.staging.tables import LINES, MATCHES, PLAYERS, SIDES, TEAMS, TOURNAMENTS
from scrimlake.staging.views import Staging
from scrimlake.vocabulary import LINES_PER_SIDE, TEAM_SIDES

# Maps each foreign key to the domain of the parent key it references.
_REFERENCE_DOMAINS = {
    "match_tournament": "tournament",
    "match_team": "team",
    "match_winner": "team",
    "side_team": "team",
    "side_game": "listed_game",
    "line_game": "staged_game",
    "line_player": "player",
}


def _reference_record(name: str, value: Column | str) -> Column:
    return named_struct(
        domain=F.lit(_REFERENCE_DOMAINS[name]), value=value, reference_name=F.lit(name)
    )


def _definition_record(domain: str, value: Column | str) -> Column:
    return named_struct(
        domain=F.lit(domain), value=value, reference_name=F.lit(None).cast("string")
    )


@job
def dq_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check referential integrity: count the references to each name or URL missing from its parent table.

    Each table is scanned once to emit its parent keys and foreign keys, so a single
    aggregation replaces seven anti-joins.
    """
    staging = Staging(spark, data_dir)
    match_keys = F.array(
        _reference_record("match_tournament", "tournament_name"),
        _reference_record("match_team", "team1"),
        _reference_record("match_team", "team2"),
        _reference_record("match_winner", "winner"),
    )
    listed_game_keys = F.transform(
        "game_urls", lambda url: _definition_record("listed_game", url)
    )
    side_keys = F.array(
        _reference_record("side_team", "team"),
        _reference_record("side_game", "game_url"),
        _definition_record("staged_game", "game_url"),
    )
    line_keys = F.array(
        _reference_record("line_game", "game_url"),
        _reference_record("line_player", "player_name"),
    )
    matches = staging.read(
        MATCHES, "tournament_name", "team1", "team2", "winner", "game_urls"
    )
    key_sources = [
        (
            staging.key_values(TOURNAMENTS, "tournament_name"),
            F.array(_definition_record("tournament", "tournament_name")),
        ),
        (
            staging.key_values(TEAMS, "team_name"),
            F.array(_definition_record("team", "team_name")),
        ),
        (
            staging.key_values(PLAYERS, "player_name"),
            F.array(_definition_record("player", "player_name")),
        ),
        (matches, F.concat(match_keys, listed_game_keys)),
        (staging.read(SIDES, "game_url", "team"), side_keys),
        (staging.read(LINES, "game_url", "player_name"), line_keys),
    ]
    all_keys = union_by_name(
        df.select(F.inline(keys)) for df, keys in key_sources
    ).filter(F.col("value").isNotNull())
    # Aggregate to one row per value, so valid keys are filtered out in the same stage and never sorted.
    counts = {
        name: F.count_if(F.col("reference_name") == name) for name in _REFERENCE_DOMAINS
    }
    key_counts = all_keys.groupBy("domain", "value").agg(
        *alias_columns(is_defined=F.bool_or(F.isnull("reference_name")), **counts)
    )
    orphans = key_counts.filter(~F.col("is_defined")).unpivot(
        "value", list(_REFERENCE_DOMAINS), "reference_name", "mentions"
    )
    return orphans.filter(F.col("mentions") > 0).select(
        "reference_name", *alias_columns(missing_value="value"), "mentions"
    )


@job
def dq_game_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report games with incomplete or inconsistent sides and player stat lines, flagging the failed checks.

    A valid game has a blue and a red side, one winner, five stat lines per side, and a kill total
    on each side equal to the sum of its players' kills. Valid games are omitted.
    """
    staging = Staging(spark, data_dir)
    sides = staging.read(SIDES, "game_url", "team_side", "game_result", "kills").select(
        "game_url",
        "team_side",
        *alias_columns(won=is_win(), side_kills="kills", is_side=F.lit(True)),
    )
    player_lines = staging.read(LINES, "game_url", "team_side", "kills").withColumn(
        "is_side", F.lit(False)
    )
    player_kills = F.sum("kills")
    side_totals = (
        union_by_name([sides, player_lines])
        .groupBy("game_url", "team_side")
        .agg(
            *alias_columns(
                sides=F.count_if("is_side"),
                lines=F.count_if(~F.col("is_side")),
                winners=F.count_if("won"),
            ),
            (
                (F.min("side_kills") != player_kills)
                | (F.max("side_kills") != player_kills)
            ).alias("kills_differ"),
        )
    )

    def has_count_mismatch(count_column: str, expected_per_side: int) -> Column:
        valid_sides = F.count_if(
            F.col("team_side").isin(*TEAM_SIDES)
            & (F.col(count_column) == expected_per_side)
        )
        return (valid_sides != len(TEAM_SIDES)) | (
            total(count_column) != expected_per_side * len(TEAM_SIDES)
        )

    flags = {
        "bad_sides": has_count_mismatch("sides", 1),
        "bad_winner": total("winners") != 1,
        "bad_lineup": has_count_mismatch("lines", LINES_PER_SIDE),
        "bad_kills": F.count_if("kills_differ") > 0,
    }
    games = side_totals.groupBy("game_url").agg(
        *alias_columns(sides=total("sides"), line_count=total("lines"), **flags)
    )
    return games.filter(F.greatest(*flags))


@job
def dq_match_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each match's listed score with its teams' wins in the staged games.

    The verdict is 'no_games' if the match lists none, 'incomplete' if some aren't staged, and
    otherwise 'agrees' or 'differs'.
    """
    staging = Staging(spark, data_dir)
    listing_columns = (*MATCHES.key, "team1_score", "team2_score")
    sides = staging.read(SIDES, *SIDES.key, "game_result")
    games = staging.read(
        MATCHES, *listing_columns, "team1", "team2", "game_urls"
    ).withColumn("game_url", F.explode_outer(F.array_distinct("game_urls")))
    staged_games = (
        staging.key_values(SIDES, "game_url")
        .distinct()
        .withColumn("is_staged", F.lit(True))
    )
    games = lookup(games, staged_games, "game_url")
    for team in ("team1", "team2"):
        wins = sides.filter(is_win()).select(
            "game_url", F.col("team").alias(team), F.lit(True).alias(f"{team}_won")
        )
        games = lookup(games, wins, ["game_url", team])
    matches = games.groupBy(*listing_columns).agg(
        *alias_columns(
            listed_games=F.count("game_url"), staged_games=F.count("is_staged")
        ),
        *alias_columns(
            team1_wins=F.count("team1_won"), team2_wins=F.count("team2_won")
        ),
    )
    verdicts = {
        "no_games": F.col("listed_games") == 0,
        "incomplete": F.col("staged_games") < F.col("listed_games"),
        "agrees": (F.col("team1_wins") == F.col("team1_score"))
        & (F.col("team2_wins") == F.col("team2_score")),
        "differs": F.lit(True),
    }
    return matches.withColumn("verdict", first_true_name(verdicts))

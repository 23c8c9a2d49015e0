"""Join games to their matches, and player lines to their teams, tournaments and seasons."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scrimlake.functions.expressions import alias_columns, named_struct
from scrimlake.functions.text import is_non_empty
from scrimlake.operators.joins import (
    lookup,
    lookup_in_order,
    disable_broadcast,
    union_by_name,
)
from scrimlake.operators.merge import aggregate_by
from scrimlake.registry import job
from scrimlake.sources.store import open_store
from scrimlake.staging.tables import LINES, MATCHES, SIDES, TOURNAMENTS
from scrimlake.staging.views import Staging

FACTS = "player_game_facts"
FACT_COLUMNS = (
    *LINES.key,
    *(
        "team_side",
        "player_role",
        "kills",
        "deaths",
        "assists",
        "cs",
        "gold_earned",
        "damage_dealt",
    ),
    *("team", "game_result", "duration_seconds"),
    *("tournament_name", "match_date", "patch", "game_number", "season"),
)
_FACT_SOURCES = (LINES, SIDES, MATCHES, TOURNAMENTS)
# Side columns that can be joined onto a line, mapped from output name to source name.
_SIDE_COLUMNS = {name: name for name in ("team", "game_result", "duration_seconds")} | {
    "team_kills": "kills"
}
_MATCH_COLUMNS = ("tournament_name", "match_date", "patch", "game_number")
_TOURNAMENT_COLUMNS = ("season", "region")


def _map_games_to_matches(staging: Staging, *columns: str) -> DataFrame:
    """Explode each match's game URLs into rows with a `claim` struct of the game number, match and given columns.

    A match with an incorrect score also lists the first games of the next match. Callers resolve
    such conflicts by taking the minimum struct, which is the one with the lowest game number.
    """
    matches = staging.read(
        MATCHES,
        *MATCHES.key,
        "game_urls",
        *(name for name in columns if name in MATCHES.values),
    )
    if tournament_cols := [name for name in columns if name in _TOURNAMENT_COLUMNS]:
        matches = lookup(
            matches,
            staging.read(TOURNAMENTS, "tournament_name", *tournament_cols),
            "tournament_name",
        )
    fields = dict.fromkeys(
        ["game_number", "match_date", "tournament_name", "match_name", *columns]
    )
    return (
        matches.select("*", F.posexplode("game_urls").alias("index", "game_url"))
        .withColumn("game_number", F.col("index") + 1)
        .select("game_url", F.struct(*fields).alias("claim"))
    )


def listed_games(staging: Staging, *columns: str) -> DataFrame:
    """Return one row per game_url listed by a match, with the given match and tournament columns.

    `columns` may also include `game_number` (position in the match) and `claims` (number of times the game is listed).
    """
    game_matches = _map_games_to_matches(
        staging, *(name for name in columns if name != "claims")
    )
    games = aggregate_by(
        game_matches,
        ["game_url"],
        *alias_columns(claim=F.min("claim"), claims=F.count("*")),
    )
    return games.select("game_url", "claim.*", "claims").select("game_url", *columns)


def meetings(staging: Staging, *columns: str) -> DataFrame:
    """Return team1, team2 and the given columns for matches with two distinct, non-empty team names."""
    matches = staging.read(MATCHES, "team1", "team2", *columns)
    return matches.filter(
        is_non_empty("team1")
        & is_non_empty("team2")
        & (F.col("team1") != F.col("team2"))
    )


def get_decided_matches(staging: Staging, *columns: str) -> DataFrame:
    """Return team1, team2, winner and the given columns for the `meetings` won by one of the two teams."""
    return meetings(staging, "winner", *columns).filter(
        F.col("winner").isin(F.col("team1"), F.col("team2"))
    )


def match_results(staging: Staging, *columns: str) -> DataFrame:
    """Unpivot each decided match into one row per team: team, opponent, won, own_score, opponent_score."""
    decided_matches = get_decided_matches(
        staging, "team1_score", "team2_score", *columns
    )

    def build_result(team: str, opponent: str) -> Column:
        won = F.col("winner") == F.col(team)
        return named_struct(
            team=team,
            opponent=opponent,
            won=won,
            own_score=f"{team}_score",
            opponent_score=f"{opponent}_score",
        )

    return decided_matches.select(
        F.inline(
            F.array(build_result("team1", "team2"), build_result("team2", "team1"))
        ),
        *columns,
    )


def pivot_team_sides(
    df: DataFrame, key: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Pivot `columns` into `blue` and `red` structs, keeping only keys with exactly two rows, one per team_side."""

    def aggregate_side(side: str) -> Column:
        return F.max(F.when(F.col("team_side") == side, F.struct(*columns)))

    pivoted = aggregate_by(
        df,
        key,
        *alias_columns(
            blue=aggregate_side("blue"), red=aggregate_side("red"), rows=F.count("*")
        ),
    )
    return pivoted.filter(
        (F.col("rows") == 2) & F.col("blue").isNotNull() & F.col("red").isNotNull()
    ).drop("rows")


def get_two_sided_games(staging: Staging, *columns: str) -> DataFrame:
    """Return staged games whose only sides are one blue and one red, with the given columns for each."""
    return pivot_team_sides(
        staging.read(SIDES, "game_url", "team_side", *columns), ["game_url"], columns
    )


def build_line_facts(
    staging: Staging, *columns: str, in_order: bool = False
) -> DataFrame:
    """Return one row per staged player line, with the given line, side, match and tournament columns.

    Only the tables needed for those columns are read. They are aggregated per game first, so
    the lines, by far the largest table, are joined only once. No join is needed if the stored
    fact table has all the columns and is up to date with staging.
    `in_order` joins ranges of games in fixed-size tasks, at the cost of reading the lines twice.
    """
    if set(columns) <= set(FACT_COLUMNS) and staging.store.marks.get(
        FACTS
    ) == staging.folders(_FACT_SOURCES):
        return staging.store.read(FACTS).select(*columns)
    side_cols = [name for name in columns if name in _SIDE_COLUMNS]
    match_cols = [
        name for name in columns if name in _MATCH_COLUMNS + _TOURNAMENT_COLUMNS
    ]
    line_cols = [name for name in columns if name not in side_cols + match_cols]
    sources, game_aggs = [], []
    if side_cols:
        line_cols.append("team_side")
        sources.append(_get_unambiguous_sides(staging, side_cols))
        # A game URL has at most one entry per team_side, regardless of how many teams it has.
        game_aggs.append(F.map_from_entries(F.collect_list("entry")).alias("sides"))
    if match_cols:
        sources.append(_map_games_to_matches(staging, *match_cols))
        game_aggs.append(F.min("claim").alias("claim"))
    key = LINES.key[: 2 if in_order else 1]
    lines = staging.read(LINES, *dict.fromkeys([*key, *line_cols]))
    if sources:
        games = aggregate_by(union_by_name(sources), ["game_url"], *game_aggs)
        games = games.select("*", *(f"claim.{name}" for name in match_cols)).drop(
            "claim"
        )
        if in_order:
            lines = lookup_in_order(lines, key, staging.size(LINES), game=games).select(
                "*", "game.*"
            )
        else:
            lines = lookup(lines, disable_broadcast(games), "game_url")
    player_side = F.try_element_at("sides", F.col("team_side"))
    return lines.select(
        *(
            player_side[name].alias(name) if name in side_cols else name
            for name in columns
        )
    )


def _get_unambiguous_sides(staging: Staging, columns: Sequence[str]) -> DataFrame:
    """Return a map `entry` from team_side to `columns` for each game and team_side with exactly one team."""
    df = staging.read(
        SIDES, "game_url", "team_side", *(_SIDE_COLUMNS[name] for name in columns)
    )
    df = df.toDF("game_url", "team_side", *columns).dropna(subset="team_side")
    sides = aggregate_by(
        df,
        ["game_url", "team_side"],
        *alias_columns(side=F.max(F.struct(*columns)), teams=F.count("*")),
    )
    return sides.filter(F.col("teams") == 1).select(
        "game_url", F.struct("team_side", "side").alias("entry")
    )


@job
def match_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every listed game with its number, match, tournament, date and patch.

    `claims` counts how many times the game is listed. More than one means that a match has an
    incorrect score; the game is then assigned to the match in which it has the lowest game number.
    """
    return listed_games(
        Staging(spark, data_dir), "game_number", *MATCHES.key, "patch", "claims"
    )


@job
def player_game_facts(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Write the denormalized table for dashboards, partitioned by season: every line with its team and match.

    No line is dropped or duplicated. Unmatched columns are null, as are the team and result if several
    teams are recorded for the line's side of the game. Reports on the warehouse read this table until staging changes.
    """
    staging = Staging(spark, data_dir)
    store = open_store(spark, warehouse)
    store.marks[FACTS] = staging.folders(_FACT_SOURCES)
    return store.save(
        FACTS, build_line_facts(staging, *FACT_COLUMNS), partition_by=["season"]
    )

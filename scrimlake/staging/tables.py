"""Definitions of the six staging tables: keys, columns and upsert rules."""

from collections.abc import Callable, Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scrimlake.operators.merge import ColumnPick, fold
from scrimlake.operators.partitions import repartition_by_key
from scrimlake.sources.inputs import read_input
from scrimlake.sources.store import REASON
from scrimlake.staging.cleaning import games, matches, players, teams, tournaments
from scrimlake.staging.records import ARRIVAL, arrival_if_archived
from scrimlake.vocabulary import LINE_METRICS, PLAYER_METRICS, TEAM_METRICS

# Sequence columns store the arrival of the records that supplied a row's values. They make
# loads idempotent and prevent a late-arriving older crawl from overwriting a newer one.
FIRST_SEEN = "first_seen"
LAST_SEEN = "last_seen"
LAST_ARCHIVED = "last_archived"


@dataclass(frozen=True)
class StagingTable:
    """A keyed table whose columns keep the values of each key's first record unless marked as refreshed.

    `refreshed` columns come from the latest record. `archive_refreshed` columns are not on the site's
    pages, so they come from the latest archived record. A table with neither is insert-only.
    `subject` is the key column that names the row's entity. `come_typed` means the input is already typed
    and cheap to clean. `come_nested` means one archive row can contain any number of records.
    """

    name: str
    archive: str
    clean_archive: Callable[[DataFrame], DataFrame]
    key: tuple[str, ...]
    subject: str
    values: tuple[str, ...]
    refreshed: tuple[str, ...] = ()
    archive_refreshed: tuple[str, ...] = ()
    come_typed: bool = False
    come_nested: bool = False

    @property
    def columns(self) -> tuple[str, ...]:
        return self.key + self.values

    @property
    def file_order(self) -> tuple[str, ...]:
        """Key columns in file sort order. Season comes first because a day's records belong to one season."""
        return tuple(
            sorted(self.key, key=lambda column: column not in ("season", "split"))
        )

    @property
    def kept(self) -> tuple[str, ...]:
        """Insert-only columns, which keep the values of the key's first record."""
        return tuple(
            column
            for column in self.values
            if column not in self.refreshed + self.archive_refreshed
        )

    @property
    def picks(self) -> list[ColumnPick]:
        update_picks = [
            ColumnPick(F.max, LAST_SEEN, self.refreshed),
            ColumnPick(F.max, LAST_ARCHIVED, self.archive_refreshed),
        ]
        return [
            ColumnPick(F.min, FIRST_SEEN, self.kept),
            *(pick for pick in update_picks if pick.columns),
        ]

    def archived_records(self, spark: SparkSession, input_dir: str) -> DataFrame:
        return self.clean_archive(read_input(spark, input_dir, self.archive))

    def archived_count(self, spark: SparkSession, input_dir: str) -> int:
        """Count the archived records, cleaning them first only if they are nested."""
        archive_df = read_input(spark, input_dir, self.archive)
        return (
            self.clean_archive(archive_df) if self.come_nested else archive_df
        ).count()

    def stamped(self, batch_df: DataFrame) -> DataFrame:
        """Project accepted records to the stored schema, including sequence columns, without merging."""
        arrival = F.col(ARRIVAL)
        sequence_columns = {
            FIRST_SEEN: arrival,
            LAST_SEEN: arrival,
            LAST_ARCHIVED: arrival_if_archived(arrival),
        }
        return accepted(batch_df).select(
            *self.columns,
            *(sequence_columns[pick.stamp].alias(pick.stamp) for pick in self.picks)
        )

    def merged(self, df: DataFrame, wanted: Collection[str] | None = None) -> DataFrame:
        """Merge `stamped` or stored rows into one row per key. If `wanted` is set, other columns are not read or shuffled."""
        return fold(df, self.key, _prune_picks(self.picks, wanted))

    def merged_batch(
        self,
        df: DataFrame,
        wanted: Collection[str] | None = None,
        in_order: bool = False,
    ) -> DataFrame:
        """Like `merged`, but for a single batch, whose rows are either all archived or all extracted from pages.

        The latest record per key then supplies both `refreshed` and `archive_refreshed`, saving an aggregate.
        """
        if not self.archive_refreshed:
            return fold(df, self.key, _prune_picks(self.picks, wanted), in_order)
        picks = [
            ColumnPick(F.min, FIRST_SEEN, self.kept),
            ColumnPick(F.max, LAST_SEEN, self.refreshed + self.archive_refreshed),
        ]
        merged_df = fold(df, self.key, _prune_picks(picks, wanted), in_order)
        return (
            merged_df
            if wanted
            else merged_df.withColumn(
                LAST_ARCHIVED, arrival_if_archived(F.col(LAST_SEEN))
            )
        )

    def merged_records(
        self,
        batch_df: DataFrame,
        estimated_count: int,
        wanted: Collection[str] | None = None,
        in_order: bool = False,
    ) -> DataFrame:
        """Apply `merged_batch` to about `estimated_count` records whose keys repeat only when a page is recrawled.

        Map-side aggregation would remove few rows but sort an entire input split, so records are repartitioned
        first, while they have only one sequence column. With `in_order`, the same shuffle also clusters the result.
        """
        repartitioned_df = repartition_by_key(
            accepted(batch_df), self.file_order, estimated_count, in_order
        )
        merged_df = self.merged_batch(self.stamped(repartitioned_df), wanted, in_order)
        return (
            merged_df.sortWithinPartitions(*self.file_order) if in_order else merged_df
        )


def _prune_picks(
    picks: list[ColumnPick], wanted: Collection[str] | None
) -> list[ColumnPick]:
    if wanted is None:
        return picks
    pruned_picks = (
        pick._replace(columns=[name for name in pick.columns if name in wanted])
        for pick in picks
    )
    return [pick for pick in pruned_picks if pick.columns or pick.stamp in wanted]


def accepted(batch_df: DataFrame) -> DataFrame:
    return batch_df.filter(F.col(REASON).isNull())


TOURNAMENTS = StagingTable(
    name="tournament_staging",
    archive="tournament_docs",
    clean_archive=tournaments.tournament_records,
    key=("tournament_name",),
    subject="tournament_name",
    values=(
        "region",
        "first_game",
        "last_game",
        "number_of_games",
        "game_duration",
        "duration_seconds",
        "season",
    ),
    refreshed=("last_game", "number_of_games", "game_duration", "duration_seconds"),
    come_nested=True,
)

PLAYERS = StagingTable(
    name="players_staging",
    archive="raw_players",
    clean_archive=players.archived_player_records,
    key=("player_name", "season", "split"),
    subject="player_name",
    values=("link", "country", *PLAYER_METRICS),
    refreshed=(
        "games",
        "winrate",
        "kda",
        "avg_kills",
        "avg_deaths",
        "avg_assists",
        "gpm",
        "kp",
        "dmg_pct",
        "dpm",
    ),
)

TEAMS = StagingTable(
    name="teams_staging",
    archive="raw_teams",
    clean_archive=teams.archived_team_records,
    key=("team_name", "region", "season", "split"),
    subject="team_name",
    values=tuple(TEAM_METRICS),
    refreshed=tuple(TEAM_METRICS),
)

MATCHES = StagingTable(
    name="matches_staging",
    archive="raw_matches",
    clean_archive=matches.archived_match_records,
    key=("match_name", "tournament_name", "match_date"),
    subject="match_name",
    values=(
        "match_url",
        "team1",
        "team2",
        "winner",
        "loser",
        "score",
        "team1_score",
        "team2_score",
        "match_type",
        "patch",
        "bo",
        "game_urls",
    ),
)

SIDES = StagingTable(
    name="games_staging",
    archive="raw_game_teams",
    clean_archive=games.archived_side_records,
    key=("game_url", "team"),
    subject="team",
    values=(
        "team_side",
        "game_result",
        "kills",
        "towers",
        "dragons",
        "barons",
        "gold",
        "first_blood",
        "first_tower",
        "dragon_types",
        "bans",
        "picks",
        "duration_seconds",
    ),
    refreshed=("game_result", "kills", "towers", "gold"),
    archive_refreshed=("duration_seconds",),
    come_typed=True,
)

LINES = StagingTable(
    name="players_data_staging",
    archive="raw_game_players",
    clean_archive=games.archived_line_records,
    key=("game_url", "player_name", "champion"),
    subject="player_name",
    values=("game_number", "team_side", "player_role", *LINE_METRICS),
    refreshed=("kills", "deaths", "assists", "cs"),
    archive_refreshed=(
        "gold_earned",
        "damage_dealt",
        "wards_placed",
        "wards_killed",
        "vision_score",
    ),
    come_typed=True,
)

STAGING_TABLES = (TOURNAMENTS, PLAYERS, TEAMS, MATCHES, SIDES, LINES)

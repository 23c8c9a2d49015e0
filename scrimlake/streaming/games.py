"""Streaming jobs over crawled team sides and player lines.

Each job resumes from its checkpoint in the warehouse, reads `files_per_batch` files per micro-batch,
and stops once all available input is processed, unless `every` sets a processing-time trigger interval.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scrimlake.functions.expressions import alias_columns
from scrimlake.functions.measures import total
from scrimlake.functions.text import is_non_empty
from scrimlake.functions.values import utc_date
from scrimlake.operators.joins import lookup, union_by_name
from scrimlake.operators.merge import extend, read_matching_rows, upsert
from scrimlake.registry import job
from scrimlake.session import cached, side_by_side
from scrimlake.sources.inputs import stream_input
from scrimlake.sources.store import Store
from scrimlake.staging.load import load
from scrimlake.staging.tables import LINES, SIDES
from scrimlake.staging.views import Staging
from scrimlake.streaming.runner import run_stream
from scrimlake.vocabulary import LINES_PER_GAME, SIDES_PER_GAME

CHAMPION_OBSERVATIONS = "champion_sightings"
CHAMPION_WEEKS = "champion_weeks"
GAME_MEMBERS = "game_members"
GAME_COMPLETION = "game_completion"

_SLIDING_WEEKS = 4
# An appearance is a champion in a game. An observation is an appearance plus a week in which it was crawled.
_APPEARANCE_KEY = ("champion", "game_url")
# A game member is either a team side or a player line.
_MEMBER_KEY = ("game_url", "is_side", "name", "champion")


def _upsert_lines(store: Store, lines: DataFrame) -> None:
    load(store, LINES, LINES.clean_archive(lines))


@job
def stream_game_players_upsert(
    spark: SparkSession,
    input_dir: str,
    warehouse: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Upsert streamed player lines into players_data_staging, handling late and duplicate rows.

    The result matches `stage_game_players` regardless of batch boundaries or order.
    """
    lines = stream_input(spark, input_dir, LINES.archive, files_per_batch)
    return Staging(
        spark, run_stream(lines, warehouse, LINES.name, _upsert_lines, every).root
    ).read(LINES)


def _windows_containing(weeks: Column) -> Column:
    """Return the weeks whose sliding window includes any of `weeks`."""
    shifted = (
        F.transform(weeks, lambda week: F.date_add(week, 7 * offset))
        for offset in range(_SLIDING_WEEKS)
    )
    return F.concat(*shifted)


def _read_overlapping_observations(store: Store, observations: DataFrame) -> DataFrame:
    """Read stored observations that match `observations` on champion and game and may share a sliding window."""
    margin_days = 7 * (_SLIDING_WEEKS - 1)
    min_week, max_week = observations.agg(
        F.date_sub(F.min("week_start"), margin_days),
        F.date_add(F.max("week_start"), margin_days),
    ).first()
    candidates = store.read(CHAMPION_OBSERVATIONS).filter(
        F.col("week_start").between(min_week, max_week)
    )
    return lookup(
        candidates,
        observations.select(*_APPEARANCE_KEY).distinct(),
        _APPEARANCE_KEY,
        "left_semi",
    )


def _compute_count_deltas(appearances: DataFrame) -> DataFrame:
    """Compute count increments from each appearance's `new` weeks, given that its `old` weeks are already counted.

    Many appearances share the same weeks, so they are aggregated before the week arrays are exploded.
    """
    grouped = appearances.groupBy("champion", "new", "old").count()

    def explode_deltas(weeks: Column, count_name: str) -> DataFrame:
        return grouped.select(
            F.explode(weeks).alias("week_start"),
            "champion",
            F.col("count").alias(count_name),
        )

    new_windows = F.array_except(
        _windows_containing(F.col("new")), _windows_containing(F.col("old"))
    )
    return union_by_name(
        [
            explode_deltas(F.array_except("new", "old"), "games"),
            explode_deltas(new_windows, "games_4w"),
        ]
    )


def _update_champion_weeks(store: Store, lines: DataFrame) -> None:
    """Append the batch's new observations and add them to the weekly counts."""
    week_start = F.trunc(utc_date("scraped_at"), "week").alias("week_start")
    observations = lines.filter(is_non_empty("champion")).select(
        *_APPEARANCE_KEY, week_start, F.lit(True).alias("is_new")
    )
    stored_counts = []
    if store.has(CHAMPION_WEEKS):
        stored_counts.append(store.read(CHAMPION_WEEKS))
        observations = union_by_name(
            [
                observations,
                _read_overlapping_observations(store, observations).withColumn(
                    "is_new", F.lit(False)
                ),
            ]
        )
    # The size of these sets is bounded by the number of calendar weeks.
    new_weeks, old_weeks = (
        F.collect_set(F.when(F.col("is_new") == is_new, F.col("week_start")))
        for is_new in (True, False)
    )
    with cached(
        observations.groupBy(*_APPEARANCE_KEY).agg(
            *alias_columns(new=new_weeks, old=old_weeks)
        )
    ) as appearances:
        new_observations = appearances.select(
            *_APPEARANCE_KEY,
            F.explode(F.array_except("new", "old")).alias("week_start"),
        )
        counts = (
            union_by_name([*stored_counts, _compute_count_deltas(appearances)])
            .groupBy("week_start", "champion")
            .agg(*alias_columns(games=total("games"), games_4w=total("games_4w")))
        )
        with side_by_side(store.spark) as submit:
            submit(store.write, CHAMPION_WEEKS, counts)
            submit(
                extend,
                store,
                CHAMPION_OBSERVATIONS,
                new_observations,
                lambda df: df.sortWithinPartitions("week_start"),
            )


@job
def stream_champion_weekly(
    spark: SparkSession,
    input_dir: str,
    warehouse: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain the count of distinct games crawled per champion and week, with a four-week sliding total.

    Weeks start on Monday in UTC. A game crawled in two weeks counts in both, but only once in a
    window that spans both.
    """
    lines = stream_input(spark, input_dir, LINES.archive, files_per_batch)
    counts = run_stream(
        lines, warehouse, CHAMPION_WEEKS, _update_champion_weeks, every
    ).read(CHAMPION_WEEKS)
    return counts.filter(F.col("games") > 0)


def _deduplicate_members(members: DataFrame) -> DataFrame:
    return members.groupBy(*_MEMBER_KEY).agg(F.min("scraped_at").alias("scraped_at"))


def _compute_game_states(members: DataFrame) -> DataFrame:
    """Compute each game's side and line counts, when it was first seen, and when it became complete."""
    is_side = F.col("is_side")
    crawls = members.groupBy("game_url", "is_side", "scraped_at").count()
    totals = crawls.groupBy("game_url").agg(
        *alias_columns(
            sides=total(F.when(is_side, F.col("count"))),
            line_count=total(F.when(~is_side, F.col("count"))),
        ),
        F.min("scraped_at").alias("first_seen_at"),
    )
    # Each crawl adds at least one member, so only the first few matter, and Spark applies that limit per task.
    crawl_window = Window.partitionBy("game_url", "is_side").orderBy("scraped_at")
    earliest_crawls = crawls.withColumn(
        "crawl_no", F.row_number().over(crawl_window)
    ).filter(F.col("crawl_no") <= LINES_PER_GAME)
    has_required_count = F.sum("count").over(crawl_window) >= F.when(
        is_side, SIDES_PER_GAME
    ).otherwise(LINES_PER_GAME)
    sides_complete_at, lines_complete_at = (
        F.min(F.when(condition, F.col("scraped_at")))
        for condition in (is_side, ~is_side)
    )
    completions = (
        earliest_crawls.withColumn("enough", has_required_count)
        .filter("enough")
        .groupBy("game_url")
        .agg(
            F.when(sides_complete_at >= lines_complete_at, sides_complete_at)
            .when(sides_complete_at < lines_complete_at, lines_complete_at)
            .alias("completed_at")
        )
    )
    return totals.join(completions, "game_url", "left")


def _get_latest_states(states: DataFrame) -> DataFrame:
    """Merge states per game. New rows can only increase its counts and make its timestamps earlier."""
    return states.groupBy("game_url").agg(
        *(F.max(count_col).alias(count_col) for count_col in ("sides", "line_count")),
        *(
            F.min(timestamp_col).alias(timestamp_col)
            for timestamp_col in ("first_seen_at", "completed_at")
        ),
    )


def _track_completion(store: Store, batch: DataFrame) -> None:
    """Upsert the batch's members and recompute the state of the affected games only."""
    with cached(_deduplicate_members(batch)) as batch_members, side_by_side(
        store.spark
    ) as submit:
        members = batch_members
        if store.has(GAME_MEMBERS):
            stored_members = read_matching_rows(
                store, GAME_MEMBERS, batch_members.select("game_url")
            )
            members = _deduplicate_members(
                union_by_name([batch_members, stored_members])
            )
        submit(
            upsert,
            store,
            GAME_MEMBERS,
            batch_members,
            _MEMBER_KEY,
            _deduplicate_members,
        )
        with cached(_compute_game_states(members)) as states:
            upsert(store, GAME_COMPLETION, states, ["game_url"], _get_latest_states)


@job
def stream_game_completion(
    spark: SparkSession,
    input_dir: str,
    warehouse: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Combine the side and line streams to track when each game had both teams and all ten player lines.

    `completed_at` is a crawl time, not an arrival time, so a late row can make it earlier. It is
    null while the game is incomplete.
    """
    sides = stream_input(spark, input_dir, SIDES.archive, files_per_batch).select(
        "game_url",
        *alias_columns(is_side=F.lit(True), name="team", champion=F.lit("")),
        "scraped_at",
    )
    lines = stream_input(spark, input_dir, LINES.archive, files_per_batch).select(
        "game_url",
        *alias_columns(is_side=F.lit(False), name="player_name"),
        "champion",
        "scraped_at",
    )
    members = sides.unionByName(lines).dropna()
    return run_stream(
        members, warehouse, GAME_COMPLETION, _track_completion, every
    ).read(GAME_COMPLETION)

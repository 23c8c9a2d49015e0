"""Clean per-game team sides and player lines. Inputs are already typed, so only rows with a null key are rejected."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scrimlake.functions.values import clock_to_seconds
from scrimlake.staging.records import (
    with_reject_reason,
    missing,
    page_arrival,
    with_arrival,
    with_original,
)
from scrimlake.vocabulary import LINE_METRICS


def _null_columns(data_type: str, *columns: str) -> list[Column]:
    return [F.lit(None).cast(data_type).alias(column) for column in columns]


def _build_side_records(sides_df: DataFrame) -> DataFrame:
    """Build staging records from typed team sides with an `arrival` column."""
    return with_reject_reason(with_original(sides_df), missing("game_url", "team"))


def archived_side_records(raw_game_teams: DataFrame) -> DataFrame:
    duration = clock_to_seconds(F.col("game_time")).alias("duration_seconds")
    return _build_side_records(with_arrival(raw_game_teams.select("*", duration)))


def extracted_side_records(df: DataFrame) -> DataFrame:
    return _build_side_records(
        df.select(
            "*",
            *_null_columns("int", "duration_seconds"),
            page_arrival(F.col("block_no"))
        )
    )


def _build_line_records(lines_df: DataFrame) -> DataFrame:
    """Build staging records from typed player lines with an `arrival` column."""
    return with_reject_reason(
        with_original(lines_df), missing("game_url", "player_name", "champion")
    )


def archived_line_records(raw_game_players: DataFrame) -> DataFrame:
    return _build_line_records(with_arrival(raw_game_players))


def extracted_line_records(df: DataFrame) -> DataFrame:
    """Build records from extracted player lines. Pages list blue before red and omit roles and some metrics."""
    position = F.shiftleft((F.col("team_side") == "red").cast("bigint"), 32) + F.col(
        "row_no"
    )
    missing_columns = _null_columns(
        "int", "game_number", *(name for name in LINE_METRICS if name not in df.columns)
    )
    return _build_line_records(
        df.select(
            "*",
            *missing_columns,
            *_null_columns("string", "player_role"),
            page_arrival(position)
        )
    )

"""Clean match listings. The name, tournament and a valid date are required because they form the key."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scrimlake.functions.expressions import alias_columns
from scrimlake.functions.scores import parse_team_scores
from scrimlake.functions.urls import parse_url_list
from scrimlake.functions.values import parse_date
from scrimlake.staging.records import (
    ARRIVAL,
    ORIGINAL,
    with_reject_reason,
    missing,
    page_arrival,
    with_arrival,
    with_original,
)


def _build_match_records(listings_df: DataFrame) -> DataFrame:
    """Build staging records from match rows with an `arrival` column, a string date and an array of game URLs."""
    df = with_original(listings_df).withColumn("scores", parse_team_scores("score"))
    cleaned_df = df.select(
        "match_name",
        *alias_columns(
            tournament_name="tournament", match_date=parse_date("match_date")
        ),
        *("match_url", "team1", "team2", "winner", "loser", "score", "scores.*"),
        *("match_type", "patch", "bo", "game_urls", ARRIVAL, ORIGINAL),
    )
    return with_reject_reason(
        cleaned_df,
        missing("match_name", "tournament_name")
        | {"bad_match_date": F.isnull("match_date")},
    )


def archived_match_records(raw_matches: DataFrame) -> DataFrame:
    df = with_original(raw_matches).withColumn(
        "game_urls", parse_url_list(F.col("game_urls"))
    )
    return _build_match_records(with_arrival(df))


def extracted_match_records(df: DataFrame) -> DataFrame:
    return _build_match_records(df.select("*", page_arrival(F.col("row_no"))))

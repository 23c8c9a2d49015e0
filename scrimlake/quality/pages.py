"""Consistency checks across the site's pages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scrimlake.extract.games import best_of_rows
from scrimlake.extract.lists import match_rows
from scrimlake.extract.pages import site_pages
from scrimlake.functions.expressions import first_true_name
from scrimlake.functions.urls import site_game_id
from scrimlake.registry import job
from scrimlake.staging.tables import accepted


def _get_latest_per_match(df: DataFrame, url_column: str, *columns: str) -> DataFrame:
    """Return `columns` from the latest fetch of each site_match_id in `url_column`; ties go to the greatest values."""
    return (
        df.withColumn("site_match_id", site_game_id(url_column))
        .dropna(subset="site_match_id")
        .groupBy("site_match_id")
        .agg(F.max(F.struct("fetched_at", "page_id", *columns)).alias("newest"))
        .select("site_match_id", *(f"newest.{column}" for column in columns))
    )


@job
def dq_series_lengths(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare the series length inferred from each match's score with the one on its summary page.

    Load jobs infer the length from the score to avoid an extra fetch per match. The verdict is
    'unknown' for a forfeit and 'differs' for a drawn or unfinished series; this check shows how often
    each occurs. It compares the latest listing of a match with its latest parseable summary.
    """
    pages = site_pages(spark, input_dir)
    listing_columns = ("match_name", "tournament", "score")
    listings = _get_latest_per_match(
        accepted(match_rows(pages)), "match_url", "row_no", *listing_columns, "bo"
    )
    summaries = _get_latest_per_match(
        best_of_rows(pages).dropna(subset="best_of"), "url", "best_of"
    )
    verdicts = {
        "unknown": F.isnull("bo"),
        "agrees": F.col("bo") == F.col("best_of"),
        "differs": F.lit(True),
    }
    return listings.join(summaries, "site_match_id").select(
        "site_match_id",
        *listing_columns,
        F.col("bo").alias("implied_best_of"),
        F.col("best_of").alias("stated_best_of"),
        first_true_name(verdicts).alias("verdict"),
    )

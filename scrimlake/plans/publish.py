"""Publish the exported tournament files to the store that serves the player pages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scrimlake.datasets.objects import select_dataset_files, dataset_name
from scrimlake.datasets.profiles import (
    RADAR_HEADERS,
    summarize_player_names,
    get_radar_metrics,
)
from scrimlake.extract.pages import (
    FETCH_COLUMNS,
    fetch_failure_reason,
    filter_by_kind,
    site_pages,
)
from scrimlake.functions.expressions import alias_columns
from scrimlake.operators.joins import lookup, union_by_name
from scrimlake.operators.merge import aggregate_by, upsert
from scrimlake.plans.exports import build_tournament_objects
from scrimlake.registry import job
from scrimlake.session import cached
from scrimlake.sources.inputs import PUBLISHED_OBJECTS, read_input
from scrimlake.sources.store import REASON, open_store, quarantine_table_name


def _get_latest_objects(objects: DataFrame) -> DataFrame:
    """Deduplicate objects by key, preferring a new export (null origin) over the stored object."""
    is_export = F.col("origin").isNull()
    origin = (
        F.when(~F.col("is_exported"), F.col("was"))
        .when(F.col("was") != "added", "replaced")
        .otherwise("added")
    )
    content = F.max_by(F.struct("modified_at", "body"), is_export)
    aggregates = alias_columns(
        content=content, was=F.max("origin"), is_exported=F.bool_or(is_export)
    )
    return aggregate_by(objects, ["object_key"], *aggregates).select(
        "object_key", "content.*", origin.alias("origin")
    )


@job
def player_pages_publish(
    spark: SparkSession, input_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Publish each tournament's exported file to the player pages, and return all published profiles.

    Exports are upserted into player_page_objects, which is seeded from bucket_files; pass `warehouse`
    to the dataset jobs to read it. An export's origin is 'added', or 'replaced' if it overwrites a seeded
    object; other seeded objects are 'kept'. If a tournament's page fetch failed, its file is retained and the
    page is quarantined in player_page_objects_rejects. A dataset without players yields one row with player_name ''.
    """
    pages = site_pages(spark, input_dir)
    store = open_store(spark, warehouse)
    objects = build_tournament_objects(pages).withColumn(
        "origin", F.lit(None).cast("string")
    )
    if not store.has(PUBLISHED_OBJECTS):
        objects = union_by_name(
            [
                objects,
                read_input(spark, input_dir, "bucket_files").withColumn(
                    "origin", F.lit("kept")
                ),
            ]
        )
    with cached(objects):
        upsert(store, PUBLISHED_OBJECTS, objects, ["object_key"], _get_latest_objects)
    fetches_df = filter_by_kind(pages, "tournament_players").select(
        *FETCH_COLUMNS, fetch_failure_reason().alias(REASON)
    )
    store.write(
        quarantine_table_name(PUBLISHED_OBJECTS), fetches_df.dropna(subset=REASON)
    )
    store.commit()

    published_df = store.read(PUBLISHED_OBJECTS)
    datasets_df = select_dataset_files(published_df, "origin").select(
        "object_key", dataset_name(), "origin"
    )
    players_df = summarize_player_names(published_df).join(
        get_radar_metrics(published_df), ["object_key", "player_name"]
    )
    return lookup(players_df, datasets_df, "object_key", "right").select(
        "object_key",
        F.coalesce("player_name", F.lit("")).alias("player_name"),
        *("dataset_name", "origin", "name_no"),
        *(F.col("figures")[metric].alias(metric.lower()) for metric in RADAR_HEADERS),
    )

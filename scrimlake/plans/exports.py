"""CSV exports of the player pages."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scrimlake.extract.lists import player_rows, tournament_player_tables
from scrimlake.extract.menus import EARLY_SEASONS, in_scope, player_list_scope
from scrimlake.extract.pages import site_pages
from scrimlake.functions.csv_text import format_csv, parse_csv
from scrimlake.functions.expressions import drop_first, evaluate_once, alias_columns
from scrimlake.operators.partitions import ensure_min_parallelism
from scrimlake.registry import job
from scrimlake.sources.inputs import TOURNAMENT_OBJECTS
from scrimlake.sources.store import Store, open_store
from scrimlake.staging.cleaning.players import parse_player_fields
from scrimlake.staging.tables import accepted

TOURNAMENT_FILES = "tournament_csv"
PLAYERS_FILES = "players_csv"

# Leaves room for a hash suffix within the 255-byte file name limit.
_MAX_FOLDER_NAME_LENGTH = 200


def _safe_folder_name(file_name: Column) -> Column:
    """Return the file name if it is valid on all file systems, otherwise a sanitised ASCII name with a hash suffix."""
    sanitised = F.left(
        F.regexp_replace(file_name, r"[^\w &(),.-]", "_"),
        F.lit(_MAX_FOLDER_NAME_LENGTH),
    )
    return F.when(sanitised == file_name, file_name).otherwise(
        F.concat(sanitised, F.lit("~"), F.md5(file_name))
    )


def tournament_csv_folder(store: Store, file_name: str) -> str:
    """Return the partition folder whose single part file is the current export of `file_name`."""
    row = (
        store.read(TOURNAMENT_OBJECTS)
        .filter(F.col("object_key") == file_name)
        .select("folder")
        .first()
    )
    if row is None:
        raise LookupError(f"no file {file_name!r} has been exported")
    return f"{store.paths(TOURNAMENT_FILES)[0]}/file_name={row.folder}"


def build_tournament_objects(pages: DataFrame) -> DataFrame:
    """Build one CSV object for each tournament that has players, using the bucket_files schema."""
    body = format_csv(F.array_prepend("rows", F.col("header")))
    return tournament_player_tables(pages).select(
        *alias_columns(object_key="file_name", modified_at="fetched_at", body=body)
    )


@job
def tournament_csv_export(
    spark: SparkSession, input_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Write one CSV file per tournament from its latest player page, and return one row per written cell.

    Use `tournament_csv_folder` to locate a file by name. The files are also stored in the table
    `tournament_csv_objects`, which the dataset jobs read when `warehouse` is passed to them.
    """
    objects_df = build_tournament_objects(site_pages(spark, input_dir)).withColumn(
        "folder", _safe_folder_name(F.col("object_key"))
    )
    store = open_store(spark, warehouse)
    store.write(TOURNAMENT_OBJECTS, objects_df)
    files_df = store.read(TOURNAMENT_OBJECTS).withColumnRenamed(
        "object_key", "file_name"
    )
    # Strip the trailing newline, because the text writer appends its own.
    text_df = files_df.select(
        *alias_columns(file_name="folder", body=F.regexp_replace("body", r"\n\z", ""))
    )
    store.write(
        TOURNAMENT_FILES,
        ensure_min_parallelism(text_df, "file_name"),
        "text",
        partition_by=["file_name"],
    )
    store.commit()
    return (
        files_df.select("file_name", evaluate_once(table=parse_csv("body")))
        .withColumn("headers", F.get("table", 0))
        .select(
            "file_name",
            "headers",
            F.posexplode(drop_first("table")).alias("row_at", "cells"),
        )
        .select(
            "file_name",
            "row_at",
            F.posexplode(F.arrays_zip("headers", "cells")).alias("column_at", "cell"),
        )
        .select(
            "file_name",
            *alias_columns(
                row_no=F.col("row_at") + 1, column_no=F.col("column_at") + 1
            ),
            *alias_columns(header="cell.headers", cell_text="cell.cells"),
        )
    )


@job
def players_csv_export(
    spark: SparkSession,
    input_dir: str,
    warehouse: str | None = None,
    strip_dmg_pct: bool = False,
) -> DataFrame:
    """Export typed player statistics for the later seasons to CSV, and return the data read back from the export.

    This is a flat file for spreadsheets, with one row per row of each fetched list. Rows are not deduplicated,
    so a player on two pages appears twice, and no name is rejected. Each run overwrites the previous export.
    `strip_dmg_pct` allows a percent sign in dmg_pct values.
    """
    pages = site_pages(spark, input_dir)
    players_df = accepted(
        player_rows(in_scope(pages, player_list_scope(pages, EARLY_SEASONS)))
    )
    return open_store(spark, warehouse).save(
        PLAYERS_FILES, players_df.select(*parse_player_fields(strip_dmg_pct)), "csv"
    )

"""Read the crawler's tables, each stored in the input folder as a NAME.parquet file or folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scrimlake.sources.folders import HadoopFolder
from scrimlake.sources.store import Store
from scrimlake.vocabulary import TEAM_METRICS

# Warehouse tables that can be used in place of bucket_files.
PUBLISHED_OBJECTS = "player_page_objects"
TOURNAMENT_OBJECTS = "tournament_csv_objects"

_RECORD_METADATA_DDL = "record_id bigint, scraped_at timestamp"
_TEAM_FIELDS = ("team_name", "region", *TEAM_METRICS, "season", "split")

SCHEMAS = {
    "site_pages": "page_id bigint, fetched_at timestamp, url string, kind string, http_status int, html string",
    "tournament_docs": "doc_id bigint, scraped_at timestamp, body string",
    "raw_players": f"{_RECORD_METADATA_DDL}, payload string",
    "raw_teams": f"{_RECORD_METADATA_DDL}, "
    + ", ".join(f"{field} string" for field in _TEAM_FIELDS),
    "raw_matches": (
        f"{_RECORD_METADATA_DDL}, match_name string, tournament string, match_url string, team1 string, team2 string, "
        "winner string, loser string, score string, match_type string, patch string, match_date string, "
        "bo int, game_urls string"
    ),
    "raw_game_teams": (
        f"{_RECORD_METADATA_DDL}, game_url string, team string, team_side string, game_result string, kills int, "
        "towers int, dragons int, barons int, gold string, first_blood boolean, first_tower boolean, "
        "dragon_types array<string>, bans array<string>, picks array<string>, game_time string"
    ),
    "raw_game_players": (
        f"{_RECORD_METADATA_DDL}, game_url string, game_number int, player_name string, team_side string, champion string, "
        "kills int, deaths int, assists int, cs int, player_role string, gold_earned int, damage_dealt int, "
        "wards_placed int, wards_killed int, vision_score int"
    ),
    "bucket_files": "object_key string, modified_at timestamp, body string",
    "snapshot_files": "file_id bigint, stored_at timestamp, object_key string, body string",
    "compare_requests": (
        "request_id bigint, requested_at timestamp, dataset_a string, player_a string, "
        "dataset_b string, player_b string"
    ),
}


def read_input(spark: SparkSession, input_dir: str, table: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[table]).parquet(f"{input_dir}/{table}.parquet")


def has_input(spark: SparkSession, input_dir: str, table: str) -> bool:
    return HadoopFolder(spark, input_dir).exists(f"{table}.parquet")


def get_input_state(spark: SparkSession, input_dir: str) -> dict[str, list[int]]:
    """Return each input table's size and modification time, used to detect new data."""
    folder = HadoopFolder(spark, input_dir)
    names = filter(folder.exists, (f"{table}.parquet" for table in SCHEMAS))
    return {name: [folder.size(name), folder.modified_at(name)] for name in names}


def read_stored_objects(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the object store that backs the player pages, using the bucket_files schema.

    For an input folder, read the bucket_files table. For a warehouse, read the published objects,
    falling back to the exported tournament files. For any other folder, read its files directly.
    """
    if has_input(spark, input_dir, "bucket_files"):
        return read_input(spark, input_dir, "bucket_files")
    store = Store(spark, input_dir)
    if not store.tables():
        return read_files(spark, input_dir)
    objects = store.read(
        PUBLISHED_OBJECTS if store.has(PUBLISHED_OBJECTS) else TOURNAMENT_OBJECTS
    )
    return objects.select("object_key", "modified_at", "body")


def read_files(spark: SparkSession, folder: str, name_pattern: str = "*") -> DataFrame:
    """Read a folder's UTF-8 files recursively, using the bucket_files schema.

    As usual, Spark skips empty files and files whose names start with '_' or '.'.
    """
    files = spark.read.load(
        folder, "binaryFile", recursiveFileLookup=True, pathGlobFilter=name_pattern
    )
    return files.select(
        F.substr("path", F.lit(len(HadoopFolder(spark, folder).uri()) + 2)).alias(
            "object_key"
        ),
        F.col("modificationTime").alias("modified_at"),
        F.make_valid_utf8(F.col("content").cast("string")).alias("body"),
    )


def stream_input(
    spark: SparkSession, input_dir: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a streaming file source."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if HadoopFolder(spark, input_dir).is_folder(f"{table}.parquet"):
        return reader.parquet(f"{input_dir}/{table}.parquet")
    # The file source accepts a folder or a glob but not a single file, so match the file with a glob.
    return reader.parquet(f"{input_dir}/{{{table}.parquet}}")

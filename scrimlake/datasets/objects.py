"""Find datasets in the object store and summarize the contents of stored objects."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scrimlake.functions.csv_text import split_csv_records
from scrimlake.functions.expressions import evaluate_once
from scrimlake.functions.json_text import is_json, json_type
from scrimlake.functions.text import is_non_empty, trim_whitespace
from scrimlake.registry import job
from scrimlake.sources.inputs import read_input, read_stored_objects

DATASET_SUFFIX = ".csv"


def select_dataset_files(objects: DataFrame, *extra_columns: str) -> DataFrame:
    """Select object_key, body and `extra_columns` for each dataset (a CSV file of one tournament's players)."""
    return objects.filter(F.col("object_key").endswith(DATASET_SUFFIX)).select(
        "object_key", "body", *extra_columns
    )


def dataset_name() -> Column:
    return F.replace("object_key", F.lit(DATASET_SUFFIX)).alias("dataset_name")


def build_object_key(name: Column | str) -> Column:
    return F.concat(name, F.lit(DATASET_SUFFIX))


def get_dataset_file(objects: DataFrame, name: str) -> DataFrame:
    """Return the `select_dataset_files` row for `name`. Raise LookupError if missing; empty datasets are allowed."""
    dataset_file = select_dataset_files(objects).filter(
        F.col("object_key") == name + DATASET_SUFFIX
    )
    if dataset_file.isEmpty():
        raise LookupError(f"there is no dataset {name!r}")
    return dataset_file


@job
def dataset_catalogue(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the available datasets, named by object key with every '.csv' removed.

    Only object keys are read. A key must end in lowercase '.csv' to count as a dataset.
    """
    return select_dataset_files(read_stored_objects(spark, input_dir)).select(
        "object_key", dataset_name()
    )


@job
def dataset_lookup(
    spark: SparkSession, input_dir: str, requests_dir: str | None = None
) -> DataFrame:
    """Report the lookup status and player row count of each dataset referenced by a comparison request.

    A missing file is 'not_found', a null or blank file is 'unreadable', and a header-only file is
    'found' with zero players. compare_requests is read from `requests_dir`, which defaults to `input_dir`.
    """
    request_counts = (
        read_input(spark, requests_dir or input_dir, "compare_requests")
        .select(F.explode(F.array("dataset_a", "dataset_b")).alias("dataset_name"))
        .dropna()
        .groupBy("dataset_name")
        .agg(F.count("*").alias("requests"))
    )
    is_readable = is_non_empty(trim_whitespace("body"))
    player_row_count = F.greatest(F.size(split_csv_records("body")) - 1, F.lit(0)).cast(
        "bigint"
    )
    files = select_dataset_files(read_stored_objects(spark, input_dir)).select(
        "object_key",
        F.when(is_readable, "found").otherwise("unreadable").alias("lookup_status"),
        F.when(is_readable, player_row_count).alias("player_rows"),
    )
    lookup_results = request_counts.withColumn(
        "object_key", build_object_key("dataset_name")
    ).join(files, "object_key", "left")
    return lookup_results.drop("object_key").fillna({"lookup_status": "not_found"})


def summarize_objects(objects: DataFrame) -> DataFrame:
    """Return each object's JSON type and entry count, or its raw body if it is not valid JSON."""
    body = F.col("body")
    text = F.col("text")
    is_valid_json = F.col("parses")
    json_keys = F.array_distinct(F.json_object_keys(text))
    return (
        objects.withColumn("text", trim_whitespace(body))
        .select("*", evaluate_once(parses=is_json(text)))
        .select(
            "object_key",
            F.when(is_valid_json, json_type(text))
            .when(body.isNull(), "missing")
            .otherwise("text")
            .alias("content_type"),
            F.when(
                is_valid_json,
                F.coalesce(F.json_array_length(text), F.array_size(json_keys)),
            ).alias("entries"),
            F.when(~is_valid_json, body).alias("raw_text"),
        )
    )


@job
def json_or_raw_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Parse each stored object as JSON, falling back to raw text.

    `content_type` is the JSON type, 'text' or 'missing', and `entries` counts an array's elements
    or an object's keys. Malformed content never fails the job.
    """
    return summarize_objects(read_stored_objects(spark, input_dir))

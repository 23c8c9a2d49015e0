"""Data for the player pages: the name picker, radar chart, detail table and player comparison."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scrimlake.datasets.cells import get_cell_by_header, parse_dataset_rows, typed_cells
from scrimlake.datasets.objects import select_dataset_files, build_object_key
from scrimlake.functions.expressions import alias_columns, named_struct
from scrimlake.functions.values import number
from scrimlake.operators.joins import lookup
from scrimlake.operators.merge import aggregate_by
from scrimlake.registry import job
from scrimlake.sources.inputs import read_input, read_stored_objects

# Radar axes in display order, mapped to their CSV headers ('FB ' has a trailing space).
RADAR_HEADERS = {
    "KDA": "KDA",
    "CSM": "CSM",
    "GPM": "GPM",
    "KP": "KP",
    "DPM": "DPM",
    "GD15": "GD15",
    "CSD15": "CSD15",
    "FB": "FB ",
}
# Axes plotted as absolute values, and the chart's upper bound.
_ABSOLUTE_VALUE_AXES = ("GD15", "CSD15", "FB")
_RADAR_MAX_VALUE = 100.0
# Columns shown in the player page heading rather than in the detail table.
_HEADING_COLUMNS = ("Player", "Country")

_PLAYER_KEY = ("object_key", "player_name")


def _get_player_rows(objects: DataFrame) -> DataFrame:
    rows = parse_dataset_rows(select_dataset_files(objects))
    return rows.withColumn("player_name", get_cell_by_header("Player")).filter(
        F.col("player_name").isNotNull()
    )


def _get_first_value_per_player(
    df: DataFrame, column_name: str, value: Column
) -> DataFrame:
    """Return `value` from the first row for each dataset and player."""
    return aggregate_by(
        df.withColumn(column_name, value),
        _PLAYER_KEY,
        F.min_by(column_name, "row_no").alias(column_name),
    )


def get_radar_metrics(objects: DataFrame) -> DataFrame:
    """Return a `figures` struct per dataset and player, with one metric per axis, defaulting to 0."""
    metrics = {
        axis: F.coalesce(number(get_cell_by_header(header)), F.lit(0.0))
        for axis, header in RADAR_HEADERS.items()
    }
    return _get_first_value_per_player(
        _get_player_rows(objects), "figures", named_struct(**metrics)
    )


def summarize_player_names(objects: DataFrame) -> DataFrame:
    """Return name_no, first_row_no and row_count for each dataset and player."""
    name_stats = (
        _get_player_rows(objects)
        .groupBy(*_PLAYER_KEY)
        .agg(*alias_columns(first_row_no=F.min("row_no"), row_count=F.count("*")))
    )
    # Each dataset comes from a single input value, so its window partition fits in one task.
    name_no = F.row_number().over(
        Window.partitionBy("object_key").orderBy("first_row_no")
    )
    return name_stats.select(
        *_PLAYER_KEY, name_no.alias("name_no"), "first_row_no", "row_count"
    )


def _clip_axis_value(metrics: Column, axis: str) -> Column:
    return F.least(
        F.abs(metrics[axis]) if axis in _ABSOLUTE_VALUE_AXES else metrics[axis],
        F.lit(_RADAR_MAX_VALUE),
    )


@job
def dataset_player_names(spark: SparkSession, input_dir: str) -> DataFrame:
    """List each dataset's distinct player names, numbered in order of first occurrence.

    The result populates the player picker. A `row_count` above 1 indicates a duplicate name within
    a file.
    """
    return summarize_player_names(read_stored_objects(spark, input_dir))


@job
def player_radar(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the plotted and original values for the eight axes of each player's radar chart.

    Missing or non-numeric metrics default to 0. Plotted values are capped at 100 without rescaling,
    and GD15, CSD15 and FB use absolute values. For duplicate player names, the first row is used.
    """
    metrics = F.col("figures")
    axes = (
        named_struct(
            subject=F.lit(axis),
            radar_value=_clip_axis_value(metrics, axis),
            original_value=metrics[axis],
        )
        for axis in RADAR_HEADERS
    )
    return get_radar_metrics(read_stored_objects(spark, input_dir)).select(
        *_PLAYER_KEY, F.inline(F.array(*axes))
    )


@job
def player_detail(spark: SparkSession, input_dir: str) -> DataFrame:
    """Format each player's metrics for display, with numbers to two decimal places.

    `display_no` is the position in the detail table, which follows the file's column order,
    excluding name and country.
    """

    def format_cell(cell: Column) -> Column:
        text = F.when(cell.cell_number.isNull(), cell.cell_text).otherwise(
            F.format_string("%.2f", cell.cell_number)
        )
        return named_struct(column_name=cell.column_name, display_text=text)

    details = F.transform(
        F.filter(typed_cells(), lambda cell: ~cell.column_name.isin(*_HEADING_COLUMNS)),
        format_cell,
    )
    return (
        _get_first_value_per_player(
            _get_player_rows(read_stored_objects(spark, input_dir)), "details", details
        )
        .select(*_PLAYER_KEY, F.posexplode("details").alias("index", "detail"))
        .select(
            *_PLAYER_KEY,
            "detail.column_name",
            (F.col("index") + 1).alias("display_no"),
            "detail.display_text",
        )
    )


@job
def player_compare(
    spark: SparkSession, input_dir: str, requests_dir: str | None = None
) -> DataFrame:
    """Return both players' radar values for each comparison request where both players are found.

    Each player is looked up in their own dataset, so comparisons can span tournaments.
    compare_requests is read from `requests_dir`, which defaults to `input_dir`.
    """
    profiles = get_radar_metrics(read_stored_objects(spark, input_dir))
    requests = read_input(spark, requests_dir or input_dir, "compare_requests")
    for side in "ab":
        keyed_requests = requests.withColumns(
            {
                "object_key": build_object_key(f"dataset_{side}"),
                "player_name": F.col(f"player_{side}"),
            }
        )
        requests = lookup(
            keyed_requests,
            profiles.withColumnRenamed("figures", side),
            _PLAYER_KEY,
            "inner",
        )

    def build_axis_comparison(axis: str) -> Column:
        clipped_values = {
            f"value_{side}": _clip_axis_value(F.col(side), axis) for side in "ab"
        }
        original_values = {f"original_{side}": F.col(side)[axis] for side in "ab"}
        return named_struct(subject=F.lit(axis), **clipped_values, **original_values)

    return requests.select(
        "request_id", F.inline(F.array(*map(build_axis_comparison, RADAR_HEADERS)))
    )

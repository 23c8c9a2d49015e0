"""Parse each dataset using its own header, and infer its column types without a shuffle."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scrimlake.datasets.objects import get_dataset_file, select_dataset_files
from scrimlake.functions.csv_text import parse_csv
from scrimlake.functions.expressions import drop_first, evaluate_once, named_struct
from scrimlake.functions.values import number
from scrimlake.operators.partitions import ensure_min_parallelism
from scrimlake.registry import job
from scrimlake.sources.inputs import read_stored_objects

# Cell values treated as null.
_NULL_VALUES = ("", "NaN")


def parse_dataset_rows(files: DataFrame) -> DataFrame:
    """Parse CSV files into one row per data record: object_key, row_no, `names`, `columns` and `cells`.

    `names` holds the file's headers in order, keeping the first of any duplicates. `columns` holds a
    (name, is_number) struct per header, and `cells` holds the row's string values, null where missing.
    """
    parsed_files = ensure_min_parallelism(files, "object_key").select(
        "object_key", evaluate_once(table=parse_csv("body"))
    )
    header = F.get("table", 0)
    column_names = F.array_distinct(header)
    column_indices = F.transform(
        column_names, lambda name: (F.array_position(header, name) - 1).cast("int")
    )

    def align_to_header(cells: Column) -> Column:
        return F.transform(
            "places",
            lambda i: F.when(~F.get(cells, i).isin(*_NULL_VALUES), F.get(cells, i)),
        )

    def infer_column_type(name: Column, index: Column) -> Column:
        is_numeric = F.forall(
            "rows",
            lambda cells: F.get(cells, index).isNull()
            | number(F.get(cells, index)).isNotNull(),
        )
        return named_struct(name=name, is_number=is_numeric)

    return (
        parsed_files.withColumn("places", column_indices)
        .select(
            "object_key",
            evaluate_once(
                names=column_names,
                rows=F.transform(drop_first("table"), align_to_header),
            ),
        )
        .withColumn("columns", F.transform("names", infer_column_type))
        .select(
            "object_key",
            "names",
            "columns",
            F.posexplode("rows").alias("index", "cells"),
        )
        .select(
            "object_key",
            (F.col("index") + 1).alias("row_no"),
            "names",
            "columns",
            "cells",
        )
    )


def get_cell_by_header(header: str) -> Column:
    """Look up a cell by header in a `parse_dataset_rows` row; null if the value or column is missing."""
    return F.get("cells", (F.array_position("names", header) - 1).cast("int"))


def typed_cells() -> Column:
    """Return a `parse_dataset_rows` row's cells as (column_name, column_type, cell_text, cell_number) structs."""

    def build_typed_cell(column: Column, text: Column) -> Column:
        return named_struct(
            column_name=column["name"],
            column_type=F.when(column.is_number, "number").otherwise("text"),
            cell_text=F.coalesce(text, F.lit("")),
            cell_number=F.when(column.is_number, number(text)),
        )

    return F.zip_with("columns", "cells", build_typed_cell)


def read_dataset_table(spark: SparkSession, input_dir: str, dataset: str) -> DataFrame:
    """Read a dataset with an inferred schema of double and string columns; raise LookupError if not found."""
    rows = parse_dataset_rows(
        get_dataset_file(read_stored_objects(spark, input_dir), dataset)
    )
    (columns,) = rows.select("columns").first() or ([],)
    cells = [(F.get("cells", i), column) for i, column in enumerate(columns)]
    return rows.select(
        [
            (number(cell) if column.is_number else cell).alias(column["name"])
            for cell, column in cells
        ]
    )


@job
def dataset_records(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return one row per cell of every dataset, with column types inferred per file.

    A column's type is 'number' if all its non-missing cells are numeric, otherwise 'text'. Missing
    cells (empty, 'NaN' or past the end of a short row) have the text ''.
    """
    rows = parse_dataset_rows(
        select_dataset_files(read_stored_objects(spark, input_dir))
    )
    return rows.select("object_key", "row_no", F.inline(typed_cells()))


@job
def dataset_served_rows(
    spark: SparkSession, input_dir: str, dataset: str | None = None
) -> DataFrame:
    """Serialize each data row as JSON for the player pages, with numbers unquoted and missing cells as ''.

    If `dataset` is given, read only that dataset and raise LookupError if it does not exist.
    """
    objects = read_stored_objects(spark, input_dir)
    files = (
        select_dataset_files(objects)
        if dataset is None
        else get_dataset_file(objects, dataset)
    )

    def to_map_entry(cell: Column) -> Column:
        return F.struct(
            cell.column_name,
            F.coalesce(
                cell.cell_number.cast("variant"), cell.cell_text.cast("variant")
            ),
        )

    record_json = F.to_json(
        F.map_from_entries(F.transform(typed_cells(), to_map_entry))
    )
    return parse_dataset_rows(files).select(
        "object_key", "row_no", record_json.alias("record_json")
    )

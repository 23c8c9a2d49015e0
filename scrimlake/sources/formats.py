"""Read and write folders of Parquet, JSON, CSV or text files with options that round-trip values losslessly."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

_LOSSLESS_TEXT_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
    "mode": "FAILFAST",
}
_FORMAT_OPTIONS = {
    "parquet": {},
    "text": {"wholetext": "true"},
    "json": _LOSSLESS_TEXT_OPTIONS,
    "csv": {
        **_LOSSLESS_TEXT_OPTIONS,
        "header": "true",
        "escape": '"',
        "multiLine": "true",
        "lineSep": "\n",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
}


def write_files(
    df: DataFrame,
    path: str,
    file_format: str = "parquet",
    partition_by: Sequence[str] = (),
) -> None:
    """Write to a folder that must not exist yet. CSV does not support arrays, so they are serialized as JSON."""
    if file_format == "csv":
        array_columns = [
            field.name for field in df.schema if isinstance(field.dataType, ArrayType)
        ]
        df = df.withColumns({name: F.to_json(name) for name in array_columns})
    df.write.format(file_format).options(**_FORMAT_OPTIONS[file_format]).partitionBy(
        *partition_by
    ).save(path)


def read_folders(
    spark: SparkSession, paths: Sequence[str], file_format: str, schema: StructType
) -> DataFrame:
    """Read the output of `write_files` with an explicit schema, returning columns in schema order."""
    if not paths:
        return spark.createDataFrame([], schema).limit(0)
    # An unquoted empty CSV field is always null; with the default nullValue a quoted one would be too.
    reader = (
        spark.read.option("nullValue", "\0") if file_format == "csv" else spark.read
    )
    return reader.load(
        list(paths), file_format, schema, **_FORMAT_OPTIONS[file_format]
    ).select(*schema.names)

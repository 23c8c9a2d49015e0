"""Corpus table readers and shared helpers for keying documents and adding result columns."""

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from scrimlake.functions.expressions import alias_columns
from scrimlake.llm.arrays import iter_slices
from scrimlake.operators.joins import lookup
from scrimlake.operators.partitions import ensure_min_parallelism

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Composite document key. The column order also defines the document sort order.
DOC_KEY = ["id", "checksum"]
ROW_COLUMN = "row"
SLICE_SIZE = 1 << 20

_DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
_LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"
_NULL_ID_SENTINEL = (1 << 63) - 1


def read_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read the `documents` table from a corpus directory."""
    return ensure_min_parallelism(
        spark.read.schema(_DOCUMENTS_SCHEMA).parquet(f"{corpus_dir}/documents.parquet"),
        "doc_id",
    )


def read_labels(spark: SparkSession, corpus_dir: str, label_col: str) -> DataFrame:
    """Read `doc_id` and the given column, aliased as `label`, from the `labels` table."""
    return (
        spark.read.schema(_LABELS_SCHEMA)
        .parquet(f"{corpus_dir}/labels.parquet")
        .select("doc_id", *alias_columns(label=label_col))
    )


def sanitized_text() -> Column:
    """Return `text` with null replaced by an empty string and invalid UTF-8 replaced by U+FFFD."""
    return F.make_valid_utf8(F.coalesce("text", F.lit("")))


def document_key() -> dict[str, Column]:
    """Return the DOC_KEY expressions. They are never null and distinguish different texts that share an id."""
    return {
        "id": F.coalesce(F.col("doc_id").cast("bigint"), F.lit(_NULL_ID_SENTINEL)),
        "checksum": F.xxhash64("text"),
    }


def pack_rows(docs: DataFrame, **columns: Column | str) -> DataFrame:
    """Select the given columns, nesting the input row in the ROW_COLUMN struct to avoid name collisions."""
    return docs.select(F.struct("*").alias(ROW_COLUMN), *alias_columns(**columns))


def unpack_rows(rows: DataFrame, **result_columns: Column | str) -> DataFrame:
    """Restore the rows nested by `pack_rows` and add result columns, replacing input columns of the same name."""
    columns = []
    for name in rows.schema[ROW_COLUMN].dataType.names:
        is_replaced = name.lower() in result_columns
        columns += (
            alias_columns(**{name.lower(): result_columns.pop(name.lower())})
            if is_replaced
            else [F.col(ROW_COLUMN)[name].alias(name)]
        )
    return rows.select(*columns, *alias_columns(**result_columns))


def join_on_doc_key(
    rows: DataFrame, annotations: DataFrame, how: str = "left"
) -> DataFrame:
    """Join rows to a narrow annotations table that has at most one row per DOC_KEY.

    The annotations grow with the corpus, so they are never broadcast. A shuffle hash join builds
    a hash table of them per partition, which also avoids sorting the texts.
    """
    return lookup(rows, annotations.hint("shuffle_hash"), DOC_KEY, how)


def make_batched_udf(
    batch_fn: Callable[[pa.Array], Sequence | pa.Array],
    return_type: str,
    slice_size: int = SLICE_SIZE,
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies `batch_fn` to about `slice_size` bytes or elements of a column at a time.

    An oversized value gets its own slice, so task memory scales with the longest document, not the Arrow batch.
    """
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for values in iter_slices(batch, slice_size):
                yield pa.array(batch_fn(values), arrow_type)

    # The UDF is deterministic. It is marked otherwise only to stop Catalyst from duplicating it in a downstream filter.
    return F.arrow_udf(apply, spark_type).asNondeterministic()


def with_struct_fields(docs: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of a struct expression as a top-level result column."""
    rows = pack_rows(docs, measures=struct_col)
    return unpack_rows(
        rows,
        **{
            name: F.col("measures")[name]
            for name in rows.schema["measures"].dataType.names
        },
    )


def exclude_documents(docs: DataFrame, excluded_keys: DataFrame) -> DataFrame:
    """Deduplicate documents by DOC_KEY and remove those in `excluded_keys`.

    Among rows with the same id and text, the one whose other columns sort first as JSON is kept.
    """
    tie_breaker = F.to_json(F.col(ROW_COLUMN).dropFields("text"))
    ranked = pack_rows(docs, **document_key()).withColumn(
        "delivery",
        F.row_number().over(Window.partitionBy(*DOC_KEY).orderBy(tie_breaker)),
    )
    return unpack_rows(
        ranked.where(F.col("delivery") == 1).join(
            excluded_keys.select(*DOC_KEY), DOC_KEY, "left_anti"
        )
    )

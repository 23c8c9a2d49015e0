"""Exact deduplication: group documents by a 128-bit hash, then confirm matches byte by byte."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scrimlake.functions.expressions import alias_columns
from scrimlake.llm.corpus import (
    WHITESPACE_PATTERN,
    DOC_KEY,
    ROW_COLUMN,
    document_key,
    pack_rows,
    join_on_doc_key,
    unpack_rows,
    exclude_documents,
)
from scrimlake.operators.joins import lookup
from scrimlake.sources.scratch import materialize

TextTransform = Callable[[Column], Column]


def without_blanks(text: Column) -> Column:
    """Remove all ASCII whitespace from the text."""
    return F.regexp_replace(text, WHITESPACE_PATTERN, "")


def md5_bytes(content: Column) -> Column:
    return F.unhex(F.md5(content))


def find_exact_copies(
    docs: DataFrame,
    normalise: TextTransform = without_blanks,
    digest: TextTransform = md5_bytes,
) -> DataFrame:
    """Group rows by normalised text and add `keep_id`, `group_size` and `kept`.

    Each group keeps the row with the longest original text in code points, breaking ties by the
    smallest `doc_id`. A `digest` collision does not merge different texts.

    Null and empty texts are equal. Rows with the same id and text each count towards `group_size`
    and get the same result; `drop_exact_duplicates` keeps one of them. Different texts that tie
    on length and id are ordered by their hash.
    """
    rows = join_on_doc_key(
        pack_rows(docs, **document_key()), _resolve_duplicates(docs, normalise, digest)
    )
    return unpack_rows(
        rows,
        keep_id=F.when(F.col("kept").isNull(), F.col(ROW_COLUMN)["doc_id"]).otherwise(
            F.col("keep_id")
        ),
        group_size=F.coalesce("group_size", F.lit(1)),
        kept=F.coalesce("kept", F.lit(True)),
    )


def drop_exact_duplicates(
    docs: DataFrame,
    normalise: TextTransform = without_blanks,
    digest: TextTransform = md5_bytes,
) -> DataFrame:
    """Return exactly one row per `find_exact_copies` group, with its columns unchanged."""
    return exclude_documents(
        docs, _resolve_duplicates(docs, normalise, digest).filter(~F.col("kept"))
    )


def _resolve_duplicates(
    docs: DataFrame, normalise: TextTransform, digest: TextTransform
) -> DataFrame:
    """Return one result per DOC_KEY that shares its digest with another row. Only these are compared byte by byte."""
    text = F.coalesce("text", F.lit(""))
    digests = materialize(
        docs.select(*alias_columns(**document_key(), digest=digest(normalise(text))))
    )
    duplicate_digests = (
        digests.groupBy("digest").count().filter(F.col("count") > 1).select("digest")
    )
    candidate_keys = materialize(
        lookup(digests, duplicate_digests, "digest", "inner").distinct()
    )
    candidate_docs = join_on_doc_key(
        docs.select("doc_id", "text", *alias_columns(**document_key())),
        candidate_keys,
        "inner",
    )
    candidates = materialize(
        candidate_docs.select(
            *DOC_KEY,
            "doc_id",
            "digest",
            *alias_columns(content=normalise(text), rank=-F.length(text))
        )
    )

    # Partial aggregation reduces each task to one row per content, so a skewed group shuffles only one row per task.
    sort_key = F.struct("rank", *DOC_KEY, "doc_id")
    groups = candidates.groupBy("digest", "content").agg(
        F.min(sort_key).alias("best"), F.count("*").alias("group_size")
    )
    result_columns = alias_columns(
        keep_id="best.doc_id", group_size="group_size", kept=sort_key == F.col("best")
    )
    return materialize(
        lookup(candidates, groups, ["digest", "content"], "inner")
        .select(*DOC_KEY, *result_columns)
        .distinct()
    )

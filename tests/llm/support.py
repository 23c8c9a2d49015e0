"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.support import collect_rows

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    }
)
LABELS_SCHEMA = pa.schema({"doc_id": "int64", "quality": "int32", "toxic": "int32"})

_SYLLABLES = "ba be bi da de do ka ke ku la li lo ma me mi na no nu ra re ri sa so su ta te to".split()


def generate_text(seed: int, num_words: int = 60) -> str:
    """Generate deterministic text from random syllables. Each seed produces a different text."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def documents(texts: Iterable[str | None | dict]) -> pa.Table:
    """Build a documents table from texts or dicts of column overrides. By default, doc_id counts up from 0."""
    rows = [
        {"doc_id": doc_id, "lang": "en", "source": "src0"}
        | (text if isinstance(text, dict) else {"text": text})
        for doc_id, text in enumerate(texts)
    ]
    return pa.Table.from_pylist(rows, DOCUMENTS_SCHEMA)


def make_documents_df(
    spark: SparkSession, texts: Iterable[str | None | dict], num_partitions: int = 3
) -> DataFrame:
    return spark.createDataFrame(documents(texts)).repartition(num_partitions)


def make_labels_df(spark: SparkSession, labels: list[int | None]) -> DataFrame:
    schema = pa.schema({"doc_id": "int64", "label": "int32"})
    return spark.createDataFrame(
        pa.table({"doc_id": range(len(labels)), "label": labels}, schema)
    )


def write_corpus(
    corpus_dir: Path, texts: Iterable[str | None | dict], labels: Iterable[dict] = ()
) -> str:
    pq.write_table(documents(texts), corpus_dir / "documents.parquet")
    pq.write_table(
        pa.Table.from_pylist(list(labels), LABELS_SCHEMA), corpus_dir / "labels.parquet"
    )
    return str(corpus_dir)


def collect_by_id(rows: DataFrame | Iterable[dict], column: str | None = None) -> dict:
    """Map each doc_id to its row, or to the value of `column` if given."""
    rows = collect_rows(rows) if isinstance(rows, DataFrame) else rows
    return {row["doc_id"]: row[column] if column else row for row in rows}


def collect_in_order(df: DataFrame, column: str | None = None) -> list:
    return [value for _, value in sorted(collect_by_id(df, column).items())]


def run_sql(corpus_dir: str, query: str) -> list[dict]:
    with duckdb.connect() as conn:
        conn.execute(f"CREATE VIEW documents AS FROM '{corpus_dir}/documents.parquet'")
        return pa.table(conn.sql(query)).to_pylist()

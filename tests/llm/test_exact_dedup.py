import pytest
from pyspark.sql import functions as F

from scrimlake.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_copies,
    md5_bytes,
)
from scrimlake.llm.queries import exact_dedup
from scrimlake.llm.statements import EXACT_DEDUP_SQL
from tests.llm.support import make_documents_df, run_sql, write_corpus
from tests.support import assert_same_rows, tuples

TEXTS = ["ab c", "a b\tc", "a\nb c", "abd", "a bc", None, "", " \r", "ABC"]


@pytest.mark.parametrize(
    "digest", [md5_bytes, F.length], ids=["md5", "a digest that collides"]
)
def test_keeps_longest_text_and_breaks_ties_by_lowest_id(cluster_like, digest):
    duplicates_df = find_exact_copies(
        make_documents_df(cluster_like, TEXTS), digest=digest
    )
    assert tuples(duplicates_df, "doc_id", "keep_id", "group_size", "kept") == [
        (0, 1, 3, False),
        (1, 1, 3, True),
        (2, 1, 3, False),
        (3, 3, 1, True),
        (4, 4, 1, True),
        (5, 7, 3, False),
        (6, 7, 3, False),
        (7, 7, 3, True),
        (8, 8, 1, True),
    ]


def test_handles_duplicate_rows_null_ids_and_non_unique_ids(spark):
    rows = [
        (1, "a", "y"),
        (1, "a", "x"),
        (None, "a", "x"),
        (1, "b", "x"),
        (None, "c", "x"),
    ]
    docs = make_documents_df(
        spark, [dict(zip(("doc_id", "text", "source"), row)) for row in rows]
    )
    assert tuples(
        find_exact_copies(docs), "text", "doc_id", "keep_id", "group_size", "kept"
    ) == [
        ("a", None, 1, 3, False),
        ("a", 1, 1, 3, True),
        ("a", 1, 1, 3, True),
        ("b", 1, 1, 1, True),
        ("c", None, None, 1, True),
    ]
    assert tuples(drop_exact_duplicates(docs), "text", "doc_id", "source") == [
        ("a", 1, "x"),
        ("b", 1, "x"),
        ("c", None, "x"),
    ]


def test_supports_custom_normalisation(spark):
    assert tuples(
        drop_exact_duplicates(
            make_documents_df(spark, ["Ab", "aB", "a b"]), normalise=F.lower
        ),
        "doc_id",
    ) == [(0,), (2,)]


def test_matches_reference_sql(spark, sample_dir, tmp_path):
    for corpus_dir in (sample_dir, write_corpus(tmp_path, TEXTS)):
        assert_same_rows(
            exact_dedup(spark, corpus_dir), run_sql(corpus_dir, EXACT_DEDUP_SQL)
        )

"""Contract tests for all operators and pipeline stages: nulls, duplicates, empty input and column name collisions."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpus_pipeline import STAGES
from scrimlake.llm import line_dedup, mixing
from scrimlake.llm.exact_dedup import find_exact_copies
from scrimlake.llm.language import identify_languages, train_language_model
from scrimlake.llm.line_dedup import remove_repeated_lines
from scrimlake.llm.mixing import MixLevel, MixConfig, mix
from scrimlake.llm.piece_model import PieceModel
from scrimlake.llm.quality import score_quality, train_quality_model
from scrimlake.llm.secret_scan import find_secrets
from scrimlake.llm.simhash import find_near_copies
from scrimlake.llm.suffix_dedup import remove_repeated_passages
from scrimlake.llm.tokens import decode, encode
from scrimlake.llm.toxicity import score_toxicity, train_toxicity_model
from scrimlake.sources.scratch import materialize
from tests.llm.support import make_documents_df, make_labels_df, generate_text
from tests.support import collect_rows

EDGE_CASE_ROWS = [
    {"doc_id": 0, "text": None},
    {"doc_id": 1, "text": ""},
    {"doc_id": 2, "text": generate_text(1, 40_000)},
    {"doc_id": 3, "text": generate_text(2), "lang": None, "source": None},
    {"doc_id": 4, "text": generate_text(3)},
    {"doc_id": 4, "text": generate_text(3)},
    {"doc_id": 4, "text": "\x00 😀   another text under the same id"},
    {"doc_id": None, "text": generate_text(4)},
    {"doc_id": None, "text": None, "lang": None, "source": None},
    {"doc_id": -(2**63), "text": " \t\r\n"},
]
# Column names that the operators use internally or that require quoting.
INTERNAL_COLUMNS = "id checksum row count lines runs path tokens content digest measures label start end a.b".split()
RESULT_COLUMNS = "KEPT score spans secrets epoch fingerprint token_ids n_words n_removed n_lines domain".split()


def labels(docs: DataFrame) -> DataFrame:
    return make_labels_df(docs.sparkSession, [0, None, 1, 0, 1])


OPERATORS = {
    "secrets": find_secrets,
    "lines": remove_repeated_lines,
    "mix": lambda docs: mix(docs, MixConfig([MixLevel("lang"), MixLevel("source")])),
    "tokens": lambda docs: decode(encode(docs, PieceModel.load()), PieceModel.load()),
    "quality": lambda docs: score_quality(
        docs, train_quality_model(docs, labels(docs))
    ),
    "exact": find_exact_copies,
    "toxicity": lambda docs: score_toxicity(
        docs, train_toxicity_model(docs, labels(docs))
    ),
    "passages": remove_repeated_passages,
    "language": lambda docs: identify_languages(docs, train_language_model(docs)),
    "simhash": find_near_copies,
}
STAGE_NAMES = [name for name, _ in STAGES]


@pytest.fixture(scope="module")
def odd_docs(spark) -> DataFrame:
    return make_documents_df(spark, EDGE_CASE_ROWS).select(
        "*", *(F.lit("mine").alias(name) for name in INTERNAL_COLUMNS + RESULT_COLUMNS)
    )


@pytest.fixture(scope="module")
def results(spark, odd_docs, tiny_dir, run_ahead):
    def run_transform(name: str) -> tuple[DataFrame, list[dict], DataFrame, list[dict]]:
        transform = OPERATORS.get(name) or (
            lambda docs: dict(STAGES)[name](spark, docs, tiny_dir)
        )
        result_df = transform(odd_docs)
        empty_result_df = transform(materialize(odd_docs.limit(0)))
        return (
            result_df,
            collect_rows(result_df),
            empty_result_df,
            collect_rows(materialize(empty_result_df)),
        )

    return run_ahead(run_transform)


@pytest.mark.parametrize("name", [*OPERATORS, *STAGE_NAMES])
def test_empty_input_returns_empty_output_with_same_schema(results, name):
    result_df, _, empty_result_df, empty_result_rows = results[name].result()
    assert (empty_result_df.dtypes, empty_result_rows) == (result_df.dtypes, [])


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_preserves_edge_case_rows_and_extra_columns(results, name):
    result_df, rows, *_ = results[name].result()
    expected = [
        row for row in EDGE_CASE_ROWS if name != "mix" or (row["text"] or "").strip()
    ]
    assert sorted(repr((row["doc_id"], row["text"])) for row in rows) == sorted(
        repr((row["doc_id"], row["text"])) for row in expected
    )
    assert all(row[column] == "mine" for row in rows for column in INTERNAL_COLUMNS)
    assert len({column.lower() for column in result_df.columns}) == len(
        result_df.columns
    )
    first, second = (row for row in rows if row["text"] == generate_text(3))
    assert first == second


@pytest.mark.parametrize("name", STAGE_NAMES[:-1])
def test_stage_returns_only_unmodified_input_rows(results, odd_docs, name):
    result_df, rows, *_ = results[name].result()
    input_rows = collect_rows(odd_docs)
    assert result_df.dtypes == odd_docs.dtypes
    assert all(row in input_rows for row in rows)


def test_invalid_utf8_is_read_as_replacement_characters(spark):
    docs = spark.range(1).select(
        F.col("id").alias("doc_id"),
        F.unhex(F.lit("61FF62")).cast("string").alias("text"),
    )
    assert OPERATORS["tokens"](docs).select("decoded").first() == ("a�b",)
    assert remove_repeated_passages(docs, min_bytes=2).select("n_bytes").first() == (3,)


@pytest.mark.parametrize(
    ("operator", "module"), [("lines", line_dedup), ("mix", mixing)]
)
def test_native_operator_plans_have_no_python_udfs_or_cross_joins(
    cluster_like, monkeypatch, operator, module
):
    captured_dfs = []
    monkeypatch.setattr(
        module, "materialize", lambda df: captured_dfs.append(df) or materialize(df)
    )
    captured_dfs.append(
        OPERATORS[operator](
            materialize(make_documents_df(cluster_like, ["a\nb\nc"] * 2))
        )
    )
    plans = "".join(
        df._jdf.queryExecution().executedPlan().toString() for df in captured_dfs
    )
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop|SinglePartition", plans
    )

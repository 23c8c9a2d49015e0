import random

import pytest

from scrimlake.llm.line_dedup import remove_repeated_lines
from scrimlake.llm.queries import line_dedup
from scrimlake.llm.statements import LINE_DEDUP_SQL
from tests.llm.support import (
    make_documents_df,
    collect_in_order,
    generate_text,
    run_sql,
    write_corpus,
)
from tests.support import assert_same_rows, tuples


def brute_force_line_dedup(texts: list[str], min_run: int) -> list[str]:
    seen, results = set(), []
    for text in texts:
        lines, removed_indices = text.split("\n"), set()
        nonblank_indices = [i for i, line in enumerate(lines) if line.strip()]
        runs = (
            nonblank_indices[start:end]
            for start in range(len(nonblank_indices))
            for end in range(start + min_run, len(nonblank_indices) + 1)
        )
        for run in runs:
            content = tuple(lines[i].strip() for i in run)
            if content in seen:
                removed_indices.update(range(run[0], run[-1] + 1))
            seen.add(content)
        results.append(
            "\n".join(line for i, line in enumerate(lines) if i not in removed_indices)
        )
    return results


def test_removes_duplicate_runs_unless_shorter_than_min_run(spark):
    texts = [
        "a\nb\nc\nd",
        "x\n a\r\n\nb\nc\nd\ny\nb\nc\nd\n",
        "a\nb\nz",
        "a\nb\nc",
        "q\nq\nq\nq\nq",
        None,
        "",
    ]
    rows = collect_in_order(
        remove_repeated_lines(make_documents_df(spark, texts), min_run=3, gram=2)
    )
    assert [row["text"] for row in rows] == [
        "a\nb\nc\nd",
        "x\ny\n",
        "a\nb\nz",
        "",
        "q",
        None,
        "",
    ]
    assert [row["n_lines"] for row in rows] == [4, 11, 3, 3, 5, 0, 1]
    assert [row["n_removed_lines"] for row in rows] == [0, 8, 0, 3, 4, 0, 0]
    assert rows[1]["removed_runs"] == [{"first": 1, "last": 5}, {"first": 7, "last": 9}]


def test_removes_one_and_two_line_duplicates_from_short_documents(spark, tmp_path):
    paragraph = generate_text(0, 120)
    texts = [
        paragraph,
        paragraph,
        f"new\n{paragraph}\nend",
        "a\nb",
        "a\n\nb\n\nz",
        "q\nq",
        "b\n\na",
    ]
    rows = collect_in_order(line_dedup(spark, write_corpus(tmp_path, texts)))
    assert [row["text"] for row in rows] == [
        paragraph,
        "",
        "new\nend",
        "a\nb",
        "\nz",
        "q",
        "",
    ]
    assert [row["n_removed_lines"] for row in rows] == [0, 1, 1, 0, 3, 1, 2]
    assert rows[4]["removed_runs"] == [{"first": 0, "last": 2}]


def test_duplicate_rows_count_as_one_document_and_null_ids_sort_last(spark):
    rows = [{"doc_id": doc_id, "text": "a\nb\nc"} for doc_id in (None, 7, 7)]
    deduped_df = remove_repeated_lines(make_documents_df(spark, rows))
    assert tuples(deduped_df, "doc_id", "text") == [
        (None, ""),
        (7, "a\nb\nc"),
        (7, "a\nb\nc"),
    ]


@pytest.mark.parametrize(
    ("min_run", "gram", "alphabet"),
    [(1, 1, "abcdefgh"), (3, 2, "abcdefg"), (6, 2, "abc"), (4, 1, "abcd")],
)
def test_winnowing_matches_brute_force(cluster_like, min_run, gram, alphabet):
    rng = random.Random(min_run)
    texts = [
        "\n".join(rng.choices([*alphabet, ""], k=rng.randrange(25))) for _ in range(60)
    ]
    deduped_df = remove_repeated_lines(
        make_documents_df(cluster_like, texts), min_run, gram
    )
    assert collect_in_order(deduped_df, "text") == brute_force_line_dedup(
        texts, min_run
    )


def test_deduplicates_document_with_many_lines(spark):
    lines = [f"line {i}" for i in range(40_000)]
    deduped_df = remove_repeated_lines(
        make_documents_df(spark, ["\n".join(lines + lines[5:30_000] + ["end"])])
    )
    assert collect_in_order(deduped_df, "text") == ["\n".join([*lines, "end"])]


def test_matches_reference_sql(spark, sample_dir):
    assert_same_rows(
        line_dedup(spark, sample_dir).drop("removed_runs"),
        run_sql(sample_dir, LINE_DEDUP_SQL),
    )

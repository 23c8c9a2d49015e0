import numpy as np
import pytest
from pyspark.sql import functions as F

from scrimlake.llm.corpus import read_documents, read_labels
from scrimlake.llm.learning import fit_calibration, sample_labelled_documents, sigmoid
from scrimlake.llm.quality import score_quality, train_quality_model
from scrimlake.llm.queries import quality_rules
from scrimlake.llm.statements import QUALITY_METRICS_SQL
from tests.llm.support import (
    make_documents_df,
    collect_in_order,
    make_labels_df,
    generate_text,
    run_sql,
)
from tests.support import assert_same_rows, collect_rows, tuples

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
    "kept",
)


def test_metrics_and_rules_match_hand_computed_values(spark):
    five_gram = "a b c d e"
    cases = {
        None: (0, 0, 0, 0, 0, True, False),
        " \n\n \n\n": (0, 0, 0, 0, 0, True, False),
        "é😀 <b>\x0b#1": (2, 8, 3, 0, 0, True, False),
        "0 1 2 3 4 5 6 7\nx\nx\nx \nx": (12, 12, 0, 2, 0, False, True),
        "x x x x x x 1 2 3 4": (10, 10, 0, 0, 6, True, False),
        f"{five_gram} {' '.join(map(str, range(10, 50)))} {five_gram}": (
            50,
            90,
            0,
            0,
            10,
            False,
            True,
        ),
        f"{five_gram} {' '.join(map(str, range(10, 49)))} {five_gram}": (
            49,
            88,
            0,
            0,
            10,
            True,
            False,
        ),
    }
    docs = make_documents_df(spark, cases)
    rows = collect_in_order(
        score_quality(docs, train_quality_model(docs, make_labels_df(spark, [])))
    )
    assert [tuple(row[name] for name in METRIC_COLUMNS) for row in rows] == list(
        cases.values()
    )
    assert {row["quality"] for row in rows} == {0.5}


def test_metrics_match_reference_sql(spark, sample_dir):
    assert_same_rows(
        quality_rules(spark, sample_dir).drop("kept", "quality"),
        run_sql(sample_dir, QUALITY_METRICS_SQL),
    )


def test_held_out_predictions_are_accurate_and_calibrated(spark, large_dir):
    docs = read_documents(spark, large_dir)
    labels = read_labels(spark, large_dir, "quality")
    is_test = F.col("doc_id") % 3 == 0
    model = train_quality_model(docs, labels.filter(~is_test))
    rows = collect_rows(
        score_quality(docs.join(labels.filter(is_test), "doc_id"), model)
        .filter("NOT base_failed")
        .drop("text")
    )
    assert np.mean([row["kept"] for row in rows if row["label"]]) > 0.995
    assert np.mean([row["kept"] for row in rows if not row["label"]]) < 0.05
    assert np.mean([(row["quality"] - row["label"]) ** 2 for row in rows]) < 0.01


def test_model_is_independent_of_partitioning(spark):
    texts = [
        generate_text(seed) if seed % 3 else generate_text(seed).replace(" ", " | ")
        for seed in range(40)
    ]
    labels = make_labels_df(spark, [int(seed % 3 > 0) for seed in range(40)])
    model, repartitioned_model = (
        train_quality_model(make_documents_df(spark, texts, num_partitions), labels)
        for num_partitions in (1, 5)
    )
    assert np.array_equal(model.weights, repartitioned_model.weights)
    assert model.calibration == pytest.approx(repartitioned_model.calibration)
    unseen_docs = make_documents_df(
        spark, [generate_text(99), generate_text(99).replace(" ", " | ")]
    )
    assert collect_in_order(score_quality(unseen_docs, model), "kept") == [True, False]


def test_sampling_respects_limit_and_skips_invalid_labels(spark):
    docs = make_documents_df(
        spark, ["a", "a", "b", "c", None, {"doc_id": 4, "text": "e"}]
    )
    labels = make_labels_df(spark, [0, 1, None, 7, 0, 1])
    assert tuples(
        sample_labelled_documents(docs, labels, 9), "doc_id", "text", "label"
    ) == [(0, "a", 1), (4, "", 0)]
    assert sample_labelled_documents(docs, labels, 1).count() == 1


def test_calibration_recovers_known_parameters_and_handles_single_class():
    rng = np.random.default_rng(0)
    scores = rng.normal(size=20_000)
    labels = (rng.random(len(scores)) < sigmoid(3 * scores - 1)).astype(int)
    assert fit_calibration(scores, labels, np.ones(len(scores), bool)) == pytest.approx(
        (3, -1), abs=0.1
    )
    assert fit_calibration(scores[:8], np.ones(8, int), np.zeros(8, bool))(
        5.0
    ) == pytest.approx(0.9)

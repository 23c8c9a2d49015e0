import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from scrimlake.llm.block_max import BlockMaxIndex
from scrimlake.llm.queries import toxicity
from scrimlake.llm.toxicity import score_toxicity, train_toxicity_model
from tests.llm.support import (
    collect_by_id,
    make_documents_df,
    collect_in_order,
    make_labels_df,
    generate_text,
    write_corpus,
)
from tests.support import read_input_rows

# Synthetic insults, mixed into generated text.
INSULTS = ("Grumph", "zonkhead", "zonkface", "plix")
LABELS = [int(seed % 4 == 0) for seed in range(200)]
TEXTS = [
    generate_text(seed, 30)
    + f" {INSULTS[seed // 4 % 4]}!" * (seed % 3 + 1) * toxic
    + f" ({INSULTS[seed // 16 % 4]})" * toxic
    for seed, toxic in enumerate(LABELS)
]


def test_block_max_index_returns_exact_top_k_and_skips_blocks():
    rng = np.random.default_rng(0)
    matrix = rng.integers(1, 9, (3000, 40)) * (rng.random((3000, 40)) < 0.05) / 8
    matrix = matrix[np.argsort(matrix.argmax(axis=1))]
    index = BlockMaxIndex(*matrix.nonzero(), matrix[matrix > 0], 41, block_size=8)
    segments_read, original_scores = [], index._scores
    index._scores = lambda segments, weights: segments_read.append(
        len(segments)
    ) or original_scores(segments, weights)
    n_candidate_segments = 0
    for query in matrix[rng.integers(3000, size=200)]:
        scores = matrix @ query
        expected_rows = [
            row for row in np.argsort(-scores, kind="stable")[:5] if scores[row]
        ]
        actual_rows, actual_scores = index.nearest(
            np.flatnonzero(query), query[query > 0], 5
        )
        assert (actual_rows.tolist(), actual_scores.tolist()) == (
            expected_rows,
            scores[expected_rows].tolist(),
        )
        n_candidate_segments += np.count_nonzero(
            matrix[:, query > 0].reshape(375, 8, -1).any(axis=1)
        )
    assert sum(segments_read) < 0.7 * n_candidate_segments


def test_neighbours_match_brute_force_cosine_similarity(spark):
    docs_df = make_documents_df(spark, TEXTS)
    model = train_toxicity_model(
        docs_df, make_labels_df(spark, LABELS[:160]), neighbours=4
    )
    vocabulary = set(model.vocabulary.to_pylist())
    assert {"grumph", "zon*", "plix"} <= vocabulary
    relevance = dict(zip(model.vocabulary.to_pylist(), model.relevance))
    assert [relevance[term] for term in ("grumph", "zon*", "plix")] == [1, 1, 1]

    def count_terms(text: str) -> Counter:
        words = re.findall(r"\w+", text.lower())
        stems = [
            f"{word[:length]}*"
            for word in words
            for length in (3, 5, 7)
            if len(word) >= length
        ]
        return Counter(term for term in words + stems if term in vocabulary)

    doc_frequencies = Counter(term for text in TEXTS for term in count_terms(text))

    def vectorize(text: str) -> dict[str, float]:
        weights = {
            term: (1 + math.log(count))
            * (1 + math.log(201 / (1 + doc_frequencies[term])))
            * relevance[term]
            for term, count in count_terms(text).items()
        }
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    vectors = list(map(vectorize, TEXTS))
    for query, row in zip(vectors, collect_in_order(score_toxicity(docs_df, model))):
        cosines = [
            sum(weight * other.get(term, 0) for term, weight in query.items())
            for other in vectors[:160]
        ]
        assert set(row["terms"]) == query.keys()
        assert [
            neighbour["cosine"] for neighbour in row["neighbours"]
        ] == pytest.approx(sorted(filter(None, cosines))[::-1][:4])
        assert all(
            neighbour["cosine"] == pytest.approx(cosines[neighbour["doc_id"]])
            for neighbour in row["neighbours"]
        )
        assert (row["score"] >= 0.3) == LABELS[row["doc_id"]]

    unseen_df = make_documents_df(
        spark, [f"{generate_text(999, 20_000)} you ZONKBRAIN", None]
    )
    assert [
        score >= 0.3
        for score in collect_in_order(score_toxicity(unseen_df, model), "score")
    ] == [True, False]


def test_rare_insults_retrieve_their_training_examples(spark):
    # Synthetic insults that simulate a language with few labelled examples.
    rare_texts = [
        f"{generate_text(seed, 30)} {insult}"
        for seed, insult in enumerate(["vroxhund", "vroxhund", "quyzz"], 200)
    ]
    model = train_toxicity_model(
        make_documents_df(spark, TEXTS + rare_texts),
        make_labels_df(spark, [*LABELS, 1, 1, 1]),
    )
    seen_twice, seen_once, unseen = collect_in_order(
        score_toxicity(
            make_documents_df(spark, ["ach vroxhund", "ach quyzz", "ach"]), model
        )
    )
    assert [
        {neighbour["doc_id"] for neighbour in row["neighbours"]}
        for row in (seen_twice, seen_once)
    ] == [{200, 201}, {202}]
    assert seen_twice["score"] >= 0.3
    assert seen_once["score"] > unseen["score"]


def test_scores_ignore_language_source_and_held_out_labels(spark, tmp_path_factory):
    def compute_scores(is_perturbed: bool) -> dict:
        flipped = [
            is_perturbed and zlib.crc32(b"%d" % doc_id) % 4 == 2
            for doc_id in range(200)
        ]
        labels = [
            {"doc_id": doc_id, "toxic": label ^ flipped[doc_id]}
            for doc_id, label in enumerate(LABELS)
        ]
        rows = [
            {"text": text} | ({"lang": "xx", "source": None} if is_perturbed else {})
            for text in TEXTS
        ]
        return collect_by_id(
            toxicity(
                spark, write_corpus(tmp_path_factory.mktemp("corpus"), rows, labels)
            ),
            "score",
        )

    assert compute_scores(True) == compute_scores(False)


def test_held_out_accuracy(spark, large_dir):
    rows = collect_by_id(toxicity(spark, large_dir))
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % doc_id) % 4 == 2)
        for doc_id, row in rows.items()
    )
    eval_rows = [
        rows[label["doc_id"]] | label for label in read_input_rows(large_dir, "labels")
    ]
    eval_rows = [row for row in eval_rows if row["held_out"]]
    # Some corrupted texts inherit the original's toxic label but no longer contain its insults.
    assert np.mean([row["predicted"] for row in eval_rows if row["toxic"]]) > 0.9
    assert (
        np.mean(
            [row["predicted"] for row in eval_rows if row["toxic"] and row["quality"]]
        )
        > 0.95
    )
    assert np.mean([row["predicted"] for row in eval_rows if not row["toxic"]]) < 0.01
    assert np.mean([row["score"] for row in eval_rows]) == pytest.approx(
        np.mean([row["toxic"] for row in eval_rows]), abs=0.015
    )

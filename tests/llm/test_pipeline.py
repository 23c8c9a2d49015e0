from collections import Counter

import corpus_pipeline
from scrimlake.llm.__main__ import main
from scrimlake.llm.piece_model import PieceModel
from tests.llm.support import generate_text, write_corpus
from tests.support import collect_rows, tuples


def test_pipeline_applies_every_stage(spark, tmp_path, monkeypatch):
    high_quality_texts = [generate_text(seed, 80) for seed in range(40)]
    # Simulate low-quality documents by corrupting the generated text.
    low_quality_texts = [
        generate_text(seed, 80).upper().replace(" ", "!! ") for seed in range(40, 60)
    ]
    long_text = generate_text(60, 4000)
    texts = [
        *high_quality_texts,
        *low_quality_texts,
        long_text,
        f"{long_text} indeed",
        high_quality_texts[0].replace(" ", "  "),
        "too short",
        None,
    ]
    rows = [
        {"text": text, "source": "src18" if doc_id in (1, 2) else "src0"}
        for doc_id, text in enumerate(texts)
    ]
    labels = [
        {"doc_id": doc_id, "quality": int(doc_id < 40)} for doc_id in range(10, 55)
    ]

    id_counts_by_stage = []
    original_materialize = corpus_pipeline.materialize

    def materialize_spy(df):
        materialized_df = original_materialize(df)
        id_counts_by_stage.append(
            Counter(row.doc_id for row in materialized_df.select("doc_id").collect())
        )
        return materialized_df

    monkeypatch.setattr(corpus_pipeline, "materialize", materialize_spy)
    encoded_rows = collect_rows(
        corpus_pipeline.run(spark, write_corpus(tmp_path, rows, labels))
    )

    after_quality, after_exact_dedup, after_near_dedup, after_mixing, after_encoding = (
        id_counts_by_stage
    )
    assert after_quality == Counter([*range(40), 60, 61, 62])
    assert after_quality - after_exact_dedup == {0: 1}
    assert after_exact_dedup - after_near_dedup == {61: 1}
    assert after_mixing.keys() <= after_near_dedup.keys()
    assert {doc_id for doc_id, count in after_mixing.items() if count == 2} == {1, 2}
    assert after_encoding == after_mixing
    reference_tokenizer = PieceModel.load().processor
    assert all(
        row["round_trip"]
        and row["token_ids"] == reference_tokenizer.encode(texts[row["doc_id"]])
        for row in encoded_rows
    )


def test_cli_runs_query(spark, tmp_path):
    main(
        [
            "exact_dedup",
            write_corpus(tmp_path, ["a b", "ab"]),
            "--output",
            str(tmp_path / "copies"),
        ]
    )
    assert tuples(spark.read.parquet(str(tmp_path / "copies")), "doc_id", "kept") == [
        (0, True),
        (1, False),
    ]

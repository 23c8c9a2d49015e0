from itertools import pairwise, product

import numpy as np
import pytest

from scrimlake.llm.language import (
    viterbi_decode,
    identify_languages,
    train_language_model,
)
from scrimlake.llm.queries import language_id
from tests.llm.support import (
    collect_by_id,
    make_documents_df,
    collect_in_order,
    write_corpus,
)
from tests.support import read_input_rows

SAMPLES = {
    "en": "the weather was cold and the children walked through the snow with their mother to the house on the hill",
    "de": "das Wetter war kalt und die Kinder gingen mit ihrer Mutter durch den Schnee zu dem Haus auf dem Hügel",
    "ru": "погода была холодной и дети шли по снегу со своей матерью к дому на холме",
    "ja": "天気は寒く、子供たちは母と雪の中を丘の上の家まで歩きました",
    "hi": "मौसम ठंडा था और बच्चे अपनी माँ के साथ घर गए",
}


@pytest.fixture(scope="module")
def model(spark):
    rows = [{"text": text, "lang": lang} for lang, text in SAMPLES.items()]
    return train_language_model(
        make_documents_df(
            spark, [*rows, {"text": "zzz", "lang": None}, {"text": None, "lang": "en"}]
        )
    )


def test_viterbi_matches_brute_force():
    rng = np.random.default_rng(0)
    lengths = np.array([3, 0, 6, 1, 6, 4, 0])
    scores = rng.normal(size=(3, lengths.sum()))
    expected = []
    for doc_scores in np.split(scores, np.cumsum(lengths)[:-1], axis=1):

        def score_path(path: tuple, doc_scores=doc_scores) -> float:
            return sum(
                doc_scores[state, pos] for pos, state in enumerate(path)
            ) - 0.7 * sum(a != b for a, b in pairwise(path))

        expected += max(product(range(3), repeat=doc_scores.shape[1]), key=score_path)
    assert viterbi_decode(scores, lengths, 0.7).tolist() == expected


def test_detects_spans_in_multilingual_text(spark, model):
    segments = [
        ("de", SAMPLES["de"]),
        ("en", f"{SAMPLES['en']}. {SAMPLES['en'].upper()}"),
        ("ru", "дом"),
        ("hi", "माँ के"),
    ]
    text = "😀 İ " + " 42, ".join(segment for _, segment in segments) + "!"
    (row,) = collect_in_order(
        identify_languages(make_documents_df(spark, [text]), model)
    )
    segments[0] = ("de", f"İ {SAMPLES['de']}")
    assert [
        (span["lang"], text[span["start"] : span["end"]]) for span in row["spans"]
    ] == segments
    assert (row["lang_pred"], row["score"]) == ("en", pytest.approx(0.65, abs=0.02))


def test_switch_penalty_controls_single_word_spans(spark, model):
    docs = make_documents_df(
        spark, ["the children walked through Schnee with their mother"]
    )
    for penalty, expected in ((12.0, ["en"]), (0.5, ["en", "de", "en"])):
        (spans,) = collect_in_order(identify_languages(docs, model, penalty), "spans")
        assert [span["lang"] for span in spans] == expected


def test_unseen_words_fall_back_to_script_and_text_without_letters_is_undetermined(
    spark, model
):
    cases = {
        "щюэ": ("ru", 1.0),
        "カタカナ漢字": ("ja", 1.0),
        "ελληνικά": ("de", 0.2),
        "12 + 3 = 15 ́ 😀 \U000e0041": ("und", 0.0),
        "": ("und", 0.0),
        None: ("und", 0.0),
    }
    rows = collect_in_order(identify_languages(make_documents_df(spark, cases), model))
    assert [(row["lang_pred"], round(row["score"], 6)) for row in rows] == list(
        cases.values()
    )


def test_raises_when_max_languages_is_exceeded(spark):
    with pytest.raises(ValueError, match="more than 2"):
        train_language_model(
            make_documents_df(spark, [{"text": "a", "lang": lang} for lang in "xyz"]),
            max_languages=2,
        )


def test_held_out_documents_are_excluded_from_training(spark, tmp_path):
    rows = collect_by_id(
        language_id(
            spark,
            write_corpus(
                tmp_path,
                [{"text": f"word {'x' * n}", "lang": str(n)} for n in range(12)],
            ),
        )
    )
    held_out_langs = {str(doc_id) for doc_id, row in rows.items() if row["held_out"]}
    assert held_out_langs
    assert not held_out_langs & {row["lang_pred"] for row in rows.values()}


def test_held_out_accuracy(spark, sample_dir):
    rows = collect_by_id(language_id(spark, sample_dir))
    true_langs = collect_by_id(read_input_rows(sample_dir, "documents"), "lang")
    assert (
        np.mean(
            [
                row["lang_pred"] == true_langs[doc_id]
                for doc_id, row in rows.items()
                if row["held_out"]
            ]
        )
        > 0.98
    )
    assert all(0 <= row["score"] <= 1 for row in rows.values())

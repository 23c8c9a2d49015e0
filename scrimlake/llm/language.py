"""Span-level language identification.

A word's script rules out the languages that do not use it. The remaining languages score the word
with naive Bayes over character n-grams. Viterbi decoding then finds the highest-scoring label
sequence, with a penalty for each language switch.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scrimlake.llm.arrays import (
    build_list_array,
    counts_to_offsets,
    concat_ranges,
    find_run_starts,
    iter_slices,
)
from scrimlake.llm.corpus import make_batched_udf, sanitized_text, with_struct_fields
from scrimlake.llm.scripts import NGRAM_ORDERS, SCRIPT_COUNT, Alphabet, Words

UNDETERMINED = "und"

_RESULT_SCHEMA = "lang_pred string, score double, spans array<struct<start: bigint, end: bigint, lang: string>>"
_SLICE_BYTES = 2 << 20
# A language uses a script if at least this fraction of its letters are in that script.
_MIN_SCRIPT_SHARE = 0.02
# Fraction of a language's probability mass spread uniformly over all n-grams, including unseen ones.
_SMOOTHING = 0.01
# Caps the log-likelihood penalty that one outlier word, such as a name, can give a language.
_MAX_WORD_COST = 8.0
_EXCLUDED_SCORE = -1e4


@dataclass(frozen=True)
class LanguageModel:
    """Per-language n-gram bucket log-probabilities and the scripts each language uses."""

    languages: tuple[str, ...]
    gram_scores: np.ndarray
    written_in: np.ndarray
    bits: int
    alphabet: Alphabet

    def word_scores(self, words: Words) -> np.ndarray:
        """Score each word per language, with 0 for the best. A script no language uses scores equally for all."""
        ngrams, word_starts = words.grams(self.bits)
        is_candidate = self.written_in[:, words.script]
        scores = np.zeros(is_candidate.shape, np.float32)
        for language_id in np.flatnonzero(is_candidate.any(axis=1)):
            scores[language_id] = np.add.reduceat(
                self.gram_scores[language_id].take(ngrams).sum(axis=0), word_starts
            )
        # Each letter contributes one n-gram per order, so divide by the number of orders to count it once.
        relative_scores = (
            scores - scores.max(axis=0, where=is_candidate, initial=-np.inf)
        ) / len(NGRAM_ORDERS)
        scores = np.where(
            is_candidate,
            np.maximum(relative_scores, -_MAX_WORD_COST),
            _EXCLUDED_SCORE * is_candidate.any(axis=0),
        )
        return scores.astype(np.float32).take(words.spelling, axis=1)


def train_language_model(
    docs: DataFrame, bits: int = 17, max_languages: int = 256
) -> LanguageModel:
    """Train a model on the n-gram and script counts of all documents with a non-null `lang`.

    The model has `2 ** bits` hash buckets per language. Raises ValueError if there are more than
    `max_languages` distinct labels.
    """
    labelled = docs.filter(F.col("lang").isNotNull()).select(
        sanitized_text().alias("text"), F.col("lang").cast("string")
    )
    languages = sorted(
        row.lang
        for row in labelled.select("lang").distinct().limit(max_languages + 1).collect()
    )
    if len(languages) > max_languages:
        raise ValueError(f"the column lang has more than {max_languages} values")
    alphabet, num_buckets = Alphabet(), 1 << bits

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts_by_language = defaultdict(lambda: np.zeros(num_buckets + SCRIPT_COUNT))
        for batch in batches:
            for language in batch["lang"].unique():
                for texts in iter_slices(
                    batch["text"].filter(pc.equal(batch["lang"], language)),
                    _SLICE_BYTES,
                ):
                    counts_by_language[
                        languages.index(language.as_py())
                    ] += _count_ngrams_and_scripts(Words(texts, alphabet), bits)
        for language_id, feature_counts in counts_by_language.items():
            nonzero = np.flatnonzero(feature_counts)
            yield pa.record_batch(
                [language_id * len(feature_counts) + nonzero, feature_counts[nonzero]],
                names=["cell", "count"],
            )

    sparse_counts = (
        labelled.mapInArrow(count_features, "cell bigint, count double")
        .groupBy("cell")
        .sum("count")
        .toArrow()
    )
    counts = np.zeros((len(languages), num_buckets + SCRIPT_COUNT))
    counts.flat[sparse_counts[0].to_numpy()] = sparse_counts[1].to_numpy()
    ngram_freqs, script_freqs = (
        part / np.maximum(part.sum(axis=1, keepdims=True), 1)
        for part in np.hsplit(counts, [num_buckets])
    )
    ngram_log_probs = np.log(
        (1 - _SMOOTHING) * ngram_freqs + _SMOOTHING / num_buckets
    ).astype(np.float32)
    ngram_log_probs = np.pad(ngram_log_probs, ((0, 0), (0, 1)))
    return LanguageModel(
        tuple(languages),
        ngram_log_probs,
        script_freqs >= _MIN_SCRIPT_SHARE,
        bits,
        alphabet,
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, switch_penalty: float = 12.0
) -> DataFrame:
    """Add the language `spans`, the primary language `lang_pred` and its `score`, without a shuffle.

    A span runs from the `start` of its first word to the exclusive `end` of its last, in code points.
    The primary language has the most letters, with ties broken by name. The score is its fraction of
    all letters, each weighted by the probability that its span's language is correct.

    A text without letters, including a null or empty one, gets no spans, language `und` and score 0.
    The same applies to every text if the model has no languages. Duplicate texts get the same labels.
    """

    def predict_batch(texts: pa.Array) -> pa.Array | list[tuple]:
        words = Words(texts, model.alphabet)
        if not model.languages or not len(words.text):
            return [(UNDETERMINED, 0.0, [])] * len(texts)
        scores = model.word_scores(words)
        return _build_predictions(
            words,
            scores,
            viterbi_decode(scores, words.per_text, switch_penalty),
            model.languages,
        )

    # A slice holds one score per word and language, so use smaller slices when there are many languages.
    slice_bytes = _SLICE_BYTES * 8 // max(len(model.languages), 8)
    return with_struct_fields(
        docs,
        make_batched_udf(predict_batch, _RESULT_SCHEMA, slice_bytes)(sanitized_text()),
    )


def viterbi_decode(
    scores: np.ndarray, lengths: np.ndarray, switch_penalty: float
) -> np.ndarray:
    """Return the Viterbi state for each column of `scores`, which holds concatenated sequences of the given lengths.

    All sequences are decoded in lockstep. They are sorted longest first, so the active ones always form a prefix.
    """
    longest_first = np.argsort(-lengths, kind="stable")
    active_counts = np.searchsorted(-lengths[longest_first], -np.arange(lengths.max()))
    steps = np.repeat(np.arange(len(active_counts)), active_counts)
    columns = (
        counts_to_offsets(lengths)[longest_first][
            concat_ranges(np.zeros_like(active_counts), active_counts)
        ]
        + steps
    )
    step_offsets = counts_to_offsets(active_counts).tolist()

    def get_transition_slices(step: int) -> tuple[slice, slice]:
        """Return the previous-step and current-step slices for the sequences still active at `step`."""
        prev_start, start, end = step_offsets[step - 1 : step + 2]
        return slice(prev_start, prev_start + end - start), slice(start, end)

    path_scores = scores.take(columns, axis=1)
    for prev_slice, curr_slice in map(
        get_transition_slices, range(1, len(active_counts))
    ):
        prev_scores = path_scores[:, prev_slice]
        path_scores[:, curr_slice] += np.maximum(
            prev_scores - np.maximum.reduce(prev_scores), -switch_penalty
        )

    states = path_scores.argmax(axis=0).astype(np.int16)
    is_self_transition = path_scores - path_scores.max(axis=0) >= -switch_penalty
    backpointers = np.where(
        is_self_transition, np.arange(len(scores), dtype=np.int16)[:, None], states
    )
    positions = np.arange(len(states))
    for prev_slice, curr_slice in map(
        get_transition_slices, range(len(active_counts) - 1, 0, -1)
    ):
        states[prev_slice] = backpointers[states[curr_slice], positions[prev_slice]]
    path = np.empty(len(states), np.int64)
    path[columns] = states
    return path


def _count_ngrams_and_scripts(words: Words, bits: int) -> np.ndarray:
    """Return the count of each n-gram bucket, followed by the letter count of each script."""
    word_counts = np.bincount(words.spelling, minlength=len(words.length)).astype(float)
    weights = np.repeat(word_counts, words.length + 2)
    ngram_counts = sum(
        np.bincount(buckets, weights, (1 << bits) + 1)
        for buckets in words.grams(bits)[0]
    )
    return np.concatenate(
        [
            ngram_counts[:-1],
            np.bincount(words.script, word_counts * words.length, SCRIPT_COUNT),
        ]
    )


def _build_predictions(
    words: Words, scores: np.ndarray, path: np.ndarray, languages: tuple[str, ...]
) -> pa.Array:
    first_words = find_run_starts(words.text, path)
    last_words = np.append(first_words[1:], len(path)) - 1
    text_ids = words.text[first_words]
    language_ids = path[first_words]
    letter_counts = np.add.reduceat(words.end - words.start, first_words)
    span_scores = np.add.reduceat(scores, first_words, axis=1, dtype=float)
    likelihoods = np.exp(span_scores - span_scores.max(axis=0))
    confidence = likelihoods[
        language_ids, np.arange(len(first_words))
    ] / likelihoods.sum(axis=0)

    num_texts = len(words.per_text)
    letter_totals = np.zeros((num_texts, len(languages)))
    np.add.at(letter_totals, (text_ids, language_ids), letter_counts)
    primary_ids = np.where(
        words.per_text > 0, letter_totals.argmax(axis=1), len(languages)
    )
    score = np.bincount(
        text_ids,
        letter_counts * confidence * (language_ids == primary_ids[text_ids]),
        num_texts,
    ) / np.maximum(letter_totals.sum(axis=1), 1)

    labels = pa.array([*languages, UNDETERMINED])
    spans = pa.StructArray.from_arrays(
        [words.start[first_words], words.end[last_words], labels.take(language_ids)],
        ["start", "end", "lang"],
    )
    return pa.StructArray.from_arrays(
        [labels.take(primary_ids), score, build_list_array(spans, text_ids, num_texts)],
        ["lang_pred", "score", "spans"],
    )

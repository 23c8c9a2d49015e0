"""Score text quality with heuristic rules and a calibrated logistic regression on hashed n-grams."""

from collections import Counter
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scrimlake.llm.arrays import (
    to_code_points,
    hash_ngrams,
    build_list_array,
    counts_to_offsets,
    find_run_starts,
)
from scrimlake.llm.corpus import make_batched_udf, sanitized_text, with_struct_fields
from scrimlake.llm.learning import (
    Calibration,
    fit_calibration,
    sample_labelled_documents,
    sigmoid,
)

_METRICS_SCHEMA = "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, quality double"
_SYMBOLS = b"#*$%&|<>"
# ASCII whitespace and UTF-8 continuation bytes.
_NON_WORD_BYTES = b" \t\n\x0b\x0c\r" + bytes(range(0x80, 0xC0))
_REPEAT_WINDOW = 5

# Sized so that each slice's arrays fit in the CPU cache.
_SLICE_BYTES = 1 << 16
_EPOCHS = 6
_LEARNING_RATE = 4.0


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for word count, repeated-word percentage and predicted quality."""

    min_words: int = 10
    max_repeat_pct: int = 20
    min_quality: float = 0.5

    def fail(
        self, n_words: Column | int, n_repeat_words: Column | int
    ) -> Column | bool:
        return (n_words < self.min_words) | (
            100 * n_repeat_words > self.max_repeat_pct * n_words
        )


@dataclass(frozen=True)
class NgramFeaturizer:
    """Hashed n-gram feature extractor. Case and punctuation are preserved because they signal low-quality text."""

    character_orders: tuple[int, ...] = (1, 3)
    word_orders: tuple[int, ...] = (1, 2)
    bits: int = 18

    def of(
        self, texts: pa.Array, word_lists: list[list[bytes]]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a sparse feature matrix in COO format: (text index, bucket, value).

        Each value is the square root of the bucket's relative frequency among the text's n-grams.
        """
        word_offsets = counts_to_offsets(np.array([len(words) for words in word_lists]))
        word_hashes = np.concatenate(
            [
                np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64)
                for words in word_lists
            ]
        )
        # Each key packs the text index into the high bits and the bucket into the low bits.
        keys = []
        for symbols, offsets, orders in (
            (*to_code_points(texts), self.character_orders),
            (word_hashes, word_offsets, self.word_orders),
        ):
            row_prefixes = np.repeat(
                np.arange(len(texts)) << self.bits, np.diff(offsets)
            )
            for order, buckets in hash_ngrams(symbols, orders, self.bits):
                end_prefixes = row_prefixes[order - 1 :]
                keys.append(
                    (end_prefixes | buckets)[
                        end_prefixes == row_prefixes[: len(end_prefixes)]
                    ]
                )
        keys = np.concatenate(
            keys, dtype=np.min_scalar_type(len(texts) << self.bits), casting="unsafe"
        )
        keys.sort()
        run_starts = find_run_starts(keys)
        rows, buckets = np.divmod(keys[run_starts].astype(np.int64), 1 << self.bits)
        counts = np.diff(run_starts, append=len(keys))
        return rows, buckets, np.sqrt(counts / np.bincount(rows, counts)[rows])


@dataclass(frozen=True)
class QualityModel:
    rules: QualityThresholds
    features: NgramFeaturizer
    weights: np.ndarray
    calibration: Calibration

    def probabilities(
        self, texts: pa.Array, word_lists: list[list[bytes]]
    ) -> np.ndarray:
        rows, buckets, values = self.features.of(texts, word_lists)
        return self.calibration(
            np.bincount(rows, values * self.weights[buckets], len(texts))
        )


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 4000,
    thresholds: QualityThresholds = QualityThresholds(),
    featurizer: NgramFeaturizer = NgramFeaturizer(),
) -> QualityModel:
    """Train on up to `max_examples` documents marked good (1) or bad (0) in `labels` (`doc_id`, `label`).

    The model only affects texts that pass the heuristic rules, so it is trained only on those. N-grams
    are counted on the executors. 75% of the examples are used to fit the weights and 25% for
    calibration. With no examples, the model predicts 0.5 for every text.
    """

    def featurize(texts: pa.Array) -> pa.Array:
        word_lists = [text.split() for text in _to_bytes(texts)]
        rows, buckets, values = featurizer.of(texts, word_lists)
        columns = [
            build_list_array(column, rows, len(texts))
            for column in (buckets.astype(np.int32), values.astype("f4"))
        ]
        failed = pa.array(
            [
                thresholds.fail(len(words), _count_repeated_words(words))
                for words in word_lists
            ]
        )
        return pa.StructArray.from_arrays(columns, ["buckets", "values"], mask=failed)

    vector = make_batched_udf(
        featurize, "buckets array<int>, values array<float>", _SLICE_BYTES
    )(F.col("text"))
    examples = (
        sample_labelled_documents(docs, labels, max_examples)
        .withColumn("vector", vector)
        .drop("text")
        .dropna()
        .toArrow()
    )
    features = [
        (row["buckets"].values.to_numpy(), row["values"].values.to_numpy())
        for row in examples["vector"]
    ]
    targets, is_calibration, checksums = (
        examples[name].to_numpy() for name in ("label", "for_calibration", "checksum")
    )
    if len(np.unique(targets[~is_calibration])) < 2:
        is_calibration = np.zeros_like(is_calibration)
    train_examples = [
        (*features[i], targets[i])
        for i in np.argsort(checksums)
        if not is_calibration[i]
    ]
    weights = _fit_weights(train_examples, 1 << featurizer.bits)
    scores = np.array([weights[buckets] @ values for buckets, values in features])
    return QualityModel(
        thresholds,
        featurizer,
        weights,
        fit_calibration(scores, targets, is_calibration),
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add text metrics, a `quality` probability and the `base_failed` and `kept` flags, without a shuffle.

    The metrics are `n_words` (split on ASCII whitespace), `word_chars` (code points in words),
    `n_symbols` (any of `#*$%&|<>`), `n_dup_lines` (non-blank lines that duplicate an earlier line) and
    `n_repeat_words` (words covered by a repeated 5-gram). `base_failed` flags texts with too few words
    or too many repeated words. A text is `kept` if it passes those rules and meets the quality threshold.

    Null and empty texts have zero counts and fail. Duplicate rows are scored independently with the same result.
    """

    def compute_metrics(texts: pa.Array) -> list[tuple]:
        encoded = _to_bytes(texts)
        word_lists = [text.split() for text in encoded]
        scores = model.probabilities(texts, word_lists)
        return [
            (*_compute_base_metrics(*args), score)
            for *args, score in zip(encoded, word_lists, scores)
        ]

    failed = model.rules.fail(F.col("n_words"), F.col("n_repeat_words"))
    flags = {
        "base_failed": failed,
        "kept": ~failed & (F.col("quality") >= model.rules.min_quality),
    }
    return with_struct_fields(
        docs,
        make_batched_udf(compute_metrics, _METRICS_SCHEMA, _SLICE_BYTES)(
            sanitized_text()
        ),
    ).withColumns(flags)


def _to_bytes(texts: pa.Array) -> list[bytes]:
    return texts.cast(pa.large_binary()).to_pylist()


def _compute_base_metrics(text: bytes, words: list[bytes]) -> tuple[int, ...]:
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return (
        len(words),
        len(text.translate(None, _NON_WORD_BYTES)),
        len(text) - len(text.translate(None, _SYMBOLS)),
        len(lines) - len(set(lines)),
        _count_repeated_words(words),
    )


def _count_repeated_words(words: list[bytes]) -> int:
    ngrams = list(zip(*(words[offset:] for offset in range(_REPEAT_WINDOW))))
    if len(set(ngrams)) == len(ngrams):
        return 0
    counts = Counter(ngrams)
    starts = [start for start, ngram in enumerate(ngrams) if counts[ngram] > 1]
    return _REPEAT_WINDOW + sum(
        min(start - prev_start, _REPEAT_WINDOW)
        for prev_start, start in pairwise(starts)
    )


def _fit_weights(
    examples: list[tuple[np.ndarray, np.ndarray, int]], n_features: int
) -> np.ndarray:
    """Fit logistic regression by stochastic gradient descent and return the mean of the end-of-epoch weights."""
    weights = np.zeros(n_features, np.float32)
    weight_sum = np.zeros(n_features, np.float32)
    rng = np.random.default_rng(0)
    for _ in range(_EPOCHS):
        for i in rng.permutation(len(examples)):
            buckets, values, label = examples[i]
            active_weights = weights.take(buckets)
            weights.put(
                buckets,
                active_weights
                + _LEARNING_RATE
                * float(label - sigmoid(active_weights @ values))
                * values,
            )
        weight_sum += weights
    return weight_sum / _EPOCHS

"""Score toxicity with a k-nearest-neighbours classifier and return the neighbours as an explanation.

Texts are compared by the exact cosine similarity of their TF-IDF vectors. Insults are only a few words
in a long text, so with the full vocabulary the nearest neighbours would match on topic. The vectors
are therefore restricted to discriminative terms, a standard feature selection step for k-NN
(Yang and Pedersen, 1997). Terms supported by few examples are down-weighted by their relevance
rather than dropped. A term is a lowercased word, or a word prefix followed by `*`.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scrimlake.functions.expressions import alias_columns
from scrimlake.llm.arrays import (
    build_list_array,
    counts_to_offsets,
    concat_ranges,
    iter_slices,
)
from scrimlake.llm.block_max import BlockMaxIndex
from scrimlake.llm.corpus import make_batched_udf, sanitized_text, with_struct_fields
from scrimlake.llm.learning import (
    Calibration,
    fit_calibration,
    sample_labelled_documents,
)
from scrimlake.sources.scratch import materialize

_RESULT_SCHEMA = "score double, terms array<string>, neighbours array<struct<doc_id: bigint, label: int, cosine: double>>"
_NON_WORD_PATTERN = r"[^\pL\pM\pN]+"
_STEM_LENGTHS = (3, 5, 7)
_SLICE_BYTES = 2 << 20

# A term is selected if it appears in no clean example, or if its odds ratio reaches this threshold.
_MIN_ODDS_RATIO = 10.0
# A term gets full weight if its likelihood ratio is significant at p = 0.0001.
_SIGNIFICANT_LIKELIHOOD_RATIO = 15.1

TermCounts = tuple[np.ndarray, np.ndarray, np.ndarray]


class ExampleIndex:
    """Nearest-neighbour index over the TF-IDF vectors of labelled examples."""

    def __init__(
        self,
        counts: TermCounts,
        doc_ids: np.ndarray,
        labels: np.ndarray,
        idf: np.ndarray,
    ) -> None:
        self.doc_ids = doc_ids
        self.labels = labels
        self._idf = idf
        self._index = BlockMaxIndex(*counts[:2], self._unit_weights(*counts), len(idf))

    def search(
        self, counts: TermCounts, texts: int, k: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield each text's term IDs, its k nearest examples and their cosine similarities."""
        row_ids, term_ids, _ = counts
        weights = self._unit_weights(*counts)
        offsets = np.searchsorted(row_ids, np.arange(texts + 1)).tolist()
        empty_result = term_ids[:0], row_ids[:0], weights[:0]
        for span in map(slice, offsets, offsets[1:]):
            yield (
                (term_ids[span], *self._index.nearest(term_ids[span], weights[span], k))
                if span.stop > span.start
                else empty_result
            )

    def vote(self, neighbours: np.ndarray, similarities: np.ndarray) -> float:
        """Return the toxic vote share, weighted by squared cosine similarity and smoothed by a clean vote of weight 1."""
        return float(
            similarities**2
            @ self.labels[neighbours]
            / (similarities @ similarities + 1)
        )

    def _unit_weights(
        self, row_ids: np.ndarray, term_ids: np.ndarray, term_freqs: np.ndarray
    ) -> np.ndarray:
        weights = (1 + np.log(term_freqs)) * self._idf[term_ids]
        return weights / np.sqrt(np.bincount(row_ids, weights**2))[row_ids]


@dataclass(frozen=True)
class ToxicityModel:
    vocabulary: pa.Array
    relevance: np.ndarray
    examples: ExampleIndex
    neighbours: int
    calibration: Calibration

    def findings(self, texts: pa.Array) -> list[tuple]:
        index = self.examples
        counts = _TokenizedTexts(texts).count(self.vocabulary)
        results = []
        for term_ids, nearest, similarities in index.search(
            counts, len(texts), self.neighbours
        ):
            score = self.calibration(index.vote(nearest, similarities))
            neighbours = zip(
                index.doc_ids[nearest].tolist(),
                index.labels[nearest].tolist(),
                similarities.tolist(),
            )
            results.append(
                (
                    score,
                    [self.vocabulary[term_id].as_py() for term_id in term_ids.tolist()],
                    list(neighbours),
                )
            )
        return results


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = 20_000, neighbours: int = 10
) -> ToxicityModel:
    """Train on at most `max_examples` documents that `labels` (`doc_id`, `label`) marks as toxic (1) or clean (0).

    Model size scales with the terms in the toxic examples, not with the corpus. Document frequencies
    are computed over all of `docs`. Scores are calibrated on a quarter of the examples, using
    leave-one-out votes over the terms that remain discriminative without that calibration set.
    """
    sample = materialize(sample_labelled_documents(docs, labels, max_examples))
    vocabulary, relevance, calibration_relevance = _select_discriminative_terms(sample)
    idf = _compute_idf(docs, vocabulary)
    examples, counts = _count_terms(sample, vocabulary)
    doc_ids, example_labels, calibration_mask = (
        examples[name].to_numpy() for name in ("doc_id", "label", "for_calibration")
    )

    calibration_counts = tuple(
        column[calibration_relevance[counts[1]] > 0] for column in counts
    )
    calibration_index = ExampleIndex(
        calibration_counts, doc_ids, example_labels, idf * calibration_relevance
    )
    votes = [
        calibration_index.vote(
            nearest[nearest != row_id][:neighbours],
            similarities[nearest != row_id][:neighbours],
        )
        for row_id, (_, nearest, similarities) in enumerate(
            calibration_index.search(calibration_counts, len(examples), neighbours + 1)
        )
    ]
    calibration = fit_calibration(np.array(votes), example_labels, calibration_mask)
    index = ExampleIndex(counts, doc_ids, example_labels, idf * relevance)
    return ToxicityModel(vocabulary, relevance, index, neighbours, calibration)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add the toxicity probability `score`, plus the matched `terms` and nearest `neighbours` that explain it.

    Scores depend only on the text, so duplicates score the same and no shuffle is needed. Ties between
    neighbours are broken deterministically based on their text. A text with no vocabulary terms,
    including a null or empty one, has no neighbours and gets the calibrated score for zero toxic votes.
    A model with no examples scores 0.5.
    """
    return with_struct_fields(
        docs,
        make_batched_udf(model.findings, _RESULT_SCHEMA, _SLICE_BYTES)(
            sanitized_text()
        ),
    )


class _TokenizedTexts:
    """Terms extracted from a batch of texts. Each distinct whitespace-delimited token is parsed only once."""

    def __init__(self, texts: pa.Array) -> None:
        tokens = pc.ascii_split_whitespace(texts.cast(pa.string()))
        encoded = tokens.flatten().dictionary_encode()
        self._text_of_run = tokens.value_parent_indices().to_numpy()
        self._runs = encoded.indices.to_numpy()
        self._distinct_runs = len(encoded.dictionary)
        parts = pc.split_pattern_regex(
            pc.utf8_lower(encoded.dictionary), _NON_WORD_PATTERN
        )
        words = parts.flatten()
        token_ids = parts.value_parent_indices().to_numpy()
        lengths = pc.utf8_length(words).to_numpy()
        terms = [words.filter(lengths > 0)]
        term_token_ids = [token_ids[lengths > 0]]
        for stem_length in _STEM_LENGTHS:
            stems = pc.utf8_slice_codeunits(
                words.filter(lengths >= stem_length), 0, stem_length
            )
            terms.append(pc.binary_join_element_wise(stems, "*", ""))
            term_token_ids.append(token_ids[lengths >= stem_length])
        self.spellings = pa.concat_arrays(terms)
        self._run_of_spelling = np.concatenate(term_token_ids)

    def count(self, vocabulary: pa.Array) -> TermCounts:
        """Return sparse counts of vocabulary terms as (text index, term ID, frequency) arrays, sorted by text and term."""
        term_ids = pc.index_in(self.spellings, vocabulary).fill_null(-1).to_numpy()
        token_ids = self._run_of_spelling[term_ids >= 0]
        term_ids = term_ids[term_ids >= 0]
        term_ids = term_ids[np.argsort(token_ids, kind="stable")]
        terms_per_token = np.bincount(token_ids, minlength=self._distinct_runs)
        sizes = terms_per_token[self._runs]
        occurrences = term_ids[
            concat_ranges(counts_to_offsets(terms_per_token)[self._runs], sizes)
        ]
        stride = max(len(vocabulary), 1)
        flat_indices, term_freqs = np.unique(
            np.repeat(self._text_of_run, sizes) * stride + occurrences,
            return_counts=True,
        )
        return *np.divmod(flat_indices, stride), term_freqs


def _select_discriminative_terms(
    sample: DataFrame,
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return terms associated with toxicity, strongest first, and their relevance with and without the calibration set."""
    groups = ["clean", "toxic", "clean_aside", "toxic_aside"]
    examples = sample.select(
        "text",
        (F.col("label") + 2 * F.col("for_calibration").cast("int")).alias("kind"),
    )

    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in iter_slices(batch.to_struct_array(), _SLICE_BYTES):
                tokenized = _TokenizedTexts(batch_slice.field("text"))
                vocabulary = tokenized.spellings.unique()
                row_ids, term_ids, _ = tokenized.count(vocabulary)
                flat_indices = (
                    batch_slice.field("kind").to_numpy()[row_ids] * len(vocabulary)
                    + term_ids
                )
                doc_freqs = np.bincount(
                    flat_indices, minlength=len(groups) * len(vocabulary)
                ).reshape(len(groups), len(vocabulary))
                yield pa.record_batch([vocabulary, *doc_freqs], names=["term", *groups])

    group_counts = dict(examples.groupBy("kind").count().collect())
    totals = [group_counts.get(group_id, 0) for group_id in range(len(groups))]
    partial_counts = examples.mapInArrow(
        count_doc_freqs,
        ", ".join(["term string", *(f"{group} bigint" for group in groups)]),
    )
    clean, toxic, clean_holdout, toxic_holdout = map(F.sum, groups)
    strength_aggs = alias_columns(
        strength=_log_likelihood_ratio(
            clean + clean_holdout,
            toxic + toxic_holdout,
            sum(totals[::2]),
            sum(totals[1::2]),
        ),
        trial_strength=_log_likelihood_ratio(clean, toxic, *totals[:2]),
    )
    selected_terms = (
        partial_counts.groupBy("term").agg(*strength_aggs).dropna(subset="strength")
    )
    ranked_terms = selected_terms.toArrow().sort_by(
        [("strength", "descending"), ("term", "ascending")]
    )
    vocabulary = ranked_terms["term"].combine_chunks().cast(pa.string())
    return (
        vocabulary,
        _compute_relevance(ranked_terms["strength"]),
        _compute_relevance(ranked_terms["trial_strength"]),
    )


def _compute_relevance(strengths: pa.ChunkedArray) -> np.ndarray:
    """Return each term's likelihood relative to the significance threshold, capped at 1, or 0 if its strength is null."""
    return np.exp(
        np.minimum(
            strengths.fill_null(-np.inf).to_numpy() - _SIGNIFICANT_LIKELIHOOD_RATIO, 0
        )
        / 2
    )


def _log_likelihood_ratio(
    clean: Column, toxic: Column, total_clean: int, total_toxic: int
) -> Column:
    """Compute Dunning's log-likelihood ratio from a term's document counts per class; null if it is not discriminative."""

    def entropy(*counts: Column) -> Column:
        total_xlogx, *class_xlogx = (
            F.coalesce(count * F.log(count), F.lit(0.0))
            for count in (sum(counts), *counts)
        )
        return total_xlogx - sum(class_xlogx)

    clean_without_term = total_clean - clean
    toxic_without_term = total_toxic - toxic
    prior_entropy = entropy(F.lit(total_clean), F.lit(total_toxic))
    llr = 2 * (
        prior_entropy
        - entropy(clean, toxic)
        - entropy(clean_without_term, toxic_without_term)
    )
    odds_ratio = (
        (toxic + 0.5)
        * (clean_without_term + 0.5)
        / ((clean + 0.5) * (toxic_without_term + 0.5))
    )
    return F.when((toxic > 0) & ((clean == 0) | (odds_ratio >= _MIN_ODDS_RATIO)), llr)


def _count_terms(
    sample: DataFrame, vocabulary: pa.Array
) -> tuple[pa.Table, TermCounts]:
    """Collect the examples, without their text, and their term counts.

    Examples are sorted by their most discriminative term so that similar ones share index blocks.
    """

    def vectorize(texts: pa.Array) -> pa.Array:
        row_ids, *columns = _TokenizedTexts(texts).count(vocabulary)
        return pa.StructArray.from_arrays(
            [build_list_array(column, row_ids, len(texts)) for column in columns],
            ["terms", "times"],
        )

    vector = make_batched_udf(
        vectorize, "terms array<bigint>, times array<bigint>", _SLICE_BYTES
    )(F.col("text"))
    vectorized = sample.withColumn("vector", vector).select(
        "doc_id", "label", "for_calibration", "checksum", "vector.*"
    )
    table = vectorized.withColumn("lead", F.get("terms", 0)).toArrow()
    table = table.sort_by([("lead", "ascending"), ("checksum", "ascending")])
    term_ids, term_freqs = (table[name].combine_chunks() for name in ("terms", "times"))
    return table, tuple(
        array.to_numpy()
        for array in (
            term_ids.value_parent_indices(),
            term_ids.flatten(),
            term_freqs.flatten(),
        )
    )


def _compute_idf(docs: DataFrame, vocabulary: pa.Array) -> np.ndarray:
    """Compute each term's smoothed inverse document frequency. The document total is aggregated under an extra term ID."""

    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_freqs = np.zeros(len(vocabulary) + 1, np.int64)
        for batch in batches:
            doc_freqs[-1] += len(batch)
            for texts in iter_slices(batch["text"], _SLICE_BYTES):
                doc_freqs += np.bincount(
                    _TokenizedTexts(texts).count(vocabulary)[1],
                    minlength=len(doc_freqs),
                )
        yield pa.record_batch(
            [np.arange(len(doc_freqs)), doc_freqs], names=["term", "documents"]
        )

    partial_counts = docs.select(sanitized_text().alias("text")).mapInArrow(
        count_doc_freqs, "term bigint, documents bigint"
    )
    doc_freqs = np.zeros(len(vocabulary) + 1)
    for term_id, count in partial_counts.groupBy("term").sum("documents").collect():
        doc_freqs[term_id] = count
    return 1 + np.log((1 + doc_freqs[-1]) / (1 + doc_freqs[:-1]))

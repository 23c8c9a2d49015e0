"""Shared classifier utilities: bounded sampling of labelled texts and probability calibration."""

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scrimlake.functions.expressions import alias_columns
from scrimlake.llm.corpus import sanitized_text

_CALIBRATION_FOLDS = 4


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample up to `max_examples` distinct texts with their `doc_id` and `label`, selected by a hash of the id.

    Null ids and labels other than 0 and 1 are ignored. An id or text with conflicting labels is labelled 1.
    An example's `checksum` and its `for_calibration` holdout flag depend only on its text.
    """
    valid_labels = (
        labels.filter(F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("label").cast("int").alias("label"))
    )
    matched_labels = valid_labels.join(docs.select("doc_id").distinct(), "doc_id")
    sampled_labels = matched_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )
    sampled_docs = docs.select("doc_id", sanitized_text().alias("text")).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    deduplicated_by_id = sampled_docs.groupBy("doc_id", "label").agg(
        F.min("text").alias("text")
    )
    examples = deduplicated_by_id.groupBy("text").agg(
        *alias_columns(doc_id=F.min("doc_id"), label=F.max("label"))
    )
    checksum = F.xxhash64("text")
    return examples.select(
        "*",
        *alias_columns(
            checksum=checksum, for_calibration=F.pmod(checksum, _CALIBRATION_FOLDS) == 0
        )
    )


def sigmoid(values: np.ndarray | float) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


class Calibration(NamedTuple):
    """Maps a classifier's raw score to the probability of label 1 using Platt scaling (Platt, 1999)."""

    slope: float
    offset: float

    def __call__(self, scores: np.ndarray | float) -> np.ndarray:
        return sigmoid(self.slope * scores + self.offset)


def fit_calibration(
    scores: np.ndarray, labels: np.ndarray, holdout_mask: np.ndarray
) -> Calibration:
    """Fit Platt scaling on the holdout set, or on all examples if the holdout does not contain both classes.

    With a single class, the probability is that class's smoothed frequency. With no examples, it is 0.5.
    """
    if len(np.unique(labels[holdout_mask])) == 2:
        scores = scores[holdout_mask]
        labels = labels[holdout_mask]
    num_positive = np.count_nonzero(labels)
    num_negative = np.count_nonzero(labels == 0)
    # Smoothing the targets away from 0 and 1 keeps the slope finite when the classes are perfectly separable.
    targets = np.where(
        labels, (num_positive + 1) / (num_positive + 2), 1 / (num_negative + 2)
    )
    features = np.column_stack([scores, np.ones(len(scores))])

    def log_loss(candidate_params: np.ndarray) -> float:
        logits = features @ candidate_params
        return float(np.sum(np.logaddexp(0, logits) - targets * logits))

    params = np.array([0.0, np.log((num_positive + 1) / (num_negative + 1))])
    for _ in range(50):
        probabilities = sigmoid(features @ params)
        hessian = (
            features.T * (probabilities * (1 - probabilities))
        ) @ features + 1e-9 * np.eye(2)
        newton_step = np.linalg.solve(hessian, features.T @ (targets - probabilities))
        if np.abs(newton_step).max() < 1e-7:
            break
        params = min(
            (params + newton_step / 2**halvings for halvings in range(8)), key=log_loss
        )
    return Calibration(*map(float, params))

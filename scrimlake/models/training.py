"""Shared training utilities: the train/test split, and persistence of models and evaluation metrics."""

import logging
from datetime import date

from pyspark.ml import Estimator, Model
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scrimlake.sources.store import Store

# Games on or after this date are excluded from training and used for evaluation.
HOLDOUT_START_DATE = date(2025, 1, 1)

log = logging.getLogger(__name__)


def data_use(hold_out_from: date) -> Column:
    """Return 'test' for rows whose `match_date` is in the holdout period, and 'train' otherwise."""
    return F.when(F.col("match_date") >= hold_out_from, "test").otherwise("train")


def train_and_reload(
    store: Store, name: str, estimator: Estimator, train_df: DataFrame
) -> Model | None:
    """Fit a model, save it to the warehouse and return the reloaded copy, or None if `train_df` is empty.

    Scoring with the reloaded copy validates the saved model. Its path is recorded in `store.marks[name]`.
    """
    if train_df.isEmpty():
        store.marks.pop(name, None)
        return None
    model = estimator.fit(train_df)
    store.marks[name] = store.new_path(name)
    model.save(store.marks[name])
    return type(model).load(store.marks[name])


def publish_score(store: Store, name: str, score: DataFrame) -> None:
    """Save the single-row score as the table `<name>_score`, commit it with the model's results, and log it."""
    saved_score = store.save(f"{name}_score", score)
    log.info("%s on held-out games: %s", name, saved_score.first().asDict())

"""Predict the player role for a stat line and the winner of a game.

Both are naive Bayes models. Training is a single pass that sums integer counts,
so it takes one scan at any scale and is deterministic regardless of partitioning.
"""

from datetime import date

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scrimlake.analytics.shapes import explode_sides
from scrimlake.functions.expressions import alias_columns
from scrimlake.functions.measures import is_win, total
from scrimlake.functions.text import distinct_names
from scrimlake.models.training import (
    HOLDOUT_START_DATE,
    data_use,
    publish_score,
    train_and_reload,
)
from scrimlake.operators.joins import lookup
from scrimlake.operators.ordering import with_position, with_running_aggregates
from scrimlake.registry import job
from scrimlake.sources.scratch import materialize
from scrimlake.sources.store import open_store
from scrimlake.staging.tables import LINES
from scrimlake.staging.views import Staging
from scrimlake.vocabulary import KDA_COLUMNS, LINE_METRICS, ROLES, TEAM_SIDES
from scrimlake.warehouse.facts import (
    build_line_facts,
    listed_games,
    get_two_sided_games,
)

ROLE_PREDICTIONS = "role_predictions"
DRAFT_PREDICTIONS = "draft_predictions"
DRAFT_TEAM_RECORDS = "draft_team_records"

# Only champions and metric bins are hashed, and their cardinality does not grow with the data.
_HASH_BUCKETS = 1 << 14
# Metrics are discretised into log-scale bins, each about 13% wide.
_BINS_PER_LOG_UNIT = 8
# Pseudo-count added to the wins and losses of every champion and team to smooth small samples.
_PRIOR_GAMES = 50.0


def _hash_features(df: DataFrame, input_col: str, output_col: str) -> DataFrame:
    return HashingTF(
        inputCol=input_col, outputCol=output_col, numFeatures=_HASH_BUCKETS
    ).transform(df)


def _role_features() -> Column:
    """Build categorical features from the champion and the bin of each non-null metric.

    Metrics that grow with game duration are normalised by gold earned. Otherwise the
    model would count the effect of a long game once per correlated metric.
    """

    def bin_feature(name: str, log_value: Column) -> Column:
        return F.concat(F.lit(f"{name}="), F.floor(log_value * _BINS_PER_LOG_UNIT))

    def encode_metric(metric: str) -> Column:
        absolute_bin = bin_feature(metric, F.log1p(metric))
        if metric in KDA_COLUMNS:
            return absolute_bin
        return F.coalesce(
            bin_feature(f"{metric}/gold", F.log1p(metric) - F.log1p("gold_earned")),
            absolute_bin,
        )

    metric_features = (
        encode_metric(metric) for metric in LINE_METRICS if metric != "gold_earned"
    )
    return F.array_compact(
        F.array(F.concat(F.lit("champion="), "champion"), *metric_features)
    )


@job
def role_classifier(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    hold_out_from: date = HOLDOUT_START_DATE,
) -> DataFrame:
    """Predict each stat line's role from its champion and metrics, to impute roles missing from the source.

    Saves the model, the predictions and the accuracy on the holdout set.
    """
    lines = build_line_facts(
        Staging(spark, data_dir), *LINES.key, "player_role", *LINE_METRICS, "match_date"
    )
    data_split = F.when(
        F.col("player_role").isin(*ROLES), data_use(hold_out_from)
    ).otherwise("unlabelled")
    lines = materialize(lines.withColumn("data_use", data_split))
    is_train = F.col("data_use") == "train"
    # The model only indexes classes that appear in the training set.
    classes = sorted(
        row.player_role
        for row in lines.filter(is_train).select("player_role").distinct().collect()
    )
    roles = F.lit(classes).cast("array<string>")
    features_df = _hash_features(
        lines.withColumn("clues", _role_features()), "clues", "features"
    )
    train_df = features_df.filter(is_train).withColumn(
        "label", F.array_position(roles, F.col("player_role")) - 1.0
    )

    store = open_store(spark, warehouse)
    store.marks["role_model_classes"] = classes
    if model := train_and_reload(
        store,
        "role_model",
        NaiveBayes(rawPredictionCol="", probabilityCol=""),
        train_df,
    ):
        role = F.get(roles, F.col("prediction").cast("int"))
        predictions = model.transform(features_df).withColumn("predicted_role", role)
    else:
        predictions = lines.withColumn("predicted_role", F.lit(None).cast("string"))
    store.write(
        ROLE_PREDICTIONS,
        predictions.select(*LINES.key, "player_role", "data_use", "predicted_role"),
    )

    saved_predictions = store.read(ROLE_PREDICTIONS)
    accuracy = F.avg((F.col("predicted_role") == F.col("player_role")).cast("double"))
    score = saved_predictions.filter(F.col("data_use") == "test").agg(
        *alias_columns(test_lines=F.count("*"), accuracy=accuracy)
    )
    publish_score(store, ROLE_PREDICTIONS, score)
    return saved_predictions


def _build_draft_examples(games: DataFrame, side: str, opponent_side: str) -> DataFrame:
    """Build examples from one side's perspective, with the picks as `features` and `label` 1 if that side won."""

    def add_prefix(prefix: str, names: Column) -> Column:
        return F.transform(names, lambda name: F.concat(F.lit(f"{prefix}="), name))

    picks = F.concat(
        F.array(F.lit(f"side={side}")),
        add_prefix("own", distinct_names(f"{side}.picks")),
        add_prefix("other", distinct_names(f"{opponent_side}.picks")),
    )
    return _hash_features(
        games.withColumns({"picks": picks, "label": is_win(side).cast("double")}),
        "picks",
        "features",
    )


def _compute_team_records(games: DataFrame) -> DataFrame:
    """Count wins and losses per team. Team cardinality grows with the data, so this part of the model is a table."""
    by_team = explode_sides(games).groupBy(F.col("own.team").alias("team"))
    return by_team.agg(
        *alias_columns(
            wins=F.count_if(is_win("own")), losses=F.count_if(is_win("other"))
        )
    )


def _with_team_log_odds(games: DataFrame, team_records: DataFrame) -> DataFrame:
    """Add `blue_log_odds` and `red_log_odds`: each team's smoothed log-odds of winning, or 0 for an unseen team."""
    log_odds = F.log((F.col("wins") + _PRIOR_GAMES) / (F.col("losses") + _PRIOR_GAMES))
    for side in TEAM_SIDES:
        side_log_odds = team_records.select("team", log_odds.alias(f"{side}_log_odds"))
        games = lookup(
            games.withColumn("team", F.col(side).team), side_log_odds, "team"
        ).fillna({f"{side}_log_odds": 0.0})
    return games


def compute_roc_auc(
    predictions: DataFrame, probability_col: str, label_col: str
) -> DataFrame:
    """Return a single row with the number of examples (`cases`) and the exact ROC AUC (`roc_area`)."""
    score_counts = predictions.groupBy(probability_col).agg(
        *alias_columns(
            positives=F.count_if(label_col), negatives=F.count_if(~F.col(label_col))
        )
    )
    score_counts = with_running_aggregates(
        with_position(score_counts, [probability_col]),
        [],
        negatives_so_far=(F.sum, F.col("negatives")),
    )
    negatives_outranked = F.col("negatives_so_far") - F.col("negatives") / 2
    pair_count = F.sum("positives").cast("double") * F.sum("negatives")
    return score_counts.withColumn("outranked", negatives_outranked).agg(
        *alias_columns(
            cases=total(F.col("positives") + F.col("negatives")),
            roc_area=F.try_divide(
                F.sum(F.col("positives") * F.col("outranked")), pair_count
            ),
        )
    )


@job
def draft_win_model(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    hold_out_from: date = HOLDOUT_START_DATE,
) -> DataFrame:
    """Predict the blue side's win probability from the picks and teams.

    Each training game yields two examples, one per side. Saves the picks model, each team's
    win-loss record, the predictions and the ROC AUC on the holdout set.
    """
    staging = Staging(spark, data_dir)
    game_dates = listed_games(staging, "match_date")
    blue_won, red_won = is_win("blue"), is_win("red")
    games = materialize(
        lookup(
            get_two_sided_games(staging, "team", "picks", "game_result"),
            game_dates,
            "game_url",
            "inner",
        )
        .filter(blue_won != red_won)
        .withColumns({"data_use": data_use(hold_out_from), "blue_won": blue_won})
    )
    blue_examples = _build_draft_examples(games, "blue", "red")
    train_df = blue_examples.union(_build_draft_examples(games, "red", "blue")).filter(
        F.col("data_use") == "train"
    )

    store = open_store(spark, warehouse)
    store.write(
        DRAFT_TEAM_RECORDS,
        _compute_team_records(games.filter(F.col("data_use") == "train")),
    )
    if model := train_and_reload(
        store, "draft_model", NaiveBayes(smoothing=_PRIOR_GAMES), train_df
    ):
        scored = _with_team_log_odds(
            model.transform(blue_examples), store.read(DRAFT_TEAM_RECORDS)
        )
        pick_scores = vector_to_array(F.col("rawPrediction"))
        log_odds = (
            pick_scores[1]
            - pick_scores[0]
            + F.col("blue_log_odds")
            - F.col("red_log_odds")
        )
        predictions = scored.withColumn("blue_win_prob", 1 / (1 + F.exp(-log_odds)))
    else:
        predictions = games.withColumn("blue_win_prob", F.lit(0.5))
    store.write(
        DRAFT_PREDICTIONS,
        predictions.select("game_url", "data_use", "blue_won", "blue_win_prob"),
    )

    saved_predictions = store.read(DRAFT_PREDICTIONS)
    test_df = saved_predictions.filter(F.col("data_use") == "test")
    publish_score(
        store, DRAFT_PREDICTIONS, compute_roc_auc(test_df, "blue_win_prob", "blue_won")
    )
    return saved_predictions

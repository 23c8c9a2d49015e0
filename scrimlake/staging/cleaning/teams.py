"""Clean team season metrics. Parsing is strict: each cell must contain a number or a null placeholder."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scrimlake.functions.expressions import (
    evaluate_once,
    first_true_name,
    alias_columns,
)
from scrimlake.functions.values import NULL_PLACEHOLDERS, integer, number
from scrimlake.sources.store import REASON
from scrimlake.staging.records import (
    ARRIVAL,
    ORIGINAL,
    missing,
    page_arrival,
    max_length_checks,
    with_arrival,
    with_original,
)
from scrimlake.vocabulary import TEAM_METRICS

# Reject reason prefix for team records with an unparseable metric.
_UNPARSEABLE_PREFIX = "unreadable_"


def _parse_team_metric(name: Column, cell: Column) -> Column:
    """Parse a metric cell after removing colons from durations and percent signs from percentages."""
    char_to_remove = (
        F.when(name == "game_duration", ":")
        .when((name == "winrate") | name.endswith("_pct"), "%")
        .otherwise("")
    )
    text = F.replace(cell, char_to_remove)
    is_integer = name.isin(
        [metric for metric, data_type in TEAM_METRICS.items() if data_type == "int"]
    )
    return F.when(is_integer, integer(text)).otherwise(number(text))


def _build_team_records(raw_df: DataFrame) -> DataFrame:
    """Build records from string-typed team rows with an `arrival` column, rejecting rows with an unparseable metric.

    Validation needs all 29 metrics, so they are parsed as an array by a single expression to keep the query plan small.
    """
    key = ("team_name", "region", "season", "split")
    parsed_df = (
        with_original(raw_df)
        .select(
            *key,
            ARRIVAL,
            ORIGINAL,
            *alias_columns(
                names=F.lit(list(TEAM_METRICS)), cells=F.array(*TEAM_METRICS)
            ),
        )
        .select(
            "*", evaluate_once(figures=F.zip_with("names", "cells", _parse_team_metric))
        )
    )

    def is_unparseable(_: Column, index: Column) -> Column:
        return F.get("figures", index).isNull() & ~F.get("cells", index).isin(
            *NULL_PLACEHOLDERS
        )

    unparseable_reason = F.concat(
        F.lit(_UNPARSEABLE_PREFIX), F.get(F.filter("names", is_unparseable), 0)
    )
    reason = F.coalesce(
        unparseable_reason, first_true_name(missing(*key) | max_length_checks(*key))
    )
    metric_exprs = (
        f"CAST(figures[{index}] AS {TEAM_METRICS[name]}) AS {name}"
        for index, name in enumerate(TEAM_METRICS)
    )
    return parsed_df.withColumn(REASON, reason).selectExpr(
        *key, *metric_exprs, ARRIVAL, ORIGINAL, REASON
    )


def archived_team_records(raw_teams: DataFrame) -> DataFrame:
    return _build_team_records(with_arrival(raw_teams))


def extracted_team_records(df: DataFrame) -> DataFrame:
    return _build_team_records(df.select("*", page_arrival(F.col("row_no"))))


def fail_on_unparseable(records_df: DataFrame) -> DataFrame:
    """Fail the job on an unparseable metric instead of rejecting the record (strict mode of the team load)."""
    reason = F.col(REASON)
    error = F.raise_error(F.concat_ws(" in ", reason, ORIGINAL))
    return records_df.withColumn(
        REASON, F.when(reason.startswith(_UNPARSEABLE_PREFIX), error).otherwise(reason)
    )

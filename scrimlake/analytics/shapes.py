"""Shared report transformations: win rate aggregates, scope expansion and season-over-season changes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scrimlake.functions.expressions import alias_columns, named_struct
from scrimlake.functions.measures import percent
from scrimlake.functions.values import parse_season_number

SCOPE_COLUMNS = ("scope_type", "scope_name")


def win_rate_aggregates(count_alias: str, win_condition: Column) -> list[Column]:
    """Return aggregate expressions for the row count (named `count_alias`), `wins` and `win_pct`."""
    row_count = F.count("*")
    win_count = F.count_if(win_condition)
    return [
        row_count.alias(count_alias),
        *alias_columns(wins=win_count, win_pct=percent(win_count, row_count)),
    ]


def explode_scopes(df: DataFrame, overall_scope: str, **scopes: str) -> DataFrame:
    """Explode each row into one for the overall scope (with `scope_name` '') and one per non-null scope column."""
    scope_structs = [
        named_struct(scope_type=F.lit(overall_scope), scope_name=F.lit(""))
    ]
    scope_structs += [
        named_struct(scope_type=F.lit(scope), scope_name=column)
        for scope, column in scopes.items()
    ]
    return df.select("*", F.inline(F.array(*scope_structs))).filter(
        F.col("scope_name").isNotNull()
    )


def explode_sides(pairs: DataFrame, *columns: str) -> DataFrame:
    """Explode the `blue` and `red` structs into one row per side with `own` and `other` structs, keeping `columns`."""
    return pairs.select(
        *columns,
        F.inline(
            F.array(
                named_struct(own="blue", other="red"),
                named_struct(own="red", other="blue"),
            )
        ),
    )


def with_previous_season(
    df: DataFrame, group_keys: Sequence[str], *metrics: str
) -> DataFrame:
    """Filter to numbered seasons and add `prev_season` and `prev_<metric>` from each group's previous season.

    `df` must have one row per group and season, so window partitions are bounded by the number of seasons.
    """
    season_window = Window.partitionBy(*group_keys).orderBy(
        parse_season_number("season"), "season"
    )
    lag_columns = {
        f"prev_{name}": F.lag(name).over(season_window) for name in ("season", *metrics)
    }
    return df.filter(parse_season_number("season").isNotNull()).withColumns(lag_columns)


def compute_season_changes(
    df: DataFrame, group_keys: Sequence[str], metrics: Sequence[str]
) -> DataFrame:
    """Return each group's metrics per season, with `<metric>_change` relative to its previous season."""
    dtypes = dict(df.dtypes)

    def compute_change(metric: str) -> Column:
        current_value = (
            F.col(metric).cast("bigint") if dtypes[metric] == "int" else F.col(metric)
        )
        return (current_value - F.col(f"prev_{metric}")).alias(f"{metric}_change")

    seasons = with_previous_season(df, group_keys, *metrics)
    return seasons.select(
        *group_keys, "season", "prev_season", *metrics, *map(compute_change, metrics)
    )


def unpivot_comparison(
    pairs: DataFrame, metrics: Sequence[str], prefix: str
) -> DataFrame:
    """Unpivot structs `a` and `b` into one row per metric, with `subject`, `value_a`, `value_b` and `leader`.

    `leader` is `<prefix>_a` or `<prefix>_b`, whichever has the higher value. It is null on a tie or a missing value.
    """
    metric_structs = (
        named_struct(
            subject=F.lit(metric), value_a=f"a.{metric}", value_b=f"b.{metric}"
        )
        for metric in metrics
    )
    value_a = F.col("value_a")
    value_b = F.col("value_b")
    leader = F.when(value_a > value_b, F.col(f"{prefix}_a")).when(
        value_b > value_a, F.col(f"{prefix}_b")
    )
    return pairs.select("*", F.inline(F.array(*metric_structs))).withColumn(
        "leader", leader
    )

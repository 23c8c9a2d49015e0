"""Shared metric definitions that keep reports consistent."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from scrimlake.functions.expressions import named_struct


def is_win(side: str | None = None) -> Column:
    """Check whether game_result is a win, reading it from the `side` struct if given."""
    return F.col(f"{side}.game_result" if side else "game_result") == "WIN"


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return 100 * numerator / denominator, or null if the denominator is 0."""
    return F.try_divide(F.try_multiply(F.lit(100.0), numerator), denominator)


def kda_ratio(takedowns: Column, deaths: Column) -> Column:
    """Compute takedowns (kills plus assists) per death, treating zero deaths as 1."""
    return takedowns / F.when(deaths == 0, 1).otherwise(deaths)


def total_kda() -> Column:
    """Compute a group's KDA from its summed kills, deaths and assists."""
    return kda_ratio(F.sum("kills") + F.sum("assists"), F.sum("deaths"))


def total(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when there are no non-null values."""
    return F.coalesce(F.sum(value), F.lit(0))


def timed_totals(metric: str) -> Column:
    """Sum the metric (`amount`) and play time (`seconds`) over games with a non-null metric and positive duration."""
    amount = F.col(metric)
    seconds = F.col("duration_seconds")
    is_valid = amount.isNotNull() & (seconds > 0)
    return named_struct(
        amount=F.sum(F.when(is_valid, amount)), seconds=F.sum(F.when(is_valid, seconds))
    )


def per_minute(metric: str) -> Column:
    """Compute a group's per-minute rate for the metric from its `timed_totals`."""
    totals = timed_totals(metric)
    return 60.0 * totals.amount / totals.seconds

"""Helpers for composing Column expressions."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def alias_columns(**columns: Column | str) -> list[Column]:
    """Alias each column to its keyword name, for use in `select` and `agg`."""
    return [
        (F.col(value) if isinstance(value, str) else value).alias(name)
        for name, value in columns.items()
    ]


def named_struct(**fields: Column | str) -> Column:
    """Build a struct with the given field names."""
    return F.struct(*alias_columns(**fields))


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to `value`, evaluating `value` only once regardless of how often `func` references it."""
    return F.get(F.transform(F.array(value), lambda bound_value: func(bound_value)), 0)


def evaluate_once(**columns: Column) -> Column:
    """Project expensive columns so that a downstream filter does not re-evaluate them.

    Catalyst pushes a filter below a projection by inlining the projected expressions into it.
    It cannot push one below a generator, so the columns are produced by a single-row generator.
    """
    return F.inline(F.array(named_struct(**columns)))


def first_true_name(conditions: Mapping[str, Column]) -> Column:
    """Return the name of the first true condition, or null if none is true."""
    branches = [F.when(condition, name) for name, condition in conditions.items()]
    return F.coalesce(*branches, F.lit(None).cast("string"))


def drop_first(array: Column | str, count: int = 1) -> Column:
    """Drop the first `count` elements of an array."""
    return F.filter(array, lambda _, index: index >= count)


def padded_key_columns(key_columns: Sequence[str], width: int) -> list[Column]:
    """Cast key columns to strings key_1 to key_WIDTH, padding with '' so that all tables share one report schema."""
    padded_columns = [F.col(name).cast("string") for name in key_columns] + [
        F.lit("")
    ] * (width - len(key_columns))
    return [
        column.alias(f"key_{position}")
        for position, column in enumerate(padded_columns, 1)
    ]

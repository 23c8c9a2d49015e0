"""Staging records, the common input format for all loads; `cleaning` builds them from raw rows.

A record has the columns of its staging table plus three metadata columns:

- `arrival` orders the records and identifies duplicate deliveries of the same record;
- `reason` is the reject reason, or null if the record is accepted;
- `original` is the raw input, retained for the quarantine.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scrimlake.functions.expressions import first_true_name, named_struct
from scrimlake.sources.store import REASON

ARRIVAL = "arrival"
ORIGINAL = "original"

# Maximum string length, in characters, allowed in each staging column.
MAX_LENGTH = {
    "tournament_name": 255,
    "player_name": 255,
    "team_name": 255,
    "country": 100,
    "region": 10,
    "season": 10,
    "split": 10,
}

_FROM_ARCHIVE, _AFTER_ARCHIVE = 0, 1


def _build_arrival(
    origin: int, timestamp_column: str, id_column: str, position: Column
) -> Column:
    """Build the `arrival` struct. `position` orders records from the same row, page or file."""
    return named_struct(
        origin=F.lit(origin),
        at=timestamp_column,
        id=id_column,
        place=position.cast("bigint"),
    ).alias(ARRIVAL)


def with_arrival(df: DataFrame, id_column: str = "record_id") -> DataFrame:
    """Add the `arrival` column for archived rows, unless another source has already set it."""
    if ARRIVAL in df.columns:
        return df
    return df.select(
        "*", _build_arrival(_FROM_ARCHIVE, "scraped_at", id_column, F.lit(0))
    )


def page_arrival(position: Column) -> Column:
    """Build `arrival` for a row extracted from a page. It sorts after all archived records."""
    return _build_arrival(_AFTER_ARCHIVE, "fetched_at", "page_id", position)


def file_arrival(position: Column) -> Column:
    """Build `arrival` for a snapshot file record. It sorts after archived records and by timestamp among page records."""
    return _build_arrival(_AFTER_ARCHIVE, "stored_at", "file_id", position)


def arrival_if_archived(arrival: Column) -> Column:
    """Return `arrival` for archived records and null otherwise."""
    return F.when(arrival.origin == _FROM_ARCHIVE, arrival)


def missing(*columns: str) -> dict[str, Column]:
    """Build null checks on the given columns for `with_reject_reason`."""
    return {f"missing_{column}": F.col(column).isNull() for column in columns}


def max_length_checks(*columns: str) -> dict[str, Column]:
    """Build MAX_LENGTH checks on the given columns for `with_reject_reason`."""
    return {
        f"long_{column}": F.length(column) > MAX_LENGTH[column] for column in columns
    }


def with_reject_reason(
    df: DataFrame, reject_conditions: Mapping[str, Column]
) -> DataFrame:
    """Add a `reason` column with the name of the first reject condition that the row matches."""
    return df.withColumn(REASON, first_true_name(reject_conditions))


def with_original(df: DataFrame) -> DataFrame:
    """Add `original`, the row as JSON, if absent. Only the quarantine reads it, so it is pruned elsewhere."""
    if ORIGINAL in df.columns:
        return df
    return df.withColumn(
        ORIGINAL,
        F.to_json(F.struct(*(column for column in df.columns if column != ARRIVAL))),
    )

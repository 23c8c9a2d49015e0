"""Parse numbers, dates and durations from the site's text. Invalid input returns null instead of raising.

Every cast is guarded by a regex, because Spark's casts are more lenient than the site's formats:
they accept '1.0d' and 'NaN' as numbers, and '2024-1' as a date.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from scrimlake.functions.text import first_match
from scrimlake.vocabulary import ROLES

# Placeholders the site uses for missing values.
NULL_PLACEHOLDERS = ("", "-")

_INTEGER_PATTERN = r"[+-]?[0-9]++"
_NUMBER_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_SECONDS_PER_DAY = 86_400


def _extract_and_cast(text: Column | str, pattern: str, data_type: str) -> Column:
    return first_match(text, rf"(?U)\A\s*+({pattern})\s*+\z").try_cast(data_type)


def integer(text: Column | str) -> Column:
    """Parse ASCII digits with an optional sign as a 32-bit integer."""
    return _extract_and_cast(text, _INTEGER_PATTERN, "int")


def number(text: Column | str) -> Column:
    """Parse a finite decimal number such as '12', '.5' or '1e2'."""
    # Modulo infinity leaves finite values unchanged and turns overflowed values into NaN.
    return F.nanvl(
        _extract_and_cast(text, _NUMBER_PATTERN, "double") % float("inf"), F.lit(None)
    )


def parse_numeric(text: Column | str, data_type: str) -> Column:
    """Parse text as an 'int' or a 'double'."""
    return {"int": integer, "double": number}[data_type](text)


def parse_date(text: Column | str) -> Column:
    """Parse a valid calendar date in yyyy-mm-dd format."""
    return _extract_and_cast(text, _DATE_PATTERN, "date")


def clean_text_cell(cell: Column | str) -> Column:
    """Trim a cell's text, returning null for missing-value placeholders."""
    return first_match(cell, r"(?sU)\A\s*+(?!-\s*+\z)(.*\S)")


def parse_numeric_cell(cell: Column | str, data_type: str) -> Column:
    """Parse a numeric cell. The first colon is removed, so the clock value '3:05' becomes 305."""
    return parse_numeric(F.array_join(F.split(cell, ":", 2), ""), data_type)


def clock_to_seconds(text: Column) -> Column:
    """Convert an m:ss game clock to seconds, e.g. '31:05' to 1865."""
    minutes = F.substring_index(text, ":", 1).try_cast("int")
    seconds = F.substring_index(text, ":", -1).try_cast("int")
    return F.when(text.rlike(r"\A[0-9]{1,3}:[0-9]{2}\z"), minutes * 60 + seconds)


def seconds_to_clock(seconds: Column) -> Column:
    """Format seconds as an m:ss game clock, e.g. 1865 as '31:05'."""
    return F.when(
        seconds.isNotNull(),
        F.format_string("%d:%02d", F.floor(seconds / 60), F.pmod(seconds, F.lit(60))),
    )


def seconds_to_clock_digits(seconds: Column) -> Column:
    """Convert seconds to the game clock's digits as an integer, e.g. 1865 to 3105."""
    return parse_numeric_cell(seconds_to_clock(seconds), "int")


def parse_season_number(season: Column | str) -> Column:
    """Extract the season number, e.g. 12 from 'S12'. Returns null for any other format."""
    return first_match(season, r"\AS([0-9]+)\z").try_cast("int")


def valid_role(role_col: str) -> Column:
    """Return the role if it exactly matches one of the five ROLES, otherwise null."""
    return F.when(F.col(role_col).isin(*ROLES), F.col(role_col))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )

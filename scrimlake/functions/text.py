"""Trim, split and sanitize text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character with the Unicode White_Space property; Spark's built-in trim only strips spaces.
WHITESPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def trim_whitespace(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITESPACE))


def is_non_empty(text: Column | str) -> Column:
    """Check that the text is neither null nor empty. Never returns null."""
    text = F.col(text) if isinstance(text, str) else text
    return text.isNotNull() & (text != "")


def concat_arrays(*array_columns: str) -> Column:
    """Concatenate array columns, treating null arrays as empty."""
    return F.concat(*(F.coalesce(column, F.array()) for column in array_columns))


def distinct_names(names: Column | str) -> Column:
    """Deduplicate a string array in order of first occurrence, dropping nulls and empty strings."""
    return F.array_except(names, F.array(F.lit(""), F.lit(None)))


def first_word(text: Column | str) -> Column:
    """Return the first whitespace-delimited word, or '' if there is none."""
    return F.regexp_extract(text, r"(?U)\S+", 0)


def last_word(text: Column | str) -> Column:
    """Return the last whitespace-delimited word, or '' if there is none."""
    return F.regexp_extract(text, r"(?U)(?<!\S)(\S++)\s*+\z", 1)


def first_match(text: Column | str, pattern: str) -> Column:
    """Return capture group 1 of the first match, or null if there is no match (`regexp_extract` would return '')."""
    return F.get(F.regexp_extract_all(text, F.lit(pattern), 1), 0)


def remove_symbols(text: Column | str) -> Column:
    """Keep only letters, digits, underscores, dots and whitespace: 'FB %' becomes 'FB '."""
    return F.regexp_replace(text, r"(?U)[^\p{L}\p{N}_.\s]", "")


def sanitize_file_name(name: Column | str) -> Column:
    """Replace each reserved file system character with an underscore."""
    return F.regexp_replace(name, r'[\\/*?:"<>|]', "_")

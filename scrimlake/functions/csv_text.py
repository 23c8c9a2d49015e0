"""Parse and format entire CSV documents stored in a string column.

Spark's CSV reader needs one schema for all files, and `from_csv` reads a single record. These
expressions handle documents that each have their own header.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_CELL = rf'(?:"{_QUOTED_TEXT}"?+)?+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD = rf"\G({_CELL}(?:,{_CELL})*+)(?:\r?\n|\z)"


def _unquote_cell(cell: Column) -> Column:
    unquoted = F.regexp_replace(cell, rf'\A"({_QUOTED_TEXT})"?', "$1")
    return F.when(
        cell.startswith('"'), F.replace(unquoted, F.lit('""'), F.lit('"'))
    ).otherwise(cell)


def _quote_cell(cell: Column) -> Column:
    escaped = F.replace(cell, F.lit('"'), F.lit('""'))
    return F.when(
        cell.rlike(r'[",\r\n]'), F.concat(F.lit('"'), escaped, F.lit('"'))
    ).otherwise(cell)


def _is_blank(line: Column) -> Column:
    return line.rlike(r"\A[ \t]*+\z")


def split_csv_records(document: Column | str) -> Column:
    """Split a CSV document into an array of record strings. Lines end in LF or CRLF; blank lines are skipped."""
    return F.filter(
        F.regexp_extract_all(document, F.lit(_RECORD), 1), lambda line: ~_is_blank(line)
    )


def csv_cells(record: Column | str) -> Column:
    """Split a CSV record into unquoted cells without trimming them."""
    return F.transform(
        F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(rf"\G,({_CELL})"), 1),
        _unquote_cell,
    )


def parse_csv(document: Column | str) -> Column:
    """Parse a CSV document into an array of records, each an array of cells."""
    return F.transform(split_csv_records(document), csv_cells)


def format_csv(records: Column | str) -> Column:
    """Serialize non-empty records of non-null cells as CSV that round-trips through `parse_csv`."""

    def format_record(cells: Column) -> Column:
        return F.array_join(F.transform(cells, _quote_cell), ",")

    def terminate_line(line: Column) -> Column:
        return F.concat(
            F.when(_is_blank(line), F.concat(F.lit('"'), line, F.lit('"'))).otherwise(
                line
            ),
            F.lit("\n"),
        )

    return F.array_join(
        F.transform(F.transform(records, format_record), terminate_line), ""
    )

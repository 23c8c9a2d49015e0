"""Strict JSON parsing for crawled text: only a single, standard-compliant JSON value is accepted."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, MapType, StringType, StructField, StructType

from scrimlake.functions.expressions import first_true_name, let

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}
# Valid first characters for each JSON type.
_FIRST_CHARACTERS = {
    "object": "{",
    "array": "[",
    "string": '"',
    "boolean": "tf",
    "null": "n",
    "number": "-0123456789",
}
_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'


def build_object_schema(field_names: Iterable[str], value_type: DataType) -> StructType:
    """Build the schema of a JSON object whose fields all have the same type."""
    return StructType([StructField(name, value_type) for name in field_names])


def _map_valid_json(
    text: Column | str, schema: DataType, func: Callable[[Column], Column]
) -> Column:
    """Apply `func` to the parsed JSON; return null unless the text is exactly one value matching the schema.

    `from_json` alone is too permissive in two ways: it continues after an error inside a value,
    which the corrupt-record column detects, and it ignores trailing content after the first value.
    The text is therefore wrapped as the first entry of an object, followed by a sentinel key (the
    text's hash). Only a single, complete value yields an object with exactly those two keys.
    """
    sentinel_key = F.xxhash64(text).cast("string")
    wrapped_json = F.concat(
        F.lit('{"entries":{"value":'),
        text,
        F.lit(',"'),
        sentinel_key,
        F.lit('":null}}'),
    )
    wrapper_schema = (
        StructType()
        .add("entries", MapType(StringType(), schema))
        .add("corrupt", StringType())
    )

    def validate_and_unwrap(parsed: Column) -> Column:
        is_valid = parsed.corrupt.isNull() & (
            F.map_keys(parsed.entries) == F.array(F.lit("value"), sentinel_key)
        )
        return F.when(is_valid, func(parsed.entries["value"]))

    return let(
        F.from_json(wrapped_json, wrapper_schema, _STRICT_JSON_OPTIONS),
        validate_and_unwrap,
    )


def parse_json_strict(text: Column | str, schema: DataType) -> Column:
    """Parse JSON with the given schema; return null on truncated input, trailing content or a schema mismatch."""
    return _map_valid_json(text, schema, lambda value: value)


def is_json(text: Column | str) -> Column:
    """Check whether the text is exactly one JSON value of any type. Never returns null."""
    return _map_valid_json(text, StringType(), lambda _: F.lit(True)).isNotNull()


def json_type(text: Column | str) -> Column:
    """Return 'object', 'array', 'string', 'boolean', 'null' or 'number' for trimmed text that passes `is_json`."""
    first_char = F.substring(text, 1, 1)
    return first_true_name(
        {
            name: F.lit(characters).contains(first_char)
            for name, characters in _FIRST_CHARACTERS.items()
        }
    )


def quote_json_numbers(text: Column | str) -> Column:
    """Quote every JSON number so that parsing preserves its formatting, e.g. 15.10 stays distinct from 15.1."""
    return F.regexp_replace(
        text, rf'\G((?:[^"0-9-]++|{_STRING_PATTERN})*+)([0-9-][0-9.eE+-]*+)', '$1"$2"'
    )


def blank_json_strings(text: Column | str) -> Column:
    """Replace all JSON keys and string values with empty strings, preserving the structure."""
    return F.regexp_replace(text, _STRING_PATTERN, '""')


def variant_to_string(value: Column, *allowed_types: str) -> Column:
    """Cast a variant to string if its type is in `allowed_types` (e.g. STRING, BIGINT, DECIMAL); otherwise null."""
    actual_type = F.substring_index(F.schema_of_variant(value), "(", 1)
    return F.when(actual_type.isin(*allowed_types), value.cast("string"))

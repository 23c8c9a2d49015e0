"""Clean player season metrics. An unparseable metric becomes null and does not reject the record."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, VariantType

from scrimlake.functions.expressions import evaluate_once
from scrimlake.functions.json_text import (
    build_object_schema,
    parse_json_strict,
    variant_to_string,
)
from scrimlake.functions.values import parse_numeric_cell, clean_text_cell
from scrimlake.operators.partitions import ensure_min_parallelism
from scrimlake.staging.records import (
    ARRIVAL,
    ORIGINAL,
    with_reject_reason,
    missing,
    page_arrival,
    max_length_checks,
    with_arrival,
    with_original,
)
from scrimlake.vocabulary import PLAYER_METRICS, PLAYER_RECORD_FIELDS

# Characters to strip from both ends of each percentage column.
# dmg_pct is excluded: a value with a percent sign parses to null unless the job sets strip_dmg_pct.
_PERCENT_STRIP_CHARS = {
    "winrate": " %",
    "kp": "%",
    "fb_pct": " %",
    "fb_victim_pct": " %",
}
_PLAYER_PAYLOAD_SCHEMA = build_object_schema(PLAYER_RECORD_FIELDS, StringType())


def parse_player_fields(strip_dmg_pct: bool = False) -> list[Column]:
    """Return expressions that clean and cast a player row's string columns; unparseable values become null."""
    strip_chars = _PERCENT_STRIP_CHARS | ({"dmg_pct": " %"} if strip_dmg_pct else {})

    def parse_metric(name: str) -> Column:
        text = F.btrim(name, F.lit(strip_chars[name])) if name in strip_chars else name
        return parse_numeric_cell(text, PLAYER_METRICS[name]).alias(name)

    text_columns = [
        clean_text_cell(name).alias(name)
        for name in ("player_name", "season", "split", "link", "country")
    ]
    return text_columns + [parse_metric(name) for name in PLAYER_METRICS]


def _build_player_records(raw_df: DataFrame, strip_dmg_pct: bool) -> DataFrame:
    """Build staging records from string-typed player rows with `arrival` and `is_broken` columns."""
    cleaned_df = with_original(raw_df).select(
        *parse_player_fields(strip_dmg_pct), "is_broken", ARRIVAL, ORIGINAL
    )
    key = ("player_name", "season", "split")
    return with_reject_reason(
        cleaned_df,
        {"broken_payload": F.col("is_broken")}
        | missing(*key)
        | max_length_checks(*key, "country"),
    )


def _payload_field_as_text(name: str) -> Column:
    """Return a JSON payload field as a string in the format of a page cell.

    Two rules apply only to JSON: numbers are truncated for integer metrics, and a non-percentage
    metric defaults to 0 when its key is absent. Both cases are rare, so the payload is reparsed
    only when needed.
    """
    text = F.col(f"fields.{name}")
    if PLAYER_METRICS.get(name) == "int":
        value = F.from_json(ORIGINAL, build_object_schema([name], VariantType()))[name]
        is_fraction = (
            text.rlike("[.eE]")
            & variant_to_string(value, "DECIMAL", "DOUBLE").isNotNull()
        )
        text = F.when(
            is_fraction, text.try_cast("double").try_cast("int").cast("string")
        ).otherwise(text)
    if name in PLAYER_METRICS and name not in _PERCENT_STRIP_CHARS:
        text = F.when(~F.array_contains("given_keys", name), "0").otherwise(text)
    return text.alias("player_name" if name == "name" else name)


def archived_player_records(
    raw_players: DataFrame, strip_dmg_pct: bool = False
) -> DataFrame:
    """Build staging records from the archived JSON payloads."""
    has_null_fields = F.exists(F.array("fields.*"), F.isnull)
    raw_df = (
        ensure_min_parallelism(with_arrival(raw_players), ARRIVAL)
        .withColumnRenamed("payload", ORIGINAL)
        .select(
            ARRIVAL,
            ORIGINAL,
            evaluate_once(fields=parse_json_strict(ORIGINAL, _PLAYER_PAYLOAD_SCHEMA)),
        )
        .withColumn("given_keys", F.when(has_null_fields, F.json_object_keys(ORIGINAL)))
        .select(
            *map(_payload_field_as_text, PLAYER_RECORD_FIELDS),
            F.isnull("fields").alias("is_broken"),
            ARRIVAL,
            ORIGINAL,
        )
    )
    return _build_player_records(raw_df, strip_dmg_pct)


def extracted_player_records(df: DataFrame, strip_dmg_pct: bool = False) -> DataFrame:
    raw_df = df.select(
        "*", F.lit(False).alias("is_broken"), page_arrival(F.col("row_no"))
    )
    return _build_player_records(raw_df, strip_dmg_pct)

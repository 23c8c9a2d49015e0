"""Clean tournament listings. Unparseable values become null; only a missing name or overlong string rejects a listing."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType, VariantType

from scrimlake.functions.expressions import evaluate_once, let, named_struct
from scrimlake.functions.json_text import (
    build_object_schema,
    parse_json_strict,
    variant_to_string,
)
from scrimlake.functions.values import (
    parse_date,
    seconds_to_clock_digits,
    integer,
    clean_text_cell,
)
from scrimlake.staging.records import (
    ARRIVAL,
    ORIGINAL,
    with_reject_reason,
    missing,
    max_length_checks,
    with_arrival,
)

_LISTING_SCHEMA = build_object_schema(
    ("trname", "region", "nbgames", "avgtime", "firstgame", "lastgame"), VariantType()
)
_TOURNAMENT_DOCUMENT_SCHEMA = MapType(StringType(), ArrayType(_LISTING_SCHEMA))


def _parse_tournament_listings(documents: DataFrame) -> DataFrame:
    """Explode documents into each listing's season and fields, in document order; a malformed document yields one row with both null.

    A document is malformed unless every season is a non-null array and every listing is a non-null object.
    """

    def get_season_listings(season: Column) -> Column:
        return F.transform(
            season.value, lambda fields: named_struct(season=season.key, fields=fields)
        )

    def null_if_malformed(listings: Column) -> Column:
        return F.when(
            F.forall(listings, lambda listing: listing.fields.isNotNull()), listings
        )

    seasons = F.map_entries(parse_json_strict("body", _TOURNAMENT_DOCUMENT_SCHEMA))
    listings = let(
        F.flatten(F.transform(seasons, get_season_listings)), null_if_malformed
    )
    arrival = F.struct(
        "origin", "at", "id", F.col("place").cast("bigint").alias("place")
    )
    is_malformed = F.col("listings").isNull()
    original = F.coalesce(F.to_json("listing.fields"), "body")
    return (
        with_arrival(documents, "doc_id")
        .select("body", f"{ARRIVAL}.*")
        .select("*", evaluate_once(listings=listings))
        .filter(is_malformed | (F.size("listings") > 0))
        .withColumn("body", F.when(is_malformed, F.col("body")))
        .select(
            "origin",
            "at",
            "id",
            "body",
            F.posexplode_outer("listings").alias("place", "listing"),
        )
        .select("listing.*", arrival.alias(ARRIVAL), original.alias(ORIGINAL))
    )


def tournament_records(documents: DataFrame) -> DataFrame:
    """Build staging records from `{season: [tournament, ...]}` documents whose fields are JSON strings or numbers."""
    fields = F.col("fields")

    def get_string_field(name: str) -> Column:
        return variant_to_string(fields[name], "STRING", "BIGINT", "DECIMAL", "DOUBLE")

    def get_int_field(name: str) -> Column:
        return integer(variant_to_string(fields[name], "STRING", "BIGINT"))

    parsed_fields = evaluate_once(
        tournament_name=clean_text_cell(get_string_field("trname")),
        region=clean_text_cell(get_string_field("region")),
        first_game=parse_date(get_string_field("firstgame")),
        last_game=parse_date(get_string_field("lastgame")),
        number_of_games=F.when(fields.nbgames.isNull(), 0).otherwise(
            get_int_field("nbgames")
        ),
        duration_seconds=get_int_field("avgtime"),
        season=clean_text_cell("season"),
    )
    cleaned_df = (
        _parse_tournament_listings(documents)
        .select(parsed_fields, ARRIVAL, ORIGINAL)
        .withColumn("game_duration", seconds_to_clock_digits(F.col("duration_seconds")))
    )
    malformed_check = {"broken_document": F.col(ARRIVAL).place.isNull()}
    return with_reject_reason(
        cleaned_df,
        malformed_check
        | missing("tournament_name")
        | max_length_checks("tournament_name", "region", "season"),
    )

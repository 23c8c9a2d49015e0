"""Build and parse URLs for the statistics site."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import VariantType

from scrimlake.functions.expressions import let
from scrimlake.functions.json_text import parse_json_strict, variant_to_string
from scrimlake.functions.text import first_match

BASE_URL = "https://stats.example"
# Beyond this many games, the URL list would exceed the 64 MB row size limit.
MAX_LISTED_GAMES = 1_000_000

# Nearly every stored URL list is a JSON array of strings without escapes, optionally wrapped in an outer array.
_PLAIN_STRING = r'"([^"\\\x00-\x1f]*+)"'
_PLAIN_ARRAY = rf"\[(?:{_PLAIN_STRING}(?:, ?{_PLAIN_STRING})*+)?\]"
_PLAIN_LIST = rf"\A(?:\[{_PLAIN_ARRAY}\]|{_PLAIN_ARRAY})\z"


def extract_path_param(url: Column | str, name: str) -> Column:
    """Extract the value of a 'NAME-value' path segment, e.g. 'S15' from '/season-S15/'."""
    return first_match(url, rf"/{name}-([^/]*)")


def extract_match_list_tournament(url: Column | str) -> Column:
    """Extract the tournament name from a match list URL. The site leaves it unencoded, including slashes."""
    return first_match(url, r"(?s)/tournament-matchlist/(.*?)/?\z")


def extract_player_page_tournament(url: Column | str) -> Column:
    """Extract and percent-decode the tournament name from a tournament's player page URL."""
    encoded_name = first_match(url, r"(?s)/tournament-(.*?)/?\z")
    # url_decode expects form encoding: it would turn '+' into a space and fail on a lone '%'.
    escaped = F.replace(
        F.regexp_replace(encoded_name, r"%(?![0-9A-Fa-f]{2})", "%25"),
        F.lit("+"),
        F.lit("%2B"),
    )
    return F.url_decode(escaped)


def player_ref(href: Column) -> Column:
    """Return the third segment of a player link, which is the site's player id in an absolute link."""
    return F.get(F.split(F.btrim(href, F.lit("/")), "/"), 2)


def site_game_id(url: Column | str) -> Column:
    """Extract the site's numeric game id from a URL."""
    return first_match(url, r"/game/stats/([0-9]+)/").try_cast("bigint")


def to_summary_url(href: Column) -> Column:
    """Convert a link to a match's first game into a link to the match summary."""
    return F.replace(href, F.lit("page-game"), F.lit("page-summary"))


def build_series_game_urls(
    match_url: Column | str, game_count: Column, base_url: str = BASE_URL
) -> Column:
    """Build the URLs of a match's games. Game ids are consecutive, starting at the match id.

    Returns null rather than a truncated list if there are more than MAX_LISTED_GAMES games.
    """
    first_id = first_match(match_url, r"/game/stats/([0-9]+)/page-summary/").try_cast(
        "bigint"
    )

    def build_game_url(offset: Column) -> Column:
        game_id = (first_id.cast("decimal(20,0)") + offset).cast("string")
        return F.concat(F.lit(f"{base_url}/game/stats/"), game_id, F.lit("/page-game/"))

    urls = F.when(
        game_count <= MAX_LISTED_GAMES,
        F.transform(F.sequence(F.lit(0), game_count - 1), build_game_url),
    )
    return F.when(first_id.isNotNull() & (game_count > 0), urls).otherwise(F.array())


def parse_url_list(text: Column) -> Column:
    """Parse a stored URL list into a flat array.

    Supports all historical formats: a JSON array of arrays, a flat JSON array, a JSON string
    and a bare URL. Null becomes an empty array. The common format takes a regex fast path,
    which is much cheaper than parsing JSON.
    """

    def try_cast_array(value: Column) -> Column:
        return value.try_cast("array<variant>")

    def extract_urls(value: Column) -> Column:
        items = F.flatten(
            F.transform(
                try_cast_array(value),
                lambda item: F.coalesce(try_cast_array(item), F.array(item)),
            )
        )
        urls = F.array_compact(
            F.transform(items, lambda item: variant_to_string(item, "STRING"))
        )
        return F.coalesce(
            urls, F.array(F.coalesce(variant_to_string(value, "STRING"), text))
        )

    return (
        F.when(text.isNull(), F.array())
        .when(
            text.rlike(_PLAIN_LIST), F.regexp_extract_all(text, F.lit(_PLAIN_STRING), 1)
        )
        .otherwise(let(parse_json_strict(text, VariantType()), extract_urls))
    )

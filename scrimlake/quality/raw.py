"""Data quality checks on the crawler's raw archived records."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import VariantType

from scrimlake.functions.expressions import first_true_name, alias_columns, named_struct
from scrimlake.functions.json_text import build_object_schema, parse_json_strict
from scrimlake.functions.measures import total
from scrimlake.functions.values import parse_date
from scrimlake.operators.joins import union_by_name
from scrimlake.operators.partitions import ensure_min_parallelism
from scrimlake.registry import job
from scrimlake.sources.inputs import read_input
from scrimlake.sources.scratch import materialize
from scrimlake.sources.store import REASON
from scrimlake.staging.records import ARRIVAL, MAX_LENGTH
from scrimlake.staging.tables import LINES, SIDES, STAGING_TABLES, TEAMS
from scrimlake.vocabulary import BANS_PER_SIDE, PLAYER_RECORD_FIELDS, ROLES

# Maps each type name used in messages to a regex matching the corresponding Spark types.
_TYPE_PATTERNS = {
    "str": "^STRING",
    "int": "^BIGINT",
    "float": "^DECIMAL|^DOUBLE",
    "bool": "^BOOLEAN",
    "list": "^ARRAY",
    "dict": "^OBJECT",
}

# The staging tables' primary keys, expressed as raw column names.
_RAW_KEYS = {
    "raw_teams": TEAMS.key,
    "raw_matches": ("match_name", "tournament", "match_date"),
    "raw_game_teams": SIDES.key,
    "raw_game_players": LINES.key,
}


def _infer_json_type(spark_type: Column, raw_text: Column) -> Column:
    """Return a JSON value's type name, or null for a JSON null. Only the raw text tells a huge int from a float."""
    is_huge_int = spark_type.rlike(_TYPE_PATTERNS["float"]) & raw_text.rlike(
        r"\A-?[0-9]+\z"
    )
    type_name = first_true_name(
        {name: spark_type.rlike(pattern) for name, pattern in _TYPE_PATTERNS.items()}
    )
    return F.when(is_huge_int, "int").otherwise(type_name)


def find_type_violations(
    raw_df: DataFrame, expected_types: Mapping[str, str]
) -> DataFrame:
    """Return one row per record and JSON `payload` field that does not have the expected type.

    Types are 'str', 'int', 'float', 'bool', 'list' and 'dict'. Null and missing fields pass.
    """
    fields = parse_json_strict(
        "payload", build_object_schema(expected_types, VariantType())
    )
    checks = F.arrays_zip(
        F.lit(list(expected_types)).alias("field_name"),
        F.lit(list(expected_types.values())).alias("expected"),
        F.array("fields.*").alias("value"),
    )
    raw_text = F.from_json("payload", "map<string,string>")[F.col("field_name")]
    message = F.format_string(
        "%s should be %s, got %s", "field_name", "expected", "found"
    )
    return (
        ensure_min_parallelism(raw_df, "record_id")
        .withColumn("fields", fields)
        .select("record_id", "scraped_at", "payload", F.inline(checks))
        .withColumn("found", _infer_json_type(F.schema_of_variant("value"), raw_text))
        .filter(F.col("found") != F.col("expected"))
        .select("record_id", "scraped_at", "field_name", message.alias("message"))
        .distinct()
    )


@job
def dq_record_types(
    spark: SparkSession, input_dir: str, expected_types: Mapping[str, str] | None = None
) -> DataFrame:
    """Report fields of archived player records with the wrong JSON type; by default all must be strings.

    `in_first_bad` flags the violations in the earliest invalid record, where a fail-fast
    validator would have stopped.
    """
    expected_types = expected_types or dict.fromkeys(PLAYER_RECORD_FIELDS, "str")
    violations = materialize(
        find_type_violations(
            read_input(spark, input_dir, "raw_players"), expected_types
        )
    )
    first_invalid_id = violations.agg(
        F.min(F.struct("scraped_at", "record_id")).record_id
    ).scalar()
    return violations.drop("scraped_at").withColumn(
        "in_first_bad", F.col("record_id") == first_invalid_id
    )


def count_rule_violations(raw_df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Count the records checked and the violations per rule. A rule's condition is true when it is violated."""
    flags = raw_df.select("record_id", *alias_columns(**rules)).distinct()
    results = (
        named_struct(
            rule_name=F.lit(name), checked=F.count("*"), violations=F.count_if(name)
        )
        for name in rules
    )
    return flags.agg(F.array(*results).alias("results")).select(F.inline("results"))


@job
def dq_constraints(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the raw records that violate each of the warehouse's domain, range, not-null and length constraints.

    A redelivered record counts once, and one record may violate several constraints.
    """

    def exceeds_max_length(column: str) -> Column:
        return F.length(column) > MAX_LENGTH[column]

    rules = {
        "raw_game_players": {
            "player_null": F.isnull("player_name"),
            "player_length": exceeds_max_length("player_name"),
            "champion_null": F.isnull("champion"),
            "role_null": F.isnull("player_role"),
            "role_domain": ~F.col("player_role").isin(*ROLES),
        },
        "raw_game_teams": {
            "team_null": F.isnull("team"),
            "ban_range": F.size("bans") > BANS_PER_SIDE,
        },
        "raw_matches": {
            "date_valid": parse_date("match_date").isNull(),
            "bo_null": F.isnull("bo"),
            "bo_range": F.col("bo") < 1,
        },
        "raw_teams": {
            "region_null": F.isnull("region"),
            "region_length": exceeds_max_length("region"),
            "team_length": exceeds_max_length("team_name"),
        },
    }
    return _union_reports(
        {
            name: count_rule_violations(read_input(spark, input_dir, name), rules[name])
            for name in rules
        }
    )


def profile_primary_key(raw_df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Return one row of duplicate and null counts for the candidate primary key `key_columns`."""
    key_counts = (
        raw_df.groupBy(*key_columns, "scraped_at", "record_id")
        .count()
        .groupBy(*key_columns, "scraped_at")
        .agg(*alias_columns(deliveries=F.sum("count"), records=F.count("*")))
        .groupBy(*key_columns)
        .agg(
            *alias_columns(
                deliveries=F.sum("deliveries"),
                records=F.sum("records"),
                most_in_batch=F.max("records"),
            )
        )
    )
    has_null_key = reduce(or_, map(F.isnull, key_columns))
    record_count = F.col("records")
    return key_counts.agg(
        *alias_columns(
            row_count=total("deliveries"),
            redelivered=total("deliveries") - total(record_count),
            null_key_records=total(F.when(has_null_key, record_count)),
            key_count=F.count_if(~has_null_key),
            repeated_keys=F.count_if(~has_null_key & (record_count > 1)),
            batch_conflicts=F.count_if(~has_null_key & (F.col("most_in_batch") > 1)),
            max_records=F.coalesce(
                F.max(F.when(~has_null_key, record_count)), F.lit(0)
            ),
        )
    )


@job
def dq_duplicate_keys(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the redelivered records, null keys and duplicate keys in each raw table.

    Duplicate keys are expected because pages are recrawled. `batch_conflicts` counts the keys
    duplicated within a single crawl, where only arrival order determines which record is kept.
    """
    return _union_reports(
        {
            name: profile_primary_key(read_input(spark, input_dir, name), key)
            for name, key in _RAW_KEYS.items()
        }
    )


@job
def dq_reject_reasons(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the archived records a load quarantines per staging table and reason, with first and last crawl times."""

    def summarize_rejects(records: DataFrame) -> DataFrame:
        crawled_at = F.col(ARRIVAL).at
        rejected = (
            records.filter(F.col(REASON).isNotNull()).select(ARRIVAL, REASON).distinct()
        )
        return rejected.groupBy(REASON).agg(
            *alias_columns(
                records=F.count("*"),
                first_at=F.min(crawled_at),
                last_at=F.max(crawled_at),
            )
        )

    return _union_reports(
        {
            table.name: summarize_rejects(table.archived_records(spark, input_dir))
            for table in STAGING_TABLES
        }
    )


def _union_reports(reports: Mapping[str, DataFrame]) -> DataFrame:
    return union_by_name(
        report.select(F.lit(name).alias("table_name"), "*")
        for name, report in reports.items()
    )

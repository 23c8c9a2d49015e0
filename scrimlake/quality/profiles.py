"""Profile the staging tables to detect source data drift before any validation rule fails."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructField

from scrimlake.functions.expressions import alias_columns, named_struct
from scrimlake.functions.measures import percent
from scrimlake.functions.text import is_non_empty, trim_whitespace
from scrimlake.operators.joins import lookup, union_by_name
from scrimlake.registry import job
from scrimlake.sources.scratch import materialize
from scrimlake.staging.tables import LINES, MATCHES, SIDES, STAGING_TABLES
from scrimlake.staging.views import Staging

# The name columns of each staging table, mapped to their entity type.
_NAME_COLUMNS = {
    MATCHES: {"tournament_name": "tournament", "team1": "team", "team2": "team"},
    SIDES: {"team": "team"},
    LINES: {"player_name": "player", "champion": "champion"},
}


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute each column's row count, null count and, if numeric, min and max in a single pass."""

    def build_profile(field: StructField) -> Column:
        value_sql = (
            f"double(`{field.name}`)"
            if isinstance(field.dataType, NumericType)
            else "double(NULL)"
        )
        return named_struct(
            column_name=F.lit(field.name),
            nulls=F.expr(f"count_if(`{field.name}` IS NULL)"),
            min_value=F.expr(f"min({value_sql})"),
            max_value=F.expr(f"max({value_sql})"),
        )

    return (
        df.agg(
            *alias_columns(
                row_count=F.count("*"), profiles=F.array(*map(build_profile, df.schema))
            )
        )
        .select("row_count", F.inline("profiles"))
        .withColumn("null_pct", percent("nulls", "row_count"))
        .select(
            "column_name", "row_count", "nulls", "null_pct", "min_value", "max_value"
        )
    )


@job
def dq_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the null rate of every staging column and the range of every numeric one.

    Cleaning converts unparseable values to null, so a change in the site's number format
    shows up here rather than in a quarantine table.
    """
    staging = Staging(spark, data_dir)
    return union_by_name(
        profile_columns(staging.read(table)).select(
            F.lit(table.name).alias("table_name"), "*"
        )
        for table in STAGING_TABLES
    )


@job
def dq_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged names that differ from their canonical spelling only in case or surrounding whitespace.

    Names are exact-match join keys, so each variant splits a team's or player's history. The
    canonical spelling is the most frequent one; ties go to the one that sorts first.
    """
    staging = Staging(spark, data_dir)
    mentions = union_by_name(
        staging.read(table, *columns).select(
            F.inline(
                F.array(
                    *(
                        named_struct(kind=F.lit(kind), name=column)
                        for column, kind in columns.items()
                    )
                )
            )
        )
        for table, columns in _NAME_COLUMNS.items()
    )
    name_counts = materialize(
        mentions.filter(is_non_empty("name"))
        .groupBy("kind", "name")
        .agg(F.count("*").alias("mentions"))
        .withColumn("folded", F.lower(trim_whitespace("name")))
    )
    canonical_names = name_counts.groupBy("kind", "folded").agg(
        F.min_by("name", F.struct(-F.col("mentions"), "name")).alias("usual_name"),
        F.max("mentions").alias("usual_mentions"),
    )
    variants = lookup(name_counts, canonical_names, ["kind", "folded"]).filter(
        F.col("name") != F.col("usual_name")
    )
    return variants.select("kind", "name", "mentions", "usual_name", "usual_mentions")

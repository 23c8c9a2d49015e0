"""Audit the staging upserts: change log, version history and stale column values."""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from scrimlake.functions.expressions import alias_columns, named_struct
from scrimlake.functions.values import utc_date
from scrimlake.operators.joins import KEY_HASH, key_hash, union_by_name
from scrimlake.operators.merge import ColumnPick, aggregate_by, fold
from scrimlake.operators.ordering import (
    with_bounded_window_columns,
    with_position,
    with_consecutive_runs,
)
from scrimlake.registry import job
from scrimlake.sources.store import REASON, open_store
from scrimlake.staging.records import ARRIVAL
from scrimlake.staging.tables import (
    LINES,
    MATCHES,
    PLAYERS,
    SIDES,
    StagingTable,
    accepted,
)

_OUTCOMES = ("inserted", "updated", "unchanged", "rejected")
_VERSIONED_METRICS = ("games", "winrate", "kda", "gpm")
# Columns that a later crawl can correct but that upserts never update.
_AUDITED_COLUMNS = {
    MATCHES: ("score", "winner", "match_type", "patch", "bo"),
    SIDES: ("dragons", "barons", "dragon_types", "bans", "picks"),
    LINES: ("team_side",),
}


@job
def merge_change_log(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count inserted, updated, unchanged and rejected player lines per UTC crawl day.

    Records are deduplicated and replayed in crawl order. A record is an update if its kills, deaths,
    assists or creep score differ from the key's previous record. `table_rows` is the table's row count
    at the end of the day. Few inserts or many rejects in a day suggest a faulty crawl.
    """
    records_df = LINES.archived_records(spark, input_dir)
    sort_columns = (*LINES.key, "scraped_at", "record_id")

    def classify_change(window: WindowSpec) -> dict[str, Column]:
        metrics = F.struct(*LINES.refreshed)
        previous_metrics = F.lag(metrics).over(window)
        matched_outcome = F.when(previous_metrics == metrics, "unchanged").otherwise(
            "updated"
        )
        return {
            "outcome": F.when(previous_metrics.isNull(), "inserted").otherwise(
                matched_outcome
            )
        }

    lines_df = accepted(records_df).select(*sort_columns, *LINES.refreshed).distinct()
    # Order across keys does not matter, and sorting by a leading hash is much faster than sorting by URL.
    ordered_df = with_position(
        lines_df.select("*", key_hash(LINES.key)), [KEY_HASH, *sort_columns]
    )
    replayed_df = with_bounded_window_columns(
        ordered_df, [KEY_HASH, *LINES.key], 1, classify_change
    )
    rejected_df = (
        records_df.filter(F.col(REASON).isNotNull())
        .select("scraped_at", "record_id")
        .distinct()
    )
    daily_counts_df = (
        union_by_name(
            [replayed_df, rejected_df.withColumn("outcome", F.lit("rejected"))]
        )
        .groupBy(utc_date("scraped_at").alias("crawl_date"))
        .agg(*(F.count_if(F.col("outcome") == name).alias(name) for name in _OUTCOMES))
    )
    # An unpartitioned window is safe here because there is only one row per day.
    return daily_counts_df.withColumn(
        "table_rows", F.sum("inserted").over(Window.orderBy("crawl_date"))
    )


def _count_changed_keys(column: str) -> Column:
    return F.count_if(~F.col("first")[column].eqNullSafe(F.col("last")[column]))


def _audit_stale_columns(table: StagingTable, records_df: DataFrame) -> DataFrame:
    """Compare each key's first and last record across all of the table's audited columns in one pass."""
    columns = _AUDITED_COLUMNS[table]
    values = F.struct(ARRIVAL, *columns)
    stale_counts = (
        named_struct(column_name=F.lit(column), stale_keys=_count_changed_keys(column))
        for column in columns
    )
    return (
        aggregate_by(
            accepted(records_df),
            table.key,
            *alias_columns(first=F.min(values), last=F.max(values))
        )
        .agg(
            *alias_columns(
                key_count=F.count("*"),
                recrawled_keys=_count_changed_keys(ARRIVAL),
                stale=F.array(*stale_counts),
            )
        )
        .select(
            F.lit(table.name).alias("table_name"),
            "key_count",
            "recrawled_keys",
            F.inline("stale"),
        )
    )


@job
def stale_column_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """For each audited insert-only column, count the keys whose staged value differs from the latest crawl.

    A key is stale in a column if its first and last records differ in that column. A high count suggests
    adding the column to the table's `refreshed` columns.
    """
    reports = (
        _audit_stale_columns(table, table.archived_records(spark, input_dir))
        for table in _AUDITED_COLUMNS
    )
    return union_by_name(reports).select(
        "table_name", "column_name", "key_count", "recrawled_keys", "stale_keys"
    )


@job
def player_stat_history(
    spark: SparkSession, input_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Write an SCD Type 2 history of each player's main metrics.

    A snapshot starts a new version if games, win rate, KDA or gold per minute changed. Each version is
    valid until the next one starts, and the current version has a null `valid_to`.
    """
    records_df = accepted(PLAYERS.archived_records(spark, input_dir)).withColumn(
        "scraped_at", F.col(ARRIVAL).at
    )
    snapshots_df = fold(
        records_df,
        [*PLAYERS.key, "scraped_at"],
        [ColumnPick(F.max, ARRIVAL, _VERSIONED_METRICS)],
    ).drop(ARRIVAL)
    versions_df = (
        with_consecutive_runs(
            snapshots_df, PLAYERS.key, ["scraped_at"], F.struct(*_VERSIONED_METRICS)
        )
        .groupBy(
            *PLAYERS.key,
            F.col("run_no").cast("int").alias("version_no"),
            *_VERSIONED_METRICS
        )
        .agg(
            *alias_columns(
                valid_from=F.min("scraped_at"), valid_to=F.max("next_run.scraped_at")
            )
        )
        .select(
            *PLAYERS.key, "version_no", "valid_from", "valid_to", *_VERSIONED_METRICS
        )
    )
    return open_store(spark, warehouse).save("player_stat_history", versions_df)

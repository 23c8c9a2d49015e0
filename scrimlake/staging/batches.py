"""Load the two game tables with all-or-nothing semantics per crawl batch."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scrimlake.functions.expressions import alias_columns
from scrimlake.operators.joins import lookup, disable_broadcast, union_by_name
from scrimlake.operators.merge import split_by_bloom_filter
from scrimlake.registry import job
from scrimlake.session import side_by_side
from scrimlake.sources.scratch import materialize
from scrimlake.sources.store import REASON, open_store
from scrimlake.staging.load import load
from scrimlake.staging.tables import FIRST_SEEN, LINES, SIDES, StagingTable


def _with_side_flag(table: StagingTable, df: DataFrame) -> DataFrame:
    return df.withColumn("is_side", F.lit(table is SIDES))


def _count_table_rows(table: StagingTable) -> Column:
    return F.count_if(F.col("is_side") == (table is SIDES))


@job
def stage_games_atomic(
    spark: SparkSession, input_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Load team sides and player lines, rejecting any crawl batch with an invalid record in either table.

    A batch is all records with the same scraped_at. Rejected batches are quarantined in full, and both
    tables are published in a single commit. Returns the record and inserted key counts per batch.
    """
    records_by_table = {
        table: table.archived_records(spark, input_dir) for table in (SIDES, LINES)
    }
    record_flags_df = union_by_name(
        _with_side_flag(
            table,
            df.select(
                "scraped_at", "record_id", F.col(REASON).isNotNull().alias("is_bad")
            ),
        )
        for table, df in records_by_table.items()
    )
    batches_df = materialize(
        record_flags_df.distinct()
        .groupBy("scraped_at")
        .agg(
            *alias_columns(
                side_records=_count_table_rows(SIDES),
                line_records=_count_table_rows(LINES),
                bad_records=F.count_if("is_bad"),
            )
        )
        .withColumn("is_committed", F.col("bad_records") == 0)
    )
    rejected_df = batches_df.filter(~F.col("is_committed")).select(
        "scraped_at", F.lit("voided_batch").alias("batch_reason")
    )
    rejected_count = rejected_df.count()

    store = open_store(spark, warehouse)
    with side_by_side(spark) as submit:
        for table, df in records_by_table.items():
            candidates_df, unmatched_df = split_by_bloom_filter(
                df, rejected_df.select("scraped_at"), rejected_count
            )
            flagged_df = union_by_name(
                [
                    unmatched_df,
                    lookup(candidates_df, disable_broadcast(rejected_df), "scraped_at"),
                ]
            )
            submit(
                load,
                store,
                table,
                flagged_df.withColumn(REASON, F.coalesce(REASON, "batch_reason")),
            )
    store.commit()

    first_scraped_at = F.col(FIRST_SEEN).at.alias("scraped_at")
    insert_counts_df = (
        union_by_name(
            _with_side_flag(table, store.read(table.name).select(first_scraped_at))
            for table in records_by_table
        )
        .groupBy("scraped_at", F.lit(True).alias("is_committed"))
        .agg(
            *alias_columns(
                sides_inserted=_count_table_rows(SIDES),
                lines_inserted=_count_table_rows(LINES),
            )
        )
    )
    count_columns = ("sides_inserted", "lines_inserted")
    report_df = batches_df.join(
        insert_counts_df, ["scraped_at", "is_committed"], "left"
    )
    return report_df.select(*batches_df.columns, *count_columns).fillna(
        0, count_columns
    )

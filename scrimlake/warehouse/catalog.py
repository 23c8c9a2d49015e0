"""List a warehouse's tables and query them with Spark SQL."""

from pyspark.sql import DataFrame, SparkSession

from scrimlake.registry import job
from scrimlake.sources.store import Store
from scrimlake.staging.tables import STAGING_TABLES
from scrimlake.staging.views import Staging

_CATALOG_SCHEMA = "table_name string, format string, bytes bigint, columns array<string>, paths array<string>"


def register_views(spark: SparkSession, warehouse: str) -> None:
    """Register every stored table as a temporary view of the same name, all as of the latest commit."""
    staging = Staging(spark, warehouse)
    staging_tables = {table.name: table for table in STAGING_TABLES}
    for name in staging.store.tables():
        df = (
            staging.read(staging_tables[name])
            if name in staging_tables
            else staging.store.read(name)
        )
        df.createOrReplaceTempView(name)


@job
def warehouse_sql(
    spark: SparkSession, warehouse: str, statement: str = "SHOW VIEWS"
) -> DataFrame:
    """Run a Spark SQL statement against the warehouse's tables."""
    register_views(spark, warehouse)
    return spark.sql(statement)


@job
def warehouse_tables(spark: SparkSession, warehouse: str) -> DataFrame:
    """List the warehouse's tables with their format, size, columns and the paths external tools can read."""
    store = Store(spark, warehouse)
    catalog_rows = [
        (
            name,
            store.format_of(name),
            sum(store.sizes(name)),
            store.schema(name).names,
            store.paths(name),
        )
        for name in store.tables()
    ]
    return spark.createDataFrame(catalog_rows, _CATALOG_SCHEMA)


@job
def warehouse_leftovers(spark: SparkSession, warehouse: str) -> DataFrame:
    """List directories no table references. Jobs never delete them; they can be removed while no job is running."""
    return spark.createDataFrame(
        [(path,) for path in Store(spark, warehouse).unused_paths()], "path string"
    )

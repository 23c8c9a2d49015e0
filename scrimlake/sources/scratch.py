"""Scratch storage in the cluster's shared checkpoint folder, which survives executor loss."""

import tempfile
import uuid
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from scrimlake.sources.folders import HadoopFolder


@cache
def _get_scratch_root(spark: SparkSession) -> str:
    base_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not base_dir:
        if spark.sparkContext.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        base_dir = tempfile.gettempdir()
    return HadoopFolder(spark, base_dir).create_temporary("scrimlake")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique temporary path whose contents are deleted when the application exits."""
    return f"{_get_scratch_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back, so it is computed only once.

    This truncates its lineage. Unlike a checkpoint, it also allows downstream column pruning and
    gives Spark accurate size statistics for join planning.
    """
    path = new_scratch_path(rows.sparkSession, "rows")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)

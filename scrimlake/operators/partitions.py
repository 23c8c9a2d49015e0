"""Partitioning helpers for steps whose cost is not reflected in their input size in bytes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Target number of rows per sort or aggregation task.
TASK_ROWS = 400_000
_SAMPLES_PER_RANGE = 100


def ensure_min_parallelism(df: DataFrame, id_column: str) -> DataFrame:
    """Repartition a scan only if it has fewer partitions than the cluster has cores.

    Rows are hash-partitioned by id to avoid the sort that Spark runs before a round-robin shuffle.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if df.rdd.getNumPartitions() >= parallelism
        else df.repartition(parallelism, id_column)
    )


def repartition_by_key(
    rows: DataFrame, key: Sequence[str], row_count: int, in_order: bool = False
) -> DataFrame:
    """Hash-partition about `row_count` rows by key. With `in_order`, range-partition instead, which reads them twice.

    Spark sizes tasks by compressed bytes, so highly compressible rows could exhaust a task's memory.
    Unless all rows fit in one task, the row count sets the number of partitions, with at least one per core.
    """
    num_partitions = max(
        row_count // TASK_ROWS + 1, rows.sparkSession.sparkContext.defaultParallelism
    )
    repartition = rows.repartitionByRange if in_order else rows.repartition
    return (
        repartition(num_partitions, *key)
        if row_count > TASK_ROWS
        else repartition(*key)
    )


def compute_range_partitions(values: DataFrame, row_count: int) -> tuple[int, Column]:
    """Return the partition count and a partition id expression to range-partition a column of about `row_count` values.

    The boundaries come from a sample and, unlike Spark's own range boundaries, are known before the shuffle.
    """
    parallelism = values.sparkSession.sparkContext.defaultParallelism
    num_partitions = (
        max(
            row_count // TASK_ROWS,
            min(parallelism, row_count * parallelism // TASK_ROWS),
            1,
        )
        + 1
    )
    fraction = min(num_partitions * _SAMPLES_PER_RANGE / max(row_count, 1), 1.0)
    sample = sorted(value for (value,) in values.sample(fraction, seed=0).collect())
    bounds = sorted(
        {
            sample[len(sample) * i // num_partitions]
            for i in range(1, num_partitions)
            if sample
        }
    )

    def build_partition_id(low: int, high: int) -> Column:
        if low == high:
            return F.lit(low)
        middle = (low + high) // 2
        return F.when(
            F.col(values.columns[0]) < bounds[middle], build_partition_id(low, middle)
        ).otherwise(build_partition_id(middle + 1, high))

    return num_partitions, build_partition_id(0, len(bounds))

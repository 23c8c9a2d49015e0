"""Row numbering, running aggregates and sliding windows over ordered groups of any size.

A plain Window sends each group to one task. To avoid that skew, rows are globally sorted and split
into blocks of consecutive rows. Windows run within a block and get any outside context from a few
replicated boundary rows or from one aggregate per block. A group with a third of all rows
therefore gets a third of the tasks.
"""

from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from scrimlake.sources.scratch import materialize

POSITION = "position"
# Small enough to distribute a skewed group, and large enough that one task can aggregate the group's block totals.
BLOCK_ROWS = 1 << 15

_BLOCK = "_block"
# monotonically_increasing_id stores the row's index within its partition in this many low bits.
_ROW_BITS = 33


def with_position(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add `position`, a zero-based, gapless row number in the global sort order.

    `order` must uniquely identify each row, so that numbering is deterministic across task retries.
    """
    sorted_df = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    indexed_df = materialize(
        sorted_df.withColumn(POSITION, F.monotonically_increasing_id())
    )
    partition_id = F.shiftright(POSITION, _ROW_BITS).cast("int")
    # Collects only one count per sort partition, regardless of the number of rows.
    counts = dict(indexed_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (counts.get(i, 0) for i in range(max(counts, default=0))), initial=0
    )
    offset_array = F.split(F.lit(",".join(map(str, offsets))), ",").cast(
        "array<bigint>"
    )
    return indexed_df.withColumn(
        POSITION, F.get(offset_array, partition_id) + F.col(POSITION) % (1 << _ROW_BITS)
    )


def with_bounded_window_columns(
    rows: DataFrame,
    group: Sequence[str],
    max_offset: int,
    columns: Callable[[WindowSpec], Mapping[str, Column]],
) -> DataFrame:
    """Add window columns that use at most `max_offset` preceding or following rows within a group.

    `rows` must be the unfiltered result of `with_position` for a sort order that starts with `group`.
    """
    position = F.col(POSITION)
    replicated_df = rows.withColumn(
        _BLOCK,
        F.explode(
            F.sequence(
                _block_id(position - max_offset), _block_id(position + max_offset)
            )
        ),
    )
    window = Window.partitionBy(_BLOCK, *group).orderBy(POSITION)
    return replicated_df.withColumns(dict(columns(window))).filter(
        F.col(_BLOCK) == _block_id(position)
    )


def with_running_aggregates(
    rows: DataFrame,
    group: Sequence[str],
    **aggregates: tuple[Callable[[Column], Column], Column],
) -> DataFrame:
    """Add running aggregates over the current and all preceding rows in each group; group columns must be non-null.

    Each aggregate is a (function, value) pair using F.sum, F.min or F.max. `rows` must have
    positions from a sort order that starts with `group`.
    """
    if _BLOCK not in rows.columns:
        rows = rows.withColumn(_BLOCK, _block_id(F.col(POSITION)))
    block_totals_df = rows.groupBy(_BLOCK, *group).agg(
        *(agg_func(value).alias(name) for name, (agg_func, value) in aggregates.items())
    )
    preceding_window = (
        Window.partitionBy(*group)
        .orderBy(_BLOCK)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_totals_df = block_totals_df.select(
        _BLOCK,
        *group,
        *(
            agg_func(name).over(preceding_window).alias(f"_before_{name}")
            for name, (agg_func, _) in aggregates.items()
        ),
    )
    running_window = (
        Window.partitionBy(_BLOCK, *group)
        .orderBy(POSITION)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_columns = {
        name: _COMBINERS[agg_func](
            F.col(f"_before_{name}"), agg_func(value).over(running_window)
        )
        for name, (agg_func, value) in aggregates.items()
    }
    return (
        rows.join(prefix_totals_df, [_BLOCK, *group])
        .withColumns(running_columns)
        .select(*rows.drop(_BLOCK).columns, *aggregates)
    )


def with_consecutive_runs(
    rows: DataFrame, group: Sequence[str], order: Sequence[str], value: Column
) -> DataFrame:
    """Identify runs of consecutive rows with the same `value` in each ordered group (gaps and islands).

    Adds `run_no`, starting at 1 per group, and `next_run`, a struct of the `order` columns of the
    next run's first row. `next_run` is set only on the row immediately before that run.
    """

    def mark_run_boundaries(window: WindowSpec) -> dict[str, Column]:
        # Wrap the value in a struct to distinguish a null value from a missing row.
        current = F.struct(value.alias("value"))
        is_run_end = ~current.eqNullSafe(F.lead(current).over(window))
        return {
            "_opens": (~current.eqNullSafe(F.lag(current).over(window))).cast("bigint"),
            "next_run": F.when(is_run_end, F.lead(F.struct(*order)).over(window)),
        }

    flagged_df = with_bounded_window_columns(
        with_position(rows, [*group, *order]), group, 1, mark_run_boundaries
    )
    return with_running_aggregates(
        flagged_df, group, run_no=(F.sum, F.col("_opens"))
    ).drop("_opens", POSITION)


def _block_id(position: Column) -> Column:
    return F.floor(position / BLOCK_ROWS)


def _null_safe_add(earlier: Column, later: Column) -> Column:
    return F.coalesce(earlier + later, earlier, later)


_COMBINERS = {F.sum: _null_safe_add, F.min: F.least, F.max: F.greatest}

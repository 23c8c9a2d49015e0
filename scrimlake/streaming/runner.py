"""Write a stream to warehouse tables with exactly-once semantics.

Crawled rows can arrive months late and none may be dropped, so a watermark could never evict
state. The streams therefore keep their state in Parquet tables, not in executor memory.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from scrimlake.sources.folders import HadoopFolder
from scrimlake.sources.store import Store, resolve_warehouse

BatchHandler = Callable[[Store, DataFrame], None]


def start(
    stream: DataFrame,
    warehouse: str,
    name: str,
    handler: BatchHandler,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that triggers at the interval `every` or, if unset, processes the available files and stops.

    Each batch's changes are committed together with its batch ID, so a batch that Spark replays
    after a restart is skipped.
    """
    mark_key = f"stream/{name}"
    checkpoint = f"_streams/{name}"
    folder = HadoopFolder(stream.sparkSession, warehouse)
    if mark_key in Store(stream.sparkSession, warehouse).marks and not folder.exists(
        checkpoint
    ):
        # Batch IDs would restart at 0, and new batches would be skipped as replays.
        raise LookupError(
            f"the stream {name} cannot resume without its checkpoint {folder.path(checkpoint)}"
        )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        store = Store(batch.sparkSession, warehouse)
        if store.marks.get(mark_key, -1) < batch_id:
            handler(store, batch)
            store.marks[mark_key] = batch_id
            store.commit()

    writer = stream.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", folder.path(checkpoint)
    )
    return (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    ).start()


def run_stream(
    stream: DataFrame,
    warehouse: str | None,
    name: str,
    handler: BatchHandler,
    every: str | None = None,
) -> Store:
    """Run the stream that writes table `name` until it terminates, and return the updated store."""
    spark = stream.sparkSession
    warehouse = resolve_warehouse(spark, warehouse)
    start(stream, warehouse, name, handler, every).awaitTermination()
    store = Store(spark, warehouse)
    if not store.has(name):
        handler(store, spark.createDataFrame([], stream.schema))
        store.commit()
    return store

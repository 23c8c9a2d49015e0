"""SparkSession setup and helpers for concurrent actions, caching and code distribution."""

import sys
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

DEFAULT_SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # URLs and names compress so well that file size alone would make a table look small enough to broadcast.
    "spark.sql.sources.fileCompressionFactor": "4",
    # The JVM does not JIT-compile larger methods, which makes cleaning wide tables twice as slow.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # A multi-table load generates more classes than the 100 that Spark caches by default.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Capturing a Python call site for every Column slows down building plans with many columns.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

_MAX_THREADS = 32


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the recommended settings; cluster sizing is left to spark-submit."""
    builder = SparkSession.builder.appName("scrimlake").config(
        map={**DEFAULT_SPARK_CONF, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def side_by_side(spark: SparkSession) -> Iterator[Callable[..., Future]]:
    """Run independent Spark actions concurrently.

    Yields `submit(action, *args, after=[...])`, which runs the action in a thread once the
    futures in `after` have succeeded. On exit, waits for all actions and then raises the
    exception of the first failed action in submission order.
    """
    futures: list[Future] = []

    def submit(
        action: Callable[..., Any], *args: Any, after: Sequence[Future] = ()
    ) -> Future:
        def run() -> Any:
            for dependency in after:
                dependency.result()
            return action(*args)

        futures.append(pool.submit(inheritable_thread_target(spark)(run)))
        return futures[-1]

    with ThreadPoolExecutor(_MAX_THREADS) as pool:
        yield submit
    for future in futures:
        future.result()


@contextmanager
def kept_once_computed(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame lazily and unpersist it on exit. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist like `kept_once_computed`, but eagerly, so Spark plans joins using the DataFrame's actual size."""
    with kept_once_computed(rows):
        rows.count()
        yield rows


def ship_module_to_executors(module_name: str) -> None:
    """Pickle a module by value with the tasks that use it, so executors don't need this package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])

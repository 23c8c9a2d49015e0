from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from scrimlake.operators.merge import extend
from scrimlake.sources.scratch import materialize
from scrimlake.sources.store import ConcurrentModificationError, Store
from tests.support import assert_same_rows, at


def test_commit_publishes_tables_and_progress_markers_atomically(spark, warehouse):
    writer = Store(spark, warehouse)
    writer.write("a", spark.range(1))
    writer.write("b", spark.range(2))
    writer.marks["step"] = 1
    assert writer.read("b").count() == 2
    assert Store(spark, warehouse).tables() == []
    writer.commit()
    reader = Store(spark, warehouse)
    assert (reader.tables(), reader.marks) == (["a", "b"], {"step": 1})


def test_readers_have_snapshot_isolation(spark, warehouse):
    readers = []
    for row_count in range(1, 10):
        Store(spark, warehouse).save("a", spark.range(row_count))
        readers.append(Store(spark, warehouse))
    assert [reader.read("a").count() for reader in readers] == list(range(1, 10))


def test_concurrent_writers_conflict_only_on_same_table(spark, warehouse):
    first_writer, second_writer, third_writer = (
        Store(spark, warehouse) for _ in range(3)
    )
    first_writer.save("a", spark.range(1))
    second_writer.save("b", spark.range(2))
    with pytest.raises(ConcurrentModificationError):
        third_writer.save("a", spark.range(3))
    assert [Store(spark, warehouse).read(name).count() for name in "ab"] == [1, 2]


def test_reading_missing_table_raises_lookup_error(spark, warehouse):
    with pytest.raises(LookupError, match="no table a"):
        Store(spark, warehouse).read("a")


@pytest.mark.parametrize("file_format", ["parquet", "json", "csv"])
def test_values_round_trip_in_each_file_format(spark, warehouse, file_format):
    texts = [
        None,
        "",
        " a ",
        'a,"b"',
        "a\nb",
        "a\r\nb",
        "a\rb",
        "back\\",
        '\\"',
        "#a",
        "별🦉",
    ]
    rows = [(text, 0.1 + 0.2, at(microseconds=1)) for text in texts]
    df = spark.createDataFrame(rows, "t string, n double, at timestamp")
    assert_same_rows(Store(spark, warehouse).save("rows", df, file_format), df)


def test_small_appends_are_compacted_without_rewriting_large_directory(
    spark, warehouse
):
    store = Store(spark, warehouse)
    extend(store, "log", spark.range(100_000).select(F.xxhash64("id").alias("id")))
    (large_dir,) = store.folders("log")
    for _ in range(20):
        extend(store, "log", spark.range(1, numPartitions=1))
    assert store.folders("log")[0] == large_dir and len(store.folders("log")) < 10
    assert store.read("log").count() == 100_020


def test_materialize_writes_to_shared_checkpoint_directory(spark):
    checkpoint_dir = urlparse(
        spark.conf.get("spark.checkpoint.dir", spark.sparkContext.getCheckpointDir())
    ).path
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        urlparse(file).path.startswith(checkpoint_dir) for file in files
    )

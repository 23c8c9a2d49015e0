"""Exact substring deduplication across a corpus (Lee et al., "Deduplicating Training Data", 2022).

Tasks sort suffixes into front-coded runs, Spark shuffles the runs into buckets by their leading
bytes, and loser trees merge them. Matches are determined by comparing bytes, never by hash equality.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import replace
from itertools import chain, count

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from scrimlake.functions.expressions import alias_columns
from scrimlake.llm.corpus import (
    DOC_KEY,
    ROW_COLUMN,
    SLICE_SIZE,
    document_key,
    make_batched_udf,
    pack_rows,
    unpack_rows,
)
from scrimlake.llm.suffix_pass import SuffixPass
from scrimlake.operators.joins import lookup, union_by_name
from scrimlake.sources.scratch import materialize

_MATCH_SCHEMA = "id bigint, checksum bigint, start int, end int, content binary"
_RESULT_SCHEMA = "n_bytes bigint, n_removed bigint, removed_spans array<struct<start: int, end: int>>, kept_bytes binary"
_INITIAL_KEY_BYTES = 24
_ROW_BATCH_SIZE = 1 << 12
# Above this bucket count, tasks merge multiple buckets unless the session configures more shuffle partitions.
_MAX_TASKS = 1 << 14

# Hot keys are detected by sampling. A missed key slows its bucket but cannot affect correctness or memory bounds.
_SAMPLED_SUFFIXES = 1 << 16
_SAMPLED_PER_BUCKET = 32
_MIN_HOT_KEY_SAMPLES = 8
_MAX_HOT_KEYS = 1 << 16


def remove_repeated_passages(
    docs: DataFrame, min_bytes: int = 200, task_suffixes: int = 1 << 18
) -> DataFrame:
    """Remove every substring of at least `min_bytes` UTF-8 bytes that occurs more than once in the corpus.

    All occurrences are removed, including the first. They may be in the same document and may overlap;
    matches never cross document boundaries. Adds `n_bytes`, `n_removed`, the maximal `removed_spans` (`start`
    and exclusive `end`) and `kept_bytes`, which is binary because a span may split a multibyte character.

    `task_suffixes` limits the suffixes a task holds in memory (about 600 bytes each) and does not affect the result.

    Null and empty texts have zero bytes. Duplicate rows count as repeated occurrences.
    """
    if min_bytes < 1 or task_suffixes < 32:
        raise ValueError("min_bytes must be positive, and task_suffixes at least 32")
    texts = docs.select(
        *alias_columns(
            **document_key(), start=F.lit(0), content=F.col("text").cast("binary")
        )
    )
    spans = _find_repeated_spans(
        texts.where(F.length("content") >= min_bytes), min_bytes, task_suffixes
    )
    spans_by_doc = spans.groupBy(*DOC_KEY).agg(
        F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans")
    )

    rows = lookup(pack_rows(docs, **document_key()), spans_by_doc, DOC_KEY)
    udf_input = F.struct(
        *alias_columns(
            text=F.col(ROW_COLUMN)["text"].cast("binary"),
            starts="spans.start",
            ends="spans.end",
        )
    )
    result_struct = make_batched_udf(
        lambda batch: [_remove_spans(**document) for document in batch.to_pylist()],
        _RESULT_SCHEMA,
    )(udf_input)
    result_cols = {
        name: f"remains.{name}" for name in DataType.fromDDL(_RESULT_SCHEMA).names
    }
    return unpack_rows(rows.withColumn("remains", result_struct), **result_cols)


def _find_repeated_spans(fragments: DataFrame, window: int, capacity: int) -> DataFrame:
    """Return possibly overlapping spans that cover exactly the repeated windows.

    Each pass defers hot keys and oversized buckets to the next, which splits them using longer keys. Once a key
    covers the whole window, only identical contexts share it, and each task deduplicates those locally.
    """
    spans = [fragments.select(*DOC_KEY, "start", F.col("start").alias("end")).limit(0)]
    keys_per_window = max(window - _INITIAL_KEY_BYTES, window // 2) + 1
    for pass_idx in count():
        num_fragments, num_windows = fragments.agg(
            F.count("*"), F.sum(F.length("content") - window + 1)
        ).first()
        if not num_fragments:
            return union_by_name(spans)
        estimated_suffixes = min(
            num_windows, num_fragments + 2 * num_windows // keys_per_window
        )
        plan = SuffixPass(window, window - keys_per_window + 1, capacity, seed=pass_idx)
        if pass_idx:
            fragments = fragments.coalesce(
                math.ceil(estimated_suffixes / plan.run_size)
            )
        pass_results = _sort(
            fragments, _plan_buckets(plan, fragments, estimated_suffixes)
        )
        spans.append(pass_results.where(F.col("content").isNull()).drop("content"))
        fragments = pass_results.where(F.col("content").isNotNull()).drop("end")
        keys_per_window = max(keys_per_window // 4, 1)


def _plan_buckets(
    plan: SuffixPass, fragments: DataFrame, estimated_suffixes: int
) -> SuffixPass:
    """Size buckets to a third of capacity, and sample for hot keys that would each use at least a quarter of capacity."""
    num_buckets = (
        max(
            3 * estimated_suffixes // plan.capacity,
            4 * fragments.sparkSession.sparkContext.defaultParallelism,
        )
        | 1
    )
    sample_fraction = min(
        max(_SAMPLED_SUFFIXES, _SAMPLED_PER_BUCKET * num_buckets) / estimated_suffixes,
        1.0,
    )
    key_counts = (
        _map_rows(fragments.sample(sample_fraction, plan.seed), plan.keys, "key binary")
        .groupBy("key")
        .count()
    )
    hot_key_counts = key_counts.where(
        F.col("count") >= max(sample_fraction * plan.capacity / 4, _MIN_HOT_KEY_SAMPLES)
    )
    hot_keys = frozenset(
        bytes(row.key)
        for row in hot_key_counts.orderBy(F.desc("count"))
        .limit(_MAX_HOT_KEYS)
        .collect()
    )
    return replace(plan, buckets=num_buckets, hot_keys=hot_keys)


def _sort(fragments: DataFrame, plan: SuffixPass) -> DataFrame:
    blocks = _map_rows(
        fragments,
        lambda rows: plan.parcels(rows, TaskContext.get().partitionId()),
        "bucket int, parcel binary",
    )
    # Buckets are evenly sized, so round-robin assignment balances partitions where hash partitioning would not.
    num_partitions = min(
        plan.buckets,
        max(
            _MAX_TASKS,
            int(fragments.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        ),
    )
    shuffled = blocks.repartitionById(
        num_partitions, F.col("bucket") % num_partitions
    ).sortWithinPartitions("bucket")
    return materialize(_map_rows(shuffled, plan.findings, _MATCH_SCHEMA))


def _map_rows(
    rows: DataFrame, func: Callable[[Iterable[tuple]], Iterable[tuple]], columns: str
) -> DataFrame:
    """Stream each partition through `func` as tuples. The last output column must be binary."""
    schema = to_arrow_schema(DataType.fromDDL(columns))

    def iter_tuples(batch: pa.RecordBatch) -> Iterator[tuple]:
        for start in range(0, len(batch), _ROW_BATCH_SIZE):
            *numeric_cols, binary_col = batch.slice(start, _ROW_BATCH_SIZE).columns
            yield from zip(
                *(column.to_pylist() for column in numeric_cols),
                (content.as_py() for content in binary_col),
            )

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results, buffered_bytes = [], 0
        for result in func(chain.from_iterable(map(iter_tuples, batches))):
            results.append(result)
            buffered_bytes += len(result[-1] or b"")
            if buffered_bytes >= SLICE_SIZE or len(results) >= _ROW_BATCH_SIZE:
                yield pa.record_batch(list(zip(*results)), schema=schema)
                results, buffered_bytes = [], 0
        if results:
            yield pa.record_batch(list(zip(*results)), schema=schema)

    return rows.mapInArrow(map_partition, columns)


def _remove_spans(
    text: bytes | None, starts: list[int] | None, ends: list[int] | None
) -> tuple:
    text, removed_spans = text or b"", []
    for start, end in zip(starts or (), ends or ()):
        if removed_spans and start <= removed_spans[-1][1]:
            removed_spans[-1] = removed_spans[-1][0], max(end, removed_spans[-1][1])
        else:
            removed_spans.append((start, end))
    boundaries = [0, *chain.from_iterable(removed_spans), len(text)]
    kept_bytes = b"".join(
        text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
    )
    return len(text), len(text) - len(kept_bytes), removed_spans, kept_bytes

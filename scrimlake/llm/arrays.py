"""Array helpers for the work inside a task."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# An odd multiplier with well-spread bits: 2**64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def batch_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut a sequence into stretches whose sizes add up to `limit` at most. A larger item stands alone."""
    totals = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(totals, totals[start] - sizes[start] + limit, "right")),
        )
        yield slice(start, stop)
        start = stop


def iter_slices(values: pa.Array, limit: int) -> Iterator[pa.Array]:
    """Cut strings into slices of about `limit` bytes, lists by their elements and structs by their first field."""
    sized = values.field(0) if pa.types.is_struct(values.type) else values
    sizes = (
        pc.list_value_length(sized)
        if pa.types.is_nested(sized.type)
        else pc.binary_length(sized)
    )
    return (
        values[portion]
        for portion in batch_by_size(sizes.fill_null(0).to_numpy(), limit)
    )


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Where groups of these sizes start when laid end to end, followed by the end of the last."""
    return np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The `counts[i]` integers from each `starts[i]`, laid end to end."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def build_list_array(
    values: pa.Array | np.ndarray, owners: np.ndarray, length: int
) -> pa.ListArray:
    """Gather values into `length` lists, given each value's list in ascending order."""
    return pa.ListArray.from_arrays(
        np.searchsorted(owners, np.arange(length + 1)), values
    )


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """The places where any of the columns takes a new value, the first place included."""
    changes = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return np.flatnonzero(np.concatenate(([len(columns[0]) > 0], changes)))


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The characters of the texts laid end to end, each text between two spaces, and the texts' offsets."""
    padded = [f" {text} " for text in texts.to_pylist()]
    codes = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    return codes, counts_to_offsets(
        np.fromiter(map(len, padded), np.int64, len(padded))
    )


def hash_ngrams(
    symbols: np.ndarray, orders: tuple[int, ...], bits: int
) -> Iterator[tuple[int, np.ndarray]]:
    """For each order n: the hash bucket of every n consecutive symbols, by the place where they start."""
    hashes = np.ones(len(symbols) + 1, np.uint64)
    for order in range(1, max(orders) + 1):
        hashes = (hashes[:-1] + symbols[order - 1 :]) * HASH_MULTIPLIER
        if order in orders:
            yield order, (hashes >> np.uint64(64 - bits)).view(np.int64)


def dictionary_encode_segments(
    symbols: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, pa.Array]:
    """Number the stretches between the offsets so that equal ones share a number; and each number's bytes."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * symbols.itemsize),
        pa.py_buffer(symbols),
    ]
    coded = pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, buffers
    ).dictionary_encode()
    return coded.indices.to_numpy(), coded.dictionary

"""A single pass of the distributed merge sort that finds repeated byte windows.

Sorting every suffix would shuffle the corpus once per byte of window length. Instead, each window
selects an anchor: the start of its minimizer, the key with the smallest hash. Identical windows select
the same key at the same offset, so only suffixes at anchors need sorting. This is a sparse suffix array
(Grabowski and Raniszewski, "Sampling the Suffix Array with Minimizers", 2015). An anchor's context spans
all windows that selected it. Its suffix stops at the context's end, and the preceding bytes go in the payload.
"""

import pickle
import zlib
from bisect import bisect
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import zstandard

from scrimlake.llm.sorted_runs import Run, common_prefix, front_encode, merge_runs

# A byte range of a document: (doc_id, checksum, start offset, content).
Fragment = tuple[int, int, int, bytes]
# (doc_id, checksum, start, end, content). Content is None for a duplicate span, or the bytes deferred to the next pass.
SuffixMatch = tuple[int, int, int, int, bytes | None]

_WINDOW_BATCH_SIZE = 1 << 16
_HASH_MULTIPLIER = 0x9E3779B1


@dataclass(frozen=True)
class SuffixPass:
    """A sort-merge pass: each task sorts its suffixes into runs by key bucket, then each bucket's runs are merged.

    A task holds at most about `capacity` suffixes in memory. Contexts from `hot_keys` or oversized
    buckets are deduplicated and deferred to a pass with longer keys.
    """

    window: int
    key_bytes: int
    capacity: int
    buckets: int = 1
    seed: int = 0
    hot_keys: frozenset[bytes] = frozenset()

    @property
    def run_size(self) -> int:
        return self.capacity // 2

    def anchors(self, text: bytes) -> Iterator[tuple[int, int, int]]:
        """Yield the (start, anchor, end) offsets of each context."""
        for offset in range(0, len(text) - self.window + 1, _WINDOW_BATCH_SIZE):
            hashes = np.frombuffer(
                text[offset : offset + _WINDOW_BATCH_SIZE + self.window - 1], np.uint8
            ).astype(np.uint32)
            for step in _doubling_shifts(self.key_bytes):
                hashes = (
                    hashes[:-step] * np.uint32(pow(_HASH_MULTIPLIER, step, 1 << 32))
                    + hashes[step:]
                )
            hashes *= np.uint32(_HASH_MULTIPLIER)
            minimizers = hashes.astype(np.int64) << 31 | np.arange(
                offset, offset + len(hashes)
            )
            for step in _doubling_shifts(self.window - self.key_bytes + 1):
                minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            last_indices = [
                *(minimizers[1:] != minimizers[:-1]).nonzero()[0].tolist(),
                len(minimizers) - 1,
            ]
            start = offset
            for last_idx, anchor in zip(
                last_indices, (minimizers[last_indices] & (1 << 31) - 1).tolist()
            ):
                yield start, anchor, offset + last_idx + self.window
                start = offset + last_idx + 1

    def keys(self, fragments: Iterable[Fragment]) -> Iterator[tuple[bytes]]:
        for *_, text in fragments:
            yield from (
                (text[anchor : anchor + self.key_bytes],)
                for _, anchor, _ in self.anchors(text)
            )

    def parcels(
        self, fragments: Iterable[Fragment], partition_id: int
    ) -> Iterator[tuple[int, bytes]]:
        """Yield (bucket, serialized block) pairs to shuffle. Contexts repeated in a buffer are sent once and marked as duplicates."""
        buffers: dict[int, _BucketBuffer] = defaultdict(_BucketBuffer)
        num_buffered = 0
        for doc_id, checksum, offset, text in fragments:
            for start, anchor, end in self.anchors(text):
                key = text[anchor : anchor + self.key_bytes]
                is_hot = key in self.hot_keys
                buffer = buffers[
                    (zlib.crc32(key, self.seed) + partition_id * is_hot) % self.buckets
                ]
                num_buffered += buffer.add(
                    text[start:end],
                    None if is_hot else anchor - start,
                    doc_id,
                    checksum,
                    offset + start,
                )
                if num_buffered >= self.run_size:
                    yield from _flush_buffers(buffers)
                    num_buffered = 0
        yield from _flush_buffers(buffers)

    def findings(self, blocks: Iterable[tuple[int, bytes]]) -> Iterator[SuffixMatch]:
        """Merge each bucket's runs, yielding duplicate spans and deferred contexts. `blocks` must be grouped by bucket."""
        for _, bucket_blocks in groupby(blocks, itemgetter(0)):
            runs, num_buffered, is_whole = [], 0, True
            for _, block in bucket_blocks:
                run, map_side_results = _BucketBuffer.open(block)
                yield from map_side_results
                if num_buffered + len(run.tails) > self.capacity:
                    yield from self._merge(runs, is_whole=False)
                    runs, num_buffered, is_whole = [], 0, False
                runs.append(run)
                num_buffered += len(run.tails)
            yield from self._merge(runs, is_whole)

    def _merge(self, runs: list[Run], is_whole: bool) -> Iterator[SuffixMatch]:
        suffixes = merge_runs([run for run in runs if run.tails])
        if not is_whole:
            suffixes = list(suffixes)
            contexts = {
                prefix + suffix: (*doc_key, anchor - len(prefix))
                for _, suffix, (prefix, *doc_key, anchor) in suffixes
            }
            yield from (
                (*location, location[-1] + len(context), context)
                for context, location in contexts.items()
            )
        for (doc_id, checksum, anchor), (left_len, right_len) in self._reaches(
            suffixes
        ).items():
            yield doc_id, checksum, anchor - left_len, anchor + right_len, None

    def _reaches(
        self, suffixes: Iterable[tuple[int, bytes, tuple]]
    ) -> dict[tuple, tuple[int, int]]:
        """Return the left and right match lengths for each anchor in a repeated window.

        Sorted suffixes with a common prefix form nested longest common prefix (LCP) intervals. These
        are merged bottom-up, keeping each interval sorted by the reversed bytes preceding its anchors.
        """
        extents: dict[tuple, tuple[int, int]] = {}
        interval_stack: list[tuple[int, list]] = []
        prev_payload = None
        for lcp, _, payload in chain(suffixes, [(0, b"", None)]):
            if interval_stack or lcp >= self.key_bytes:
                members = [(prev_payload[0][::-1], prev_payload[1:])]
                while interval_stack and interval_stack[-1][0] >= lcp:
                    members = self._unite(*interval_stack.pop(), members, extents)
                if lcp >= self.key_bytes:
                    interval_stack.append((lcp, members))
            prev_payload = payload
        return extents

    def _unite(self, lcp: int, first: list, second: list, extents: dict) -> list:
        """Merge the smaller interval into the larger and update `extents`. An entry's longest left match is adjacent in sort order."""
        smaller, larger = (
            (first, second) if len(first) < len(second) else (second, first)
        )
        for member in smaller:
            insert_idx = bisect(larger, member)
            for neighbour in larger[max(insert_idx - 1, 0) : insert_idx + 1]:
                left_len = common_prefix(member[0], neighbour[0])
                if left_len + lcp >= self.window:
                    for _, location in (member, neighbour):
                        max_left, max_right = extents.get(location, (0, 0))
                        extents[location] = max(left_len, max_left), max(lcp, max_right)
            larger.insert(insert_idx, member)
        return larger


class _BucketBuffer:
    """Map-side buffer holding one bucket's distinct contexts and the spans of their duplicates."""

    def __init__(self) -> None:
        self._first: dict[bytes, tuple[int | None, int, int, int]] = {}
        self._twice: set[bytes] = set()
        self._repeats: list[SuffixMatch] = []

    def add(
        self, context: bytes, anchor: int | None, doc_id: int, checksum: int, start: int
    ) -> bool:
        """Add a context and return whether the buffer grew. An `anchor` of None defers the context to the next pass."""
        location = anchor, doc_id, checksum, start
        if self._first.setdefault(context, location) is location:
            return True
        self._twice.add(context)
        end = start + len(context)
        prev_span = self._repeats[-1] if self._repeats else None
        if (
            prev_span
            and prev_span[:2] == (doc_id, checksum)
            and prev_span[2] <= start <= prev_span[3]
        ):
            self._repeats[-1] = (
                doc_id,
                checksum,
                prev_span[2],
                max(end, prev_span[3]),
                None,
            )
            return False
        self._repeats.append((doc_id, checksum, start, end, None))
        return True

    def seal(self) -> bytes:
        suffixes, map_side_results = [], self._repeats
        for context, (anchor, doc_id, checksum, start) in self._first.items():
            if context in self._twice:
                map_side_results.append(
                    (doc_id, checksum, start, start + len(context), None)
                )
            if anchor is None:
                map_side_results.append(
                    (doc_id, checksum, start, start + len(context), context)
                )
            else:
                suffixes.append(
                    (
                        context[anchor:],
                        (context[:anchor], doc_id, checksum, start + anchor),
                    )
                )
        lcps, tails, payloads = front_encode(suffixes)
        return zstandard.compress(
            pickle.dumps((lcps, tails, list(zip(*payloads)), map_side_results))
        )

    @staticmethod
    def open(block: bytes) -> tuple[Run, list[SuffixMatch]]:
        lcps, tails, payload_cols, map_side_results = pickle.loads(
            zstandard.decompress(block)
        )
        return Run(lcps, tails, list(zip(*payload_cols))), map_side_results


def _flush_buffers(buffers: dict[int, _BucketBuffer]) -> Iterator[tuple[int, bytes]]:
    while buffers:
        bucket, buffer = buffers.popitem()
        yield bucket, buffer.seal()


def _doubling_shifts(width: int) -> Iterator[int]:
    """Yield the shifts that grow a sliding-window aggregate from one position to `width` by repeated doubling."""
    covered = 1
    while covered < width:
        yield min(covered, width - covered)
        covered *= 2

"""Detect credentials in text, including those inside arbitrarily nested encodings.

Each text seeds a worklist of layers. Each layer is scanned, and its encoded segments are decoded
into child layers until no new layers appear. Layers track the source offsets of their characters,
so a match at any depth is reported as a span of the original text.
"""

import hashlib
import re
from collections import deque
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain
from typing import NamedTuple

from pyspark.sql import DataFrame

from scrimlake.llm.corpus import make_batched_udf, sanitized_text, with_struct_fields
from scrimlake.llm.layers import (
    Inflater,
    Layer,
    decode_base64_layers,
    decode_escape_layers,
)

_RESULT_SCHEMA = "secrets array<struct<kind: string, start: bigint, end: bigint, layers: array<string>>>, too_large boolean"

# Decoding budget, in characters. Real nested encodings expand to a few times their size; only input
# re-escaped thousands of times approaches these limits. Span mapping adds a small cost per nesting level.
_BASE_WORK_BUDGET = 1 << 20
_WORK_PER_CHARACTER = 32
_WORK_PER_LEVEL = 16


class SecretRule(NamedTuple):
    """Detection rule selecting leftmost, non-overlapping matches whose `group` has at least `min_length` characters."""

    kind: str
    pattern: re.Pattern
    group: int = 0
    min_length: int = 1

    def spans(self, text: str) -> Iterator[tuple[int, int]]:
        return (
            match.span()
            for match in self.pattern.finditer(text)
            if len(match[self.group]) >= self.min_length
        )


SECRET_RULES = (
    SecretRule(
        "assign",
        re.compile(
            r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
        ),
        group=2,
        min_length=8,
    ),
    SecretRule("access", re.compile(r"AKIA[A-Z0-9]{12,}")),
    SecretRule("hex", re.compile(r"[0-9a-f]{32,}")),
)


def find_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = SECRET_RULES,
    max_inflated_bytes: int | None = None,
) -> DataFrame:
    """Add a `secrets` array sorted by start offset, rule order and end offset. Does not shuffle.

    Each secret has a `kind`, a `start` and exclusive `end` in code points of the original text,
    and its encoding `layers`, outermost first (empty for plaintext). A span found through multiple
    decoding paths is reported once, with the fewest layers. A secret inside compressed data is
    reported with the span of the entire stream.

    Compressed streams are scanned in overlapping chunks, in full or up to `max_inflated_bytes` if set.
    A text is flagged `too_large` if a stream exceeds that limit or a segment is a decoding or decompression bomb:
    - the layers of one encoded segment total over a million characters plus 32 times the enclosing text's length;
    - a nested stream uses over half of the remaining nested-stream budget (256 MB plus 32 times the outermost stream);
    - a nested stream is still incomplete at the end of a chunk, after consuming more than 32 MB of that chunk.
    Only the rest of that segment is skipped. Its already decoded content and all other segments are still scanned.

    Null and empty texts have no secrets. Duplicate rows are scanned independently.
    """
    scan_udf = make_batched_udf(
        lambda texts: [
            _scan_text(text, rules, max_inflated_bytes) for text in texts.to_pylist()
        ],
        _RESULT_SCHEMA,
    )
    return with_struct_fields(docs, scan_udf(sanitized_text()))


def _scan_text(
    text: str, rules: Sequence[SecretRule], max_inflated_bytes: int | None
) -> tuple[list[tuple], bool]:
    inflater = Inflater(max_inflated_bytes)
    budget_overruns = []
    matches: dict[tuple[int, int, int], list[str]] = {}
    for layer in _iter_layers(text, inflater, lambda: budget_overruns.append(True)):
        encodings = layer.encodings()
        for rule_idx, rule in enumerate(rules):
            for span in rule.spans(layer.text):
                start, end = layer.in_original(*span)
                matches[start, rule_idx, end] = min(
                    matches.get((start, rule_idx, end), encodings), encodings, key=len
                )
    secrets = [
        (rules[rule_idx].kind, start, end, matches[start, rule_idx, end])
        for start, rule_idx, end in sorted(_drop_contained_matches(matches))
    ]
    return secrets, bool(budget_overruns) or inflater.refused


def _drop_contained_matches(
    matches: dict[tuple[int, int, int], list[str]],
) -> Iterator[tuple[int, int, int]]:
    """Drop matches contained in another with the same rule and encodings, such as one line of a line-wrapped secret."""
    max_end_by_group: dict[tuple, int] = {}
    for start, rule_idx, end in sorted(
        matches, key=lambda match: (match[0], -match[2])
    ):
        group_key = (rule_idx, *matches[start, rule_idx, end])
        if end > max_end_by_group.get(group_key, -1):
            max_end_by_group[group_key] = end
            yield start, rule_idx, end


def _iter_layers(
    text: str, inflater: Inflater, on_budget_exceeded: Callable[[], None] = lambda: None
) -> Iterator[Layer]:
    """Yield the original text and every layer that can be decoded from it.

    Decompressed chunks are traversed depth-first, so only one chunk per nesting level is in memory at a time.
    """
    stack = [_iter_decoded_layers(Layer(text), on_budget_exceeded)]
    seen = {}
    while stack:
        if layer := next(stack[-1], None):
            yield layer
            chunks = _deduplicate_layers(inflater.layers(layer), seen)
            stack.append(
                child
                for chunk in chunks
                for child in _iter_decoded_layers(chunk, on_budget_exceeded)
            )
        else:
            stack.pop()


def _iter_decoded_layers(
    root: Layer, on_budget_exceeded: Callable[[], None]
) -> Iterator[Layer]:
    """Yield `root` and its nested escape and base64 layers. Each encoded segment has its own worklist and budget."""
    seen = {}

    def decode_children(layer: Layer) -> list[Layer]:
        return list(
            _deduplicate_layers(
                chain(decode_escape_layers(layer), decode_base64_layers(layer)), seen
            )
        )

    yield root
    for child in decode_children(root):
        worklist = deque([child])
        budget = _BASE_WORK_BUDGET + _WORK_PER_CHARACTER * len(root.text)
        while worklist:
            layer = worklist.popleft()
            yield layer
            budget -= len(layer.text) + _WORK_PER_LEVEL * len(layer.encodings())
            if budget < 0:
                on_budget_exceeded()
            else:
                worklist.extend(decode_children(layer))


def _deduplicate_layers(
    layers: Iterable[Layer], seen: dict[tuple, int]
) -> Iterator[Layer]:
    """Yield non-empty layers that are new or were previously seen only at a greater depth.

    Layers are keyed by their span in the original text and a hash of their decoded content. This
    breaks cycles, such as an archive that contains itself, and collapses equivalent decoding orders.
    """
    for layer in layers:
        if layer.text:
            digest = hashlib.sha256(
                layer.text.encode("utf-8", "surrogatepass")
            ).digest()
            dedup_key = (layer.in_original(0, len(layer.text)), digest)
            depth = len(layer.encodings())
            if depth < seen.get(dedup_key, depth + 1):
                seen[dedup_key] = depth
                yield layer

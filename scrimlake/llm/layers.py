"""Decoders that remove one layer of encoding and map decoded characters back to their source offsets.

Decoded bytes are stored as Latin-1 text, one character per byte, so that the same patterns and
decoders apply to every layer.
"""

import binascii
import bz2
import html
import lzma
import math
import re
import unicodedata
import zlib
from bisect import bisect_right
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

Span = tuple[int, int]

# The shortest secret, `token=` plus eight characters, encodes to 19 base64 characters.
_MIN_BASE64_LENGTH = 16
_BASE64 = re.compile(
    rf"[\w+/-]{{{_MIN_BASE64_LENGTH},}}(?:(?<=[\w+/-]{{60}})\r?\n[\w+/-]+)*={{0,2}}",
    re.ASCII,
)
# Base64 wrapped at any width and indentation. A second line that starts like a sentence is prose, not a continuation.
_BASE64_BLOCK = re.compile(
    r"""(?<![\w+/-]) [\w+/-]++ (?=[ \t]*+[\r\n]) (?!\s++[A-Z]?[a-z]++,?\ \w)
    (?:[ \t]*+ (?:\r\n?|\n) [ \t]*+ [\w+/-]++)++ ={0,2}""",
    re.ASCII | re.VERBOSE,
)
_BASE64_LINE = re.compile(r"[\w+/-]+", re.ASCII)
_URL_SAFE_TO_STANDARD = str.maketrans("-_", "+/")

# Soft hyphen, zero-width and direction marks, word joiner and byte order mark; NUL pads ASCII in UTF-16.
_INVISIBLE = "\x00\u00ad\u200b\u200c\u200d\u200e\u200f\u2060\ufeff"
_FULL_WIDTH = "\uff01-\uff5e"
_ESCAPE_START = re.compile(rf"[%\\&\xc2\xe2\xef{_INVISIBLE}{_FULL_WIDTH}]")
_ESCAPE = re.compile(
    rf"""%(?P<percent>[0-9A-Fa-f]{{2}})
    | (?P<code>[\\%]u[0-9A-Fa-f]{{4}} | \\x[0-9A-Fa-f]{{2}} | \\U000[0-9A-Fa-f]{{5}} | \\u\{{[0-9A-Fa-f]{{1,5}}\}})
    | \\(?P<quoted>["'/\\nrt])
    | (?P<entity>&(?:\#[0-9]{{1,7}} | \#[Xx][0-9A-Fa-f]{{1,6}} | amp | apos | colon | equals | quot);)
    | (?P<utf8>\xc2\xad | [\xe2\xef][\x80-\xbf]{{2}})
    | (?P<invisible>[{_INVISIBLE}]+)
    | (?P<wide>[{_FULL_WIDTH}])""",
    re.VERBOSE,
)
_UNESCAPE: dict[str, Callable[[str], str]] = {
    "percent": lambda digits: chr(int(digits, 16)),
    "code": lambda escape: chr(int(escape[2:].strip("{}"), 16)),
    "quoted": lambda char: {"n": "\n", "r": "\r", "t": "\t"}.get(char, char),
    "entity": html.unescape,
    "utf8": lambda raw: raw.encode("latin-1").decode(),
    "invisible": lambda _: "",
    "wide": lambda char: unicodedata.normalize("NFKC", char),
}

# Maps magic bytes to (format name, decompressor factory).
_COMPRESSION_FORMATS = {
    "\x1f\x8b\x08": ("gzip", lambda: zlib.decompressobj(16 + zlib.MAX_WBITS)),
    **{f"x{level}": ("zlib", zlib.decompressobj) for level in "\x01\x5e\x9c\xda"},
    "BZh": ("bzip2", bz2.BZ2Decompressor),
    "\xfd7zXZ\x00": ("xz", lambda: lzma.LZMADecompressor(memlimit=128 << 20)),
}
_STREAM_START = re.compile("|".join(map(re.escape, _COMPRESSION_FORMATS)))
_FEED_BYTES = 1024
# Exceeds zlib's maximum output for _FEED_BYTES of input, so it never leaves an unconsumed tail.
_CHUNK_BYTES = 2 << 20
_PIECE_BYTES = 32 << 20
_OVERLAP_BYTES = 1 << 20

# Nesting multiplies compression ratios without bound. All streams nested in one outermost stream
# share a byte budget: a base amount, plus an amount per decompressed byte of the outermost stream.
_BASE_NESTED_BYTES = 256 << 20
_NESTED_BYTES_PER_BYTE = 32


@dataclass
class _StreamState:
    """A stream's remaining byte budget for nested streams, and how many bytes they need carried into the next window."""

    nested_allowance: int
    carry: int = 0


class Layer(NamedTuple):
    """A text and the outer layer it was decoded from. The original text has no outer layer."""

    text: str
    encoding: str = ""
    outer: "Layer | None" = None
    in_outer: Callable[[int, int], Span] | None = None
    stream: _StreamState | None = None

    def in_original(self, start: int, end: int) -> Span:
        for layer in self._outwards():
            start, end = layer.in_outer(start, end)
        return start, end

    def encodings(self) -> list[str]:
        return [layer.encoding for layer in self._outwards()][::-1]

    def _outwards(self) -> Iterator["Layer"]:
        layer = self
        while layer.outer:
            yield layer
            layer = layer.outer


class _MappedTextBuilder:
    """Builds a text from copied or replaced spans of a source text, tracking their source offsets."""

    def __init__(self) -> None:
        self._parts: list[str] = []
        self._starts = [0]
        self._sources: list[Span] = []

    def add(self, part: str, source_span: Span) -> None:
        if part:
            self._parts.append(part)
            self._starts.append(self._starts[-1] + len(part))
            self._sources.append(source_span)

    def text(self) -> str:
        return "".join(self._parts)

    def source(self, start: int, end: int) -> Span:
        return self._source_of(start)[0], self._source_of(end - 1)[1]

    def _source_of(self, offset: int) -> Span:
        part_index = bisect_right(self._starts, offset) - 1
        start, end = self._sources[part_index]
        if end - start != len(self._parts[part_index]):
            return start, end
        start += offset - self._starts[part_index]
        return start, start + 1


def decode_escape_layers(layer: Layer) -> Iterator[Layer]:
    """Yield a layer for each line containing URL or Unicode escapes, with one level of escaping decoded."""
    text, line_end = layer.text, 0
    while start_match := _ESCAPE_START.search(text, line_end):
        cursor = text.rfind("\n", 0, start_match.start()) + 1
        line_end = text.find("\n", start_match.end()) + 1 or len(text)
        builder, encodings = _MappedTextBuilder(), set()
        for escape in _ESCAPE.finditer(text, start_match.start(), line_end):
            builder.add(text[cursor : escape.start()], (cursor, escape.start()))
            builder.add(
                _UNESCAPE[escape.lastgroup](escape[escape.lastgroup]), escape.span()
            )
            encodings.add("url" if escape.lastgroup == "percent" else "unicode")
            cursor = escape.end()
        if encodings:
            builder.add(text[cursor:line_end], (cursor, line_end))
            yield Layer(
                builder.text(), "+".join(sorted(encodings)), layer, builder.source
            )


def decode_base64_layers(layer: Layer) -> Iterator[Layer]:
    """Decode each run of standard or URL-safe base64, on one line or wrapped at any width and indentation.

    A run may be prefixed by unrelated base64 characters, so it is decoded at all four alignments.
    Short or indented lines may be separate values, so they are decoded both individually and joined.
    """
    spans = (
        match.span()
        for pattern in (_BASE64, _BASE64_BLOCK)
        for match in pattern.finditer(layer.text)
    )
    for start, end in dict.fromkeys(spans):
        if end - start < _MIN_BASE64_LENGTH:
            continue
        builder = _MappedTextBuilder()
        for line in _BASE64_LINE.finditer(layer.text, start, end):
            builder.add(line[0], line.span())
        for alignment in range(4):
            yield _decode_base64_layer(layer, builder, alignment, end)


def _decode_base64_layer(
    outer: Layer, builder: _MappedTextBuilder, alignment: int, padded_end: int
) -> Layer:
    encoded = builder.text()[alignment:].translate(_URL_SAFE_TO_STANDARD)
    decoded = binascii.a2b_base64(
        encoded[: len(encoded) - (len(encoded) % 4 == 1)] + "=="
    ).decode("latin-1")

    def map_to_outer(start: int, end: int) -> Span:
        outer_start, outer_end = builder.source(
            alignment + start * 4 // 3, alignment + (end * 4 + 2) // 3
        )
        return outer_start, padded_end if end == len(decoded) else outer_end

    return Layer(decoded, "base64", outer, map_to_outer)


class Inflater:
    """Decompresses a document's streams in overlapping windows, with an optional limit of `max_bytes` per stream."""

    def __init__(self, max_bytes: int | None) -> None:
        self._allowance = math.inf if max_bytes is None else max_bytes
        self.refused = False

    def layers(self, layer: Layer) -> Iterator[Layer]:
        """Yield the decompressed windows of each gzip, zlib, bzip2 or xz stream.

        Truncated or corrupt streams are read as far as possible. Callers must read a window's nested
        streams before requesting the next window, which repeats any that were incomplete.
        """
        for header in _STREAM_START.finditer(layer.text):
            encoding, make_decompressor = _COMPRESSION_FORMATS[header[0]]
            start = header.start()
            size, end = self._measure(make_decompressor(), layer, start)
            stream = _StreamState(_BASE_NESTED_BYTES + _NESTED_BYTES_PER_BYTE * size)
            for window in self._pieces(
                _decompress_chunks(make_decompressor(), layer.text, start), size, stream
            ):
                yield Layer(
                    window, encoding, layer, lambda *_, span=(start, end): span, stream
                )

    def _measure(self, decompressor, layer: Layer, start: int) -> tuple[int, int]:
        """Return the number of bytes to scan and the stream's end offset, needed up front for the first window's span."""
        enclosing_streams = [
            outer.stream for outer in layer._outwards() if outer.stream
        ]
        # Limit a nested stream to half the remaining budget, so a decompression bomb cannot starve its siblings.
        limit = (
            min(self._allowance, enclosing_streams[-1].nested_allowance // 2)
            if enclosing_streams
            else self._allowance
        )
        size, end = 0, start
        for chunk, end in _decompress_chunks(decompressor, layer.text, start):
            size += len(chunk)
            if size > limit:
                size, self.refused = limit, True
                break
        if enclosing_streams:
            enclosing_streams[-1].nested_allowance -= size
            if end == len(layer.text) and not decompressor.eof:
                _extend_overlap(layer, start, end)
        return size, end

    def _pieces(
        self,
        chunks: Iterator[tuple[bytes, int]],
        remaining_bytes: int,
        stream: _StreamState,
    ) -> Iterator[str]:
        buffer, overlap_size = bytearray(), 0
        while remaining_bytes:
            if len(buffer) - overlap_size >= _PIECE_BYTES:
                stream.carry = 0
                yield buffer.decode("latin-1")
                if stream.carry > _PIECE_BYTES:
                    stream.carry, self.refused = 0, True
                del buffer[: -stream.carry - _OVERLAP_BYTES]
                overlap_size = len(buffer)
            chunk = next(chunks)[0][:remaining_bytes]
            buffer += chunk
            remaining_bytes -= len(chunk)
        if buffer:
            yield buffer.decode("latin-1")


def _decompress_chunks(
    decompressor, text: str, offset: int
) -> Iterator[tuple[bytes, int]]:
    """Decompress a stream incrementally, yielding each chunk with the input offset reached so far."""
    has_pending_output = False
    while not decompressor.eof and (has_pending_output or offset < len(text)):
        compressed = (
            b""
            if has_pending_output
            else text[offset : offset + _FEED_BYTES].encode("latin-1", "replace")
        )
        try:
            chunk = decompressor.decompress(compressed, _CHUNK_BYTES)
        except (zlib.error, lzma.LZMAError, OSError):
            return
        offset += len(compressed) - len(decompressor.unused_data)
        has_pending_output = len(chunk) == _CHUNK_BYTES
        yield chunk, offset


def _extend_overlap(layer: Layer, start: int, end: int) -> None:
    """Carry a span into the enclosing stream's next window if it reaches the end of the current window."""
    while not layer.stream:
        start, end = layer.in_outer(start, end)
        layer = layer.outer
    if end > len(layer.text) - _OVERLAP_BYTES:
        layer.stream.carry = max(layer.stream.carry, len(layer.text) - start)

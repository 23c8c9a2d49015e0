"""Front coding for sorted runs of byte strings, and k-way merging with a longest common prefix (LCP) loser tree.

See Bingmann, Eberle and Sanders, "Engineering Parallel String Sorting", 2017.
"""

from collections.abc import Iterator, Sequence
from typing import Any, NamedTuple

# An offset-value code encodes a string relative to an earlier base string in sort order: their LCP length,
# then the string's next byte, inverted. For two strings with the same base, the higher code sorts first.
_BYTE_BITS = 9
_END_OF_STRING = 256
_EXHAUSTED = (-1, b"", None)


class Run(NamedTuple):
    """Front-coded sorted strings: `shares` holds each LCP length with the previous string, `tails` the remaining bytes."""

    shares: Sequence[int]
    tails: Sequence[bytes]
    payloads: Sequence[Any]


def common_prefix(one: bytes, other: bytes, known: int = 0) -> int:
    """Return the LCP length of two strings, assuming their first `known` bytes are equal."""
    end = min(len(one), len(other))
    difference = int.from_bytes(one[known:end]) ^ int.from_bytes(other[known:end])
    return end - (difference.bit_length() + 7) // 8


def front_encode(entries: list[tuple[bytes, Any]]) -> Run:
    """Sort (string, payload) pairs in place and return them as a front-coded run."""
    entries.sort(key=lambda entry: entry[0])
    strings = [string for string, _ in entries]
    lcps = list(map(common_prefix, [b"", *strings], strings))
    return Run(
        lcps,
        [string[lcp:] for string, lcp in zip(strings, lcps)],
        [payload for _, payload in entries],
    )


def merge_runs(runs: Sequence[Run]) -> Iterator[tuple[int, bytes, Any]]:
    """Merge runs in sorted order, yielding (LCP length with the previous string, string, payload).

    Each tree node stores the loser of its comparison, coded relative to the winner. A run's next string
    and every loser on its path to the root are coded relative to the last string emitted. Comparisons
    therefore use offset-value codes, reading bytes only on a tie and only past the known common prefix.
    """
    num_leaves = 1 << max(len(runs) - 1, 0).bit_length()
    readers = [*map(_decode_run, runs), *[iter(())] * (num_leaves - len(runs))]
    codes, strings, payloads = map(
        list, zip(*(next(reader, _EXHAUSTED) for reader in readers))
    )

    def wins_tie(challenger: int, current: int) -> bool:
        if codes[challenger] & _END_OF_STRING:
            return False
        lcp = common_prefix(
            strings[challenger], strings[current], (codes[challenger] >> _BYTE_BITS) + 1
        )
        challenger_code = _offset_value_code(strings[challenger], lcp)
        current_code = _offset_value_code(strings[current], lcp)
        if challenger_code > current_code:
            codes[current] = current_code
            return True
        codes[challenger] = challenger_code
        return False

    losers = [0] * num_leaves
    winners = [0] * num_leaves + list(range(num_leaves))
    for node in reversed(range(1, num_leaves)):
        left, right = winners[2 * node : 2 * node + 2]
        right_wins = (
            codes[right] > codes[left]
            or codes[right] == codes[left]
            and wins_tie(right, left)
        )
        winners[node], losers[node] = (right, left) if right_wins else (left, right)

    winner = winners[1]
    while codes[winner] >= 0:
        yield codes[winner] >> _BYTE_BITS, strings[winner], payloads[winner]
        code, strings[winner], payloads[winner] = next(readers[winner], _EXHAUSTED)
        codes[winner], node = code, num_leaves + winner
        while node := node >> 1:
            challenger = losers[node]
            if codes[challenger] >= code and (
                codes[challenger] > code or wins_tie(challenger, winner)
            ):
                losers[node], winner, code = winner, challenger, codes[challenger]


def _offset_value_code(string: bytes, lcp: int) -> int:
    return lcp << _BYTE_BITS | (
        255 - string[lcp] if lcp < len(string) else _END_OF_STRING
    )


def _decode_run(run: Run) -> Iterator[tuple[int, bytes, Any]]:
    string = b""
    for lcp, tail, payload in zip(*run):
        string = string[:lcp] + tail
        yield _offset_value_code(string, lcp), string, payload

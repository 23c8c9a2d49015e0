"""Viterbi decoding of a piece lattice as a matrix product in the (max, +) semiring.

The state at a chunk boundary is the last piece that starts before it. A chunk's transfer matrix
holds the best score from each entry state to each exit state. The matrix product is associative,
so chunks are processed independently and combined with a tree reduction.
"""

import re
from collections import defaultdict
from functools import reduce
from itertools import batched

import numpy as np

from scrimlake.llm.piece_model import SPACE_MARKER, PieceModel

_WORD_START = re.compile(f"(?<!{SPACE_MARKER}){SPACE_MARKER}")


def states_at(model: PieceModel, text: str, boundary: int) -> list[tuple[int, int]]:
    """Return (start, end) for each piece covering the character before `boundary`, or an empty piece at position 0."""
    starts = range(max(boundary - model.longest, 0), boundary)
    return [
        (start, end)
        for start in starts
        for end in model.piece_ends(text, start)
        if end >= boundary
    ] or [(0, 0)]


def transfer_matrix(model: PieceModel, text: str, start: int, stop: int) -> np.ndarray:
    """Compute the transfer matrix of `text[start:stop]`, up to an additive constant.

    `text` must extend past both boundaries by the maximum piece length.
    """
    text, stop = _drop_inner_words(model, text, start, stop)
    entry_states = states_at(model, text, start)
    # Best score from each entry state through a piece, keyed by piece end and then piece start.
    best_scores: dict[int, dict[int, np.ndarray]] = defaultdict(dict)
    for (piece_start, end), row in zip(
        entry_states, np.where(np.eye(len(entry_states)), 0.0, -np.inf)
    ):
        best_scores[end][piece_start] = row
    for pos in range(start, stop):
        predecessors = [
            (text[piece_start:pos], scores)
            for piece_start, scores in best_scores.pop(pos, {}).items()
        ]
        for end in model.piece_ends(text, pos):
            piece = text[pos:end]
            if candidates := [
                scores
                for prev_piece, scores in predecessors
                if model.may_follow(prev_piece, piece)
            ]:
                best_scores[end][pos] = reduce(
                    np.maximum, candidates
                ) + model.scores.get(piece, 0.0)
    model.forget_pairs()
    unreachable = np.full(len(entry_states), -np.inf)
    return np.column_stack(
        [
            best_scores[end].get(piece_start, unreachable)
            for piece_start, end in states_at(model, text, stop)
        ]
    )


def product(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left[:, :, None] + right[None, :, :]).max(axis=1)


def find_best_states(matrices: list[np.ndarray]) -> list[int]:
    """Return the state at each boundary on the best path through consecutive chunks, including both ends.

    The up-sweep multiplies adjacent matrices level by level. The down-sweep uses each product's entry
    and exit states to select the best intermediate state between its two factors.
    """
    levels = [matrices]
    while len(levels[-1]) > 1:
        levels.append([reduce(product, pair) for pair in batched(levels[-1], 2)])
    (root,) = levels.pop()
    states = list(np.unravel_index(root.argmax(), root.shape))
    for level in reversed(levels):
        level_states = states[:1]
        for pair, entry_state, exit_state in zip(batched(level, 2), states, states[1:]):
            if len(pair) == 2:
                level_states.append(
                    (pair[0][entry_state] + pair[1][:, exit_state]).argmax()
                )
            level_states.append(exit_state)
        states = level_states
    return list(map(int, states))


def _drop_inner_words(
    model: PieceModel, text: str, start: int, stop: int
) -> tuple[str, int]:
    """Drop complete words away from both boundaries, since they add the same score to every path."""
    if not model.keeps_words_apart:
        return text, stop
    starts = [
        match.start()
        for match in _WORD_START.finditer(
            text, start + model.longest, stop - model.longest
        )
    ]
    return (
        (text[: starts[0]] + text[starts[-1] :], stop - starts[-1] + starts[0])
        if starts
        else (text, stop)
    )

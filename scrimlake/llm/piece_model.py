"""Expose a trained SentencePiece model as a piece lattice over normalised text."""

import os
from collections.abc import Sequence
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from scrimlake.llm.arrays import dictionary_encode_segments, counts_to_offsets

# SentencePiece replaces spaces with this character during normalisation.
SPACE_MARKER = "▁"

_DEFAULT_MODEL_FILE = "piece_bpe_32k.model"
# Appending this protobuf fragment to a serialised model disables the normaliser's character map,
# dummy prefix and whitespace removal.
_NO_NORMALISATION = b"\x1a\x06\x12\x00\x18\x00\x20\x00"


class PieceModel:
    """A unigram or BPE model. Only the model file's bytes are pickled; each task lazily loads what it needs."""

    def __init__(self, content: bytes) -> None:
        self._content = content
        self._pairs: dict[tuple[str, str], bool] = {}

    @classmethod
    def load(cls, path: str | None = None) -> "PieceModel":
        """Load a model file, defaulting to the 32,000-piece model in `$TOKENIZER_DIR`."""
        return cls(
            Path(
                path or Path(os.environ["TOKENIZER_DIR"], _DEFAULT_MODEL_FILE)
            ).read_bytes()
        )

    def __reduce__(self) -> tuple:
        return type(self), (self._content,)

    @cached_property
    def processor(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._content, num_threads=1)

    @cached_property
    def scores(self) -> dict[str, float]:
        """Scores by piece, excluding unknown, control, byte and unused pieces."""
        processor = self.processor
        special_checks = (
            processor.is_unknown,
            processor.is_control,
            processor.is_byte,
            processor.is_unused,
        )
        ids = list(range(processor.get_piece_size()))
        ids = [
            piece_id
            for piece_id, *flags in zip(ids, *(check(ids) for check in special_checks))
            if not any(flags)
        ]
        return dict(zip(processor.id_to_piece(ids), processor.get_score(ids)))

    @cached_property
    def longest(self) -> int:
        return max(map(len, self.scores))

    @cached_property
    def keeps_words_apart(self) -> bool:
        """Whether words can be encoded independently because no piece spans a word and the spaces after it."""
        return SPACE_MARKER in self.scores and not any(
            SPACE_MARKER in piece.lstrip(SPACE_MARKER) for piece in self.scores
        )

    def piece_ends(self, text: str, start: int) -> list[int]:
        """Return the end offsets of all pieces that begin at `start`.

        A single character always counts as a piece, using byte fallback or the unknown token if needed.
        """
        ends = range(start + 2, min(start + self.longest, len(text)) + 1)
        return [start + 1, *(end for end in ends if text[start:end] in self.scores)]

    def may_follow(self, prev_piece: str, piece: str) -> bool:
        """Return whether `piece` can follow `prev_piece`, which is empty at the start of a text.

        Unigram models allow any pair. BPE models allow a pair if encoding its concatenation yields the
        same two pieces. The only path on which every adjacent pair is valid is the BPE encoding of the
        full text (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023).
        """
        allowed = self._pairs.get((prev_piece, piece))
        if allowed is None:
            allowed = self._is_unigram or self._bare.encode(
                prev_piece + piece
            ) == self._ids(prev_piece) + self._ids(piece)
            self._pairs[prev_piece, piece] = allowed
        return allowed

    def forget_pairs(self) -> None:
        self._pairs.clear()

    def is_one_unknown(self, text: str) -> bool:
        """Return whether the text encodes to a single unknown token."""
        return self._bare.encode(text) == [self._bare.unk_id()]

    def best_pieces(self, segments: Sequence[str]) -> pa.ListArray:
        """Return the best-path token ids for each segment of normalised text. Repeated words are encoded once."""
        encoded = [segment.encode() for segment in segments]
        offsets = counts_to_offsets(
            np.fromiter(map(len, encoded), np.int64, len(encoded))
        )
        content = np.frombuffer(b"".join(encoded), np.uint8)
        is_boundary = np.zeros(len(content) + 1, bool)
        is_boundary[offsets] = True
        if self.keeps_words_apart:
            is_boundary[_find_word_starts(content)] = True
        boundaries = np.flatnonzero(is_boundary)
        indices, words = dictionary_encode_segments(content, boundaries)
        paths = self._bare.encode(
            words.cast(pa.large_string()).to_numpy(zero_copy_only=False).tolist()
        )
        path_offsets = counts_to_offsets(
            np.fromiter(map(len, paths), np.int64, len(paths))
        )
        ids = pa.ListArray.from_arrays(
            path_offsets, np.fromiter(chain.from_iterable(paths), np.int32)
        ).take(indices)
        return pa.ListArray.from_arrays(
            ids.offsets.take(np.searchsorted(boundaries, offsets)), ids.values
        )

    def text_of(self, ids: pa.ListScalar) -> str | None:
        """Decode token ids to text. Return None if the list is null or contains null or out-of-range ids."""
        if not ids.is_valid or ids.values.null_count:
            return None
        token_ids = ids.values.to_numpy()
        if not len(token_ids):
            return ""
        in_vocab = (
            0 <= token_ids.min() and token_ids.max() < self.processor.get_piece_size()
        )
        return self.processor.decode(token_ids.tolist()) if in_vocab else None

    @cached_property
    def _bare(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(
            model_proto=self._content + _NO_NORMALISATION, num_threads=1
        )

    @cached_property
    def _is_unigram(self) -> bool:
        """Whether this is a unigram model, the only type that supports n-best encoding."""
        try:
            return bool(self._bare.nbest_encode(SPACE_MARKER, nbest_size=2))
        except RuntimeError:
            return False

    def _ids(self, piece: str) -> list[int]:
        return (
            [self._bare.piece_to_id(piece)]
            if piece in self.scores
            else self._bare.encode(piece)
        )


def _find_word_starts(content: np.ndarray) -> np.ndarray:
    """Return the starting byte offset of each run of space markers in UTF-8 content."""
    first, second, third = SPACE_MARKER.encode()
    marker_offsets = np.flatnonzero(
        (content[:-2] == first) & (content[1:-1] == second) & (content[2:] == third)
    )
    return marker_offsets[np.diff(marker_offsets, prepend=-4) != 3]

"""Split texts into words that each use a single Unicode script."""

import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from scrimlake.llm.arrays import (
    to_code_points,
    dictionary_encode_segments,
    hash_ngrams,
    counts_to_offsets,
    concat_ranges,
    find_run_starts,
)

# Unicode ranges for widely used scripts. All other letters map to OTHER_SCRIPT.
SCRIPT_RANGES = {
    "Latin": ((0x0041, 0x036F), (0x1E00, 0x1EFF), (0xFB00, 0xFB06), (0xFF21, 0xFF5A)),
    "Greek": ((0x0370, 0x03FF), (0x1F00, 0x1FFF)),
    "Cyrillic": ((0x0400, 0x052F),),
    "Armenian": ((0x0530, 0x058F),),
    "Hebrew": ((0x0590, 0x05FF),),
    "Arabic": ((0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)),
    "Devanagari": ((0x0900, 0x097F),),
    "Bengali": ((0x0980, 0x09FF),),
    "Gurmukhi": ((0x0A00, 0x0A7F),),
    "Gujarati": ((0x0A80, 0x0AFF),),
    "Oriya": ((0x0B00, 0x0B7F),),
    "Tamil": ((0x0B80, 0x0BFF),),
    "Telugu": ((0x0C00, 0x0C7F),),
    "Kannada": ((0x0C80, 0x0CFF),),
    "Malayalam": ((0x0D00, 0x0D7F),),
    "Sinhala": ((0x0D80, 0x0DFF),),
    "Thai": ((0x0E00, 0x0E7F),),
    "Lao": ((0x0E80, 0x0EFF),),
    "Tibetan": ((0x0F00, 0x0FFF),),
    "Myanmar": ((0x1000, 0x109F),),
    "Georgian": ((0x10A0, 0x10FF),),
    "Hangul": ((0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)),
    "Ethiopic": ((0x1200, 0x139F),),
    "Khmer": ((0x1780, 0x17FF),),
    "Kana": ((0x3040, 0x30FF), (0xFF66, 0xFF9F)),
    "Han": ((0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)),
}
OTHER_SCRIPT = len(SCRIPT_RANGES) + 1
# Script ids start at 1; 0 is reserved for word separators.
SCRIPT_COUNT = OTHER_SCRIPT + 1
NGRAM_ORDERS = (1, 2, 3, 4)

# Unicode has no letters beyond its first four planes.
_CODE_POINT_COUNT = 4 << 16


class Alphabet:
    """Code point lookup tables: a letter flag, and the script id of letters and combining marks."""

    def __init__(self) -> None:
        categories = np.array(
            [
                unicodedata.category(chr(code_point))[0]
                for code_point in range(_CODE_POINT_COUNT)
            ]
        )
        self.is_letter = categories == "L"
        self.script = np.full(_CODE_POINT_COUNT, OTHER_SCRIPT, np.uint8)
        for script_id, ranges in enumerate(SCRIPT_RANGES.values(), 1):
            for first, last in ranges:
                self.script[first : last + 1] = script_id
        self.script[~self.is_letter & (categories != "M")] = 0


class Words:
    """The words in a batch of texts, in order.

    A word is a maximal run of same-script letters and combining marks containing at least one letter.
    Each word has a `text` index, `start` and `end` offsets in code points, and a `spelling`, which is a
    case-insensitive vocabulary id. `script` and `length` are indexed by vocabulary id.
    """

    def __init__(self, texts: pa.Array, alphabet: Alphabet) -> None:
        code_points, offsets = to_code_points(pc.utf8_lower(texts))
        scripts = alphabet.script.take(code_points, mode="clip")
        starts = find_run_starts(scripts)
        lengths = np.diff(starts, append=len(code_points))
        is_word = np.logical_or.reduceat(
            alphabet.is_letter.take(code_points, mode="clip"), starts
        )
        letters = code_points[np.repeat(is_word, lengths)]
        starts = starts[is_word]
        lengths = lengths[is_word]
        self.per_text = np.diff(np.searchsorted(starts, offsets))
        self.text = np.repeat(np.arange(len(texts)), self.per_text)
        self.start = starts - offsets[self.text] - 1
        self.end = self.start + lengths

        self.spelling, vocab = dictionary_encode_segments(
            letters, counts_to_offsets(lengths)
        )
        example_indices = np.empty(len(vocab), np.int64)
        example_indices[self.spelling] = np.arange(len(starts))
        self.script = scripts[starts[example_indices]]
        self.length = lengths[example_indices]
        self._padded = code_points[
            concat_ranges(starts[example_indices] - 1, self.length + 2)
        ]

    def grams(self, bits: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashed n-grams of the space-padded vocabulary words, and each word's starting column.

        There is one row per n-gram order. N-grams that overrun a padded word get the sentinel bucket `2 ** bits`.
        """
        offsets = counts_to_offsets(self.length + 2)
        self._padded[offsets[:-1]] = self._padded[offsets[1:] - 1] = ord(" ")
        ngrams = np.empty((len(NGRAM_ORDERS), len(self._padded)), np.int64)
        for row, (order, buckets) in zip(
            ngrams, hash_ngrams(self._padded, NGRAM_ORDERS, bits)
        ):
            row[: len(buckets)] = buckets
            for offset_from_end in range(1, order):
                row[offsets[1:] - offset_from_end] = 1 << bits
        return ngrams, offsets[:-1]

"""Exact top-k dot product search over a block-max inverted index (Ding and Suel, 2011).

The indexed vectors are split into blocks, and each term stores its maximum weight per block.
This gives an upper bound on a block's score for a query. Blocks are scanned in descending order of
that bound, and the search stops when no remaining block can reach the k-th best score.
"""

import numpy as np

from scrimlake.llm.arrays import concat_ranges, find_run_starts


class BlockMaxIndex:
    """Inverted index over a sparse matrix of positive weights, given as (row, term, weight) entries.

    Pruning works best when similar rows have nearby row ids.
    """

    def __init__(
        self,
        rows: np.ndarray,
        terms: np.ndarray,
        weights: np.ndarray,
        term_count: int,
        block_size: int = 32,
    ) -> None:
        order = np.lexsort((rows, terms))
        self._rows = rows[order]
        self._weights = weights[order]
        terms = terms[order]
        # A segment holds the postings of one term within one block.
        blocks = self._rows // block_size
        segment_starts = find_run_starts(terms, blocks)
        self._segment_offsets = np.append(segment_starts, len(order))
        self._segment_blocks = blocks[segment_starts]
        self._segment_maxima = np.maximum.reduceat(self._weights, segment_starts)
        self._term_offsets = np.searchsorted(
            terms[segment_starts], np.arange(term_count + 1)
        )

    def nearest(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return up to k rows sharing a term with the query and their scores, by descending score, then row id."""
        segments, query_weights = _expand_groups(self._term_offsets, terms, weights)
        blocks = self._segment_blocks[segments]
        upper_bounds = np.bincount(
            blocks, query_weights * self._segment_maxima[segments]
        )
        pending_blocks = np.argsort(-upper_bounds, kind="stable")[
            : np.count_nonzero(upper_bounds)
        ]
        rows, scores = np.empty(0, np.int64), np.empty(0)
        batch_size = 4
        while len(pending_blocks):
            in_batch = np.zeros(len(upper_bounds), bool)
            in_batch[pending_blocks[:batch_size]] = True
            batch_rows, batch_scores = self._scores(
                segments[in_batch[blocks]], query_weights[in_batch[blocks]]
            )
            rows = np.concatenate([rows, batch_rows])
            scores = np.concatenate([scores, batch_scores])
            top_k = np.lexsort((rows, -scores))[:k]
            rows = rows[top_k]
            scores = scores[top_k]
            pending_blocks = pending_blocks[batch_size:]
            if len(top_k) == k:
                pending_blocks = pending_blocks[
                    upper_bounds[pending_blocks] >= scores[-1]
                ]
            batch_size *= 4
        return rows, scores

    def _scores(
        self, segments: np.ndarray, query_weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        postings, posting_query_weights = _expand_groups(
            self._segment_offsets, segments, query_weights
        )
        rows, inverse_indices = np.unique(self._rows[postings], return_inverse=True)
        return rows, np.bincount(
            inverse_indices, posting_query_weights * self._weights[postings]
        )


def _expand_groups(
    offsets: np.ndarray, groups: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the member indices of the selected groups, with each group's value repeated per member."""
    sizes = offsets[groups + 1] - offsets[groups]
    return concat_ranges(offsets[groups], sizes), np.repeat(values, sizes)

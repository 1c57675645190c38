"""Exact nearest neighbour search on sparse vectors with a block-max index (Ding and Suel, 2011)."""

from __future__ import annotations

import numpy as np

from brewlake.llm import arrays

# Round dot products to this many decimals so that ties do not depend on summation order.
_DECIMALS = 12


class BlockMaxIndex:
    """An inverted index of non-negative vectors, built from (row, term, weight) entries.

    Rows are grouped into blocks of ``block_rows``. Each term's postings are stored as one run per
    block, along with the run's maximum weight. These maxima give an upper bound on the scores in a
    block, so a search can prune blocks that cannot improve the current top k.
    """

    def __init__(
        self,
        rows: np.ndarray,
        terms: np.ndarray,
        weights: np.ndarray,
        block_rows: int = 64,
    ):
        order = np.lexsort((rows, terms))
        self._rows = rows[order]
        self._weights = weights[order]
        terms = terms[order]
        blocks = self._rows // block_rows
        is_run_start = (np.diff(terms, prepend=-1) != 0) | (
            np.diff(blocks, prepend=-1) != 0
        )
        self._block_rows = block_rows
        self._run_starts = np.flatnonzero(is_run_start)
        self._run_lengths = np.diff(self._run_starts, append=len(rows))
        self._run_terms = terms[is_run_start]
        self._run_blocks = blocks[is_run_start]
        self._run_maxima = np.maximum.reduceat(self._weights, self._run_starts)

    def nearest(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return up to ``k`` rows with the highest positive dot products, and their scores.

        Ties are broken by lowest row index.
        """
        starts, ends = np.searchsorted(self._run_terms, [terms, terms + 1])
        runs = arrays.concat_ranges(starts, ends - starts)
        query_weights = np.repeat(weights, ends - starts)
        blocks = self._run_blocks[runs]
        upper_bounds = np.bincount(blocks, query_weights * self._run_maxima[runs])
        pending = np.argsort(-upper_bounds, kind="stable")[
            : np.count_nonzero(upper_bounds)
        ]

        rows = np.empty(0, np.int64)
        scores = np.empty(0)
        batch_size = 4
        while len(pending):
            batch = pending[:batch_size]
            pending = pending[batch_size:]
            batch_size = 8 * batch_size
            new_rows, new_scores = self._score(
                batch, runs, query_weights, len(upper_bounds)
            )
            rows = np.concatenate([rows, new_rows])
            scores = np.concatenate([scores, new_scores])
            if len(rows) >= k:
                threshold = np.partition(scores, -k)[-k]
                rows = rows[scores >= threshold]
                scores = scores[scores >= threshold]
                pending = pending[upper_bounds[pending] >= threshold - 10.0**-_DECIMALS]
        top_k = np.lexsort((rows, -scores))[:k]
        return rows[top_k], scores[top_k]

    def _score(
        self,
        blocks: np.ndarray,
        runs: np.ndarray,
        query_weights: np.ndarray,
        num_blocks: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the rows in ``blocks`` that share a term with the query, and their scores."""
        block_to_slot = np.full(num_blocks, -1)
        block_to_slot[blocks] = np.arange(len(blocks))
        run_slots = block_to_slot[self._run_blocks[runs]]
        mask = run_slots >= 0
        lengths = self._run_lengths[runs[mask]]
        postings = arrays.concat_ranges(self._run_starts[runs[mask]], lengths)
        bins = np.repeat(run_slots[mask] * self._block_rows, lengths)
        bins += self._rows[postings] % self._block_rows
        scores = np.bincount(
            bins, np.repeat(query_weights[mask], lengths) * self._weights[postings]
        )
        slots, offsets = np.divmod(np.flatnonzero(scores), self._block_rows)
        return blocks[slots] * self._block_rows + offsets, scores[scores != 0].round(
            _DECIMALS
        )

"""Byte-pair encoding (BPE) merges driven by a priority queue.

Each word's queue holds the adjacent symbol pairs that the vocabulary can merge. The best-ranked pair is merged, with
ties going to the leftmost. Pairs invalidated by the merge are dropped and the two new adjacent pairs are enqueued.
This repeats until the queue is empty.
"""

from collections.abc import Mapping
from heapq import heappop, heappush
from itertools import pairwise

import numpy as np
import pandas as pd

from windsift.llm.batches import sizes_to_bounds

GAP = -1

_NO_MERGE_RANK = np.iinfo(np.int32).max
_WIDTHS = (1, 5, 8, 11, 14, 18, 24, 40, 64)


class MergeTable:
    """Maps symbol pairs to `(rank, merged symbol)`. Lower ranks merge first, and equal scores have equal ranks."""

    def __init__(self, merges: Mapping[tuple[int, int], tuple[int, int]]) -> None:
        self._merges = merges
        left, right = np.array(list(merges), np.int64).T
        ranks, results = np.array(list(merges.values()), np.int32).T
        self._pairs = pd.Index(left << 32 | right)
        # Lookups return index -1 for unknown pairs, which selects the sentinel appended here.
        self._ranks = np.append(ranks, np.int32(_NO_MERGE_RANK))
        self._results = np.append(results, np.int32(GAP))

    def merge_words(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply all merges to a batch of words and return the resulting symbols and word offsets.

        Words are bucketed by length and merged in vectorized form as rows of a padded matrix. That is quadratic in
        the word length, so very long words use a heap instead.
        """
        symbols = symbols.copy()
        lengths = np.diff(offsets)
        for prev_width, width in pairwise(_WIDTHS):
            word_indices = np.flatnonzero((lengths > prev_width) & (lengths <= width))
            valid_mask = np.arange(width) < lengths[word_indices, None]
            positions = np.add.outer(offsets[word_indices], np.arange(width))[
                valid_mask
            ]
            matrix = np.full((len(word_indices), width + 2), GAP, np.int32)
            matrix[:, 1:-1][valid_mask] = symbols[positions]
            self._merge_rows(matrix)
            symbols[positions] = matrix[:, 1:-1][valid_mask]
        for word_index in np.flatnonzero(lengths > _WIDTHS[-1]):
            span = slice(offsets[word_index], offsets[word_index + 1])
            symbols[span] = self.merge_word(symbols[span].tolist())
        keep_mask = symbols != GAP
        return symbols[keep_mask], sizes_to_bounds(keep_mask)[offsets]

    def merge_word(self, word: list[int]) -> list[int]:
        """Apply all merges to one word, leaving `GAP` where a symbol was merged into its predecessor."""
        symbols, heap = [GAP, *word, GAP], []
        prev_index = list(range(-1, len(word) + 1))
        next_index = list(range(1, len(word) + 3))

        def lookup_merge(left: int) -> tuple[int, int] | None:
            return self._merges.get((symbols[left], symbols[next_index[left]]))

        def enqueue_pair(left: int) -> None:
            if merge := lookup_merge(left):
                heappush(heap, (merge[0], left, merge[1]))

        for left in range(1, len(word)):
            enqueue_pair(left)
        while heap:
            rank, left, merged = heappop(heap)
            if lookup_merge(left) == (rank, merged):
                right = next_index[left]
                symbols[left], symbols[right] = merged, GAP
                next_index[left], prev_index[next_index[right]] = (
                    next_index[right],
                    left,
                )
                enqueue_pair(prev_index[left])
                enqueue_pair(left)
        return symbols[1:-1]

    def _merge_rows(self, matrix: np.ndarray) -> None:
        """Apply a vectorized `merge_word` to every row in place. Each row must start and end with `GAP`."""
        symbols = matrix.ravel()
        prev_index = np.arange(-1, matrix.size - 1, dtype=np.int32)
        next_index = np.arange(1, matrix.size + 1, dtype=np.int32)
        ranks = np.full(matrix.size, _NO_MERGE_RANK, np.int32)
        merged = np.empty(matrix.size, np.int32)

        def update_pairs(left: np.ndarray) -> None:
            pair_indices = self._pairs.get_indexer(
                symbols[left].astype(np.int64) << 32 | symbols[next_index[left]]
            )
            ranks[left], merged[left] = (
                self._ranks[pair_indices],
                self._results[pair_indices],
            )

        update_pairs(np.flatnonzero(symbols != GAP))
        active_rows = np.arange(len(matrix))
        while len(active_rows):
            left = active_rows * matrix.shape[1] + ranks.reshape(matrix.shape).take(
                active_rows, axis=0
            ).argmin(axis=1)
            has_merge = ranks[left] != _NO_MERGE_RANK
            active_rows, left = active_rows[has_merge], left[has_merge]
            right = next_index[left]
            symbols[left], symbols[right], ranks[right] = (
                merged[left],
                GAP,
                _NO_MERGE_RANK,
            )
            next_index[left], prev_index[next_index[right]] = next_index[right], left
            update_pairs(prev_index[left])
            update_pairs(left)

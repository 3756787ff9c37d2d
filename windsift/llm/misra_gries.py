"""The mergeable Misra-Gries summary of frequent keys (Agarwal et al., "Mergeable Summaries", 2012)."""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

from windsift.llm.batches import run_start_mask


class Summary(NamedTuple):
    """Approximate key counts for a stream. Every key, tracked or not, is undercounted by at most `error`."""

    keys: np.ndarray
    counts: np.ndarray
    error: int = 0

    def may_reach(self, threshold: int) -> np.ndarray:
        """Return keys of a merged summary that may reach `threshold`, with no false negatives if it exceeds `error`."""
        return self.keys[self.counts + self.error >= threshold]


def merge(summaries: Iterable[Summary], capacity: int) -> Summary:
    """Merge summaries into one with at most `capacity` counters, holding only about twice that many in memory.

    Each decrement applies to more than `capacity` counters, so the error is bounded by the streams' total count
    divided by `capacity + 1`, regardless of the order and grouping in which summaries of that capacity are merged.
    """
    merged = Summary(np.empty(0, np.uint32), np.empty(0, np.int64))
    pending = []
    pending_size = 0
    for summary in summaries:
        pending.append(summary)
        pending_size += len(summary.keys)
        if pending_size > min(capacity, 4 * len(merged.keys)):
            merged = _merge_summaries([merged, *pending], capacity)
            pending = []
            pending_size = 0
    return _merge_summaries([merged, *pending], capacity) if pending else merged


def _merge_summaries(summaries: list[Summary], capacity: int) -> Summary:
    keys, counts, errors = zip(*summaries)
    keys = np.concatenate(keys)
    counts = np.concatenate(counts)
    order = np.argsort(keys)
    run_starts = np.flatnonzero(run_start_mask(keys[order]))
    keys = keys[order[run_starts]]
    counts = np.add.reduceat(counts[order], run_starts)
    decrement = (
        int(np.partition(counts, -capacity - 1)[-capacity - 1])
        if len(counts) > capacity
        else 0
    )
    return Summary(
        keys[counts > decrement],
        counts[counts > decrement] - decrement,
        sum(errors) + decrement,
    )

"""Group the sliding windows of a text by their minimizer (anchor), which depends only on the window's own bytes."""

from functools import cache
from typing import NamedTuple

import numpy as np

from windsift.llm.batches import run_start_mask

_CHUNK = 1 << 16
_HASH_BASE = 0x9E3779B97F4A7C15
_POSITION_MASK = np.uint64((1 << 24) - 1)


class AnchorRuns(NamedTuple):
    """Runs of consecutive windows with the same anchor. Positions are byte offsets into the concatenated texts."""

    text: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray


def find_anchor_runs(
    data: np.ndarray, bounds: np.ndarray, window_length: int, anchor_length: int
) -> AnchorRuns:
    """Assign every window of `window_length` bytes that lies within a single text to exactly one run.

    A window's anchor is its substring of `anchor_length` bytes with the smallest hash, taking the leftmost on ties.
    Identical windows have identical anchors at the same relative offset, so they are never in the same run.
    """
    change_points = [np.empty(0, np.int64)]
    anchors = [np.empty(0, np.int64)]
    for offset in range(0, len(data) - window_length + 1, _CHUNK):
        hashes = _rolling_hashes(
            data[offset : offset + _CHUNK + window_length - 1], anchor_length
        )
        min_positions = _sliding_argmin(hashes, window_length - anchor_length + 1)
        chunk_change_points = np.flatnonzero(run_start_mask(min_positions))
        change_points.append(chunk_change_points + offset)
        anchors.append(min_positions[chunk_change_points] + offset)
    change_points = np.concatenate(change_points)
    anchors = np.concatenate(anchors)
    is_new_anchor = run_start_mask(anchors)
    change_points = change_points[is_new_anchor]
    anchors = anchors[is_new_anchor]

    stops = np.maximum(bounds[1:] - window_length + 1, bounds[:-1])
    run_bounds = np.unique(np.concatenate([change_points, bounds, stops]))
    starts = run_bounds[:-1]
    window_counts = np.diff(run_bounds)
    text_indices = np.searchsorted(bounds, starts, "right") - 1
    within_text = starts < stops[text_indices]
    starts = starts[within_text]
    return AnchorRuns(
        text_indices[within_text],
        starts,
        window_counts[within_text],
        anchors[np.searchsorted(change_points, starts, "right") - 1],
    )


@cache
def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))


def _rolling_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Return the polynomial rolling hash of every substring of `length` bytes."""
    n_powers = 1 << len(data).bit_length()
    prefix_sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(
        data * _powers(_HASH_BASE, n_powers)[1 : len(data) + 1], out=prefix_sums[1:]
    )
    return (prefix_sums[length:] - prefix_sums[:-length]) * _powers(
        pow(_HASH_BASE, -1, 1 << 64), n_powers
    )[: len(data) - length + 1]


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the position of the minimum in each window of `width` hashes, using per-block prefix and suffix minima."""
    keys = np.zeros(-(-len(hashes) // width) * width, np.uint64)
    keys[: len(hashes)] = hashes & ~_POSITION_MASK | np.arange(
        len(hashes), dtype=np.uint64
    )
    blocks = keys.reshape(-1, width)
    prefix_min = np.minimum.accumulate(blocks, axis=1).ravel()
    suffix_min = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    window_min = np.minimum(
        suffix_min[: len(hashes) - width + 1], prefix_min[width - 1 : len(hashes)]
    )
    return (window_min & _POSITION_MASK).view(np.int64)

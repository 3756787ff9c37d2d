"""Fixed-depth blockwise suffix sorting with a difference cover (Kärkkäinen, "Fast BWT in small space by blockwise
suffix sorting", 2007).

A difference cover modulo `v` is a set of residues whose pairwise differences include every value modulo `v`. For any
two positions, there is therefore a shift less than `v` that moves both into the cover. Once the suffixes at covered
positions (the sample) are ranked, any two suffixes that share their first `v` bytes can be compared by looking up two
ranks.
"""

from collections.abc import Iterator
from functools import cache
from math import isqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from windsift.llm.batches import run_start_mask

PERIOD = 32
BUCKET_SUFFIXES = 1 << 15


@cache
def difference_cover(period: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the residues in the cover and, per residue pair, the smallest shift that moves both into it."""
    # 0, 1, ..., step and the multiples of step give every difference up to half the period; negation gives the rest.
    step = isqrt(period // 2) or 1
    covered = np.zeros(period, bool)
    covered[np.r_[:step, step : period // 2 + step : step] % period] = True
    covered_after_shift = covered[
        np.add.outer(np.arange(period), np.arange(period)) % period
    ]
    return covered, (
        covered_after_shift[:, None] & covered_after_shift[None, :]
    ).argmax(axis=2)


class BlockwiseSorter:
    """Sorts the suffixes of `data` at `starts` by their first `depth` bytes. Each must be at least that long."""

    def __init__(self, data: np.ndarray, starts: np.ndarray, depth: int) -> None:
        self._data = data
        self._starts = starts
        self._depth = depth
        self._period = min(PERIOD, (depth + 1) // 2)
        covered, self._shifts = difference_cover(self._period)
        self._sample = self._sample_positions(np.flatnonzero(covered))
        # Rank sample suffixes by a prefix short enough to end within `depth` even at the maximum shift.
        self._ranks = np.zeros(len(data), np.int32)
        self._ranks[self._sample] = _dense_ranks(
            self._strings(self._sample, depth - self._period + 1)
        )

    def buckets(
        self, bucket_suffixes: int = BUCKET_SUFFIXES
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the suffix array bucket by bucket, as sorted positions and group ids shared by equal suffixes."""
        prefix_length = min(self._period, 8)
        prefixes = (
            self._strings(self._starts, prefix_length)
            .astype("S8")
            .view(">u8")
            .astype(np.uint64)
        )
        stride = max(1, bucket_suffixes // 32)
        splitters = np.unique(np.sort(prefixes[::stride])[:: bucket_suffixes // stride])
        bucket_ids = np.searchsorted(splitters, prefixes).astype(np.int32)
        for bucket_id in np.flatnonzero(np.bincount(bucket_ids)):
            yield self._sort(self._starts[bucket_ids == bucket_id])

    def _sample_positions(self, residues: np.ndarray) -> np.ndarray:
        """Return the covered positions reachable by shifting one of the suffixes."""
        needed = np.zeros(len(self._data) // self._period + 2, bool)
        needed[self._starts // self._period] = True
        needed[1:] |= needed[:-1].copy()
        positions = np.add.outer(
            np.flatnonzero(needed) * self._period, residues
        ).ravel()
        return positions[positions + self._depth - self._period < len(self._data)]

    def _sort(self, suffixes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sort by the first `period` bytes, then break ties with a three-way quicksort vectorized across groups."""
        prefix_ranks = _dense_ranks(self._strings(suffixes, self._period))
        order = np.argsort(prefix_ranks)
        suffixes = suffixes[order]
        is_group_start = run_start_mask(prefix_ranks[order])
        tied = np.flatnonzero(~_singleton_mask(is_group_start))
        while len(tied):
            tied_suffixes = suffixes[tied]
            group_starts = np.flatnonzero(is_group_start[tied])
            group_ids = np.cumsum(is_group_start[tied]) - 1
            pivots = tied_suffixes[
                (group_starts + np.append(group_starts[1:], len(tied))) // 2
            ]
            comparison = self._compare(tied_suffixes, pivots[group_ids])
            subgroup_ids = 3 * group_ids + comparison
            order = np.argsort(subgroup_ids)
            suffixes[tied], is_group_start[tied] = tied_suffixes[order], run_start_mask(
                subgroup_ids[order]
            )
            tied = tied[
                (comparison[order] != 0) & ~_singleton_mask(is_group_start[tied])
            ]
        return suffixes, np.cumsum(is_group_start)

    def _compare(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compare pairs of suffixes that share their first `period` bytes, returning -1, 0 or 1 for each."""
        shift = self._shifts[left % self._period, right % self._period]
        comparison = np.sign(self._ranks[left + shift] - self._ranks[right + shift])
        # Equal ranks leave fewer than `period` bytes before `depth` unchecked, so compare the tails directly.
        tied = np.flatnonzero((comparison == 0) & (left != right))
        left_tail, right_tail = (
            self._strings(starts[tied] + self._depth - self._period, self._period)
            for starts in (left, right)
        )
        comparison[tied] = (left_tail > right_tail).astype(np.int32) - (
            left_tail < right_tail
        )
        return comparison

    def _strings(self, positions: np.ndarray, length: int) -> np.ndarray:
        windows = np.ndarray(
            len(self._data) - length + 1, f"S{length}", self._data, strides=(1,)
        )
        return windows[positions]


def _dense_ranks(strings: np.ndarray) -> np.ndarray:
    values = pa.Array.from_buffers(
        pa.binary(strings.itemsize), len(strings), [None, pa.py_buffer(strings)]
    )
    return pc.rank(values, tiebreaker="dense").to_numpy()


def _singleton_mask(is_group_start: np.ndarray) -> np.ndarray:
    """Given a mask of group starts, return a mask of the single-element groups."""
    return is_group_start & np.append(is_group_start[1:], True)

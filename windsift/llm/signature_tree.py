"""Set similarity join of two bounded collections, using a dual traversal of their signature trees."""

from collections.abc import Iterator

import numpy as np

from windsift.llm.batches import segment_ids

_SIZE_SENTINEL = 1 << 40
_WORDS_PER_BATCH = 1 << 19


class SignatureTree:
    """A complete binary tree over sets sorted by size. Node 1 is the root; node `n` has children `2n` and `2n + 1`.

    Attributes:
        members: the index of the set at each leaf.
        bits: the union of the token bitmaps in each node's subtree.
        smallest, largest: the minimum and maximum set size in each node's subtree.
        fullest: the maximum popcount of any single bitmap in each node's subtree.
    """

    def __init__(
        self, members: np.ndarray, bitmaps: np.ndarray, sizes: np.ndarray, depth: int
    ) -> None:
        self.members = members[np.argsort(sizes[members], kind="stable")]
        self.first_leaf = 1 << depth
        self.bits = np.zeros((2 << depth, bitmaps.shape[1]), np.uint64)
        self.smallest = np.full(2 << depth, _SIZE_SENTINEL)
        self.largest, self.fullest = np.zeros((2, 2 << depth), np.int64)

        leaves = slice(self.first_leaf, self.first_leaf + len(members))
        self.bits[leaves] = bitmaps[self.members]
        self.smallest[leaves] = self.largest[leaves] = sizes[self.members]
        self.fullest[leaves] = _bit_counts(self.bits[leaves])
        reducers = (
            (self.bits, np.bitwise_or),
            (self.smallest, np.minimum),
            (self.largest, np.maximum),
            (self.fullest, np.maximum),
        )
        for level in reversed(range(depth)):
            for values, reducer in reducers:
                children = values[2 << level : 4 << level]
                values[1 << level : 2 << level] = reducer(children[::2], children[1::2])


def token_bitmaps(tokens: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Encode each set as a row of 64-bit words. Every shared token gets its own bit, so overlap counts are exact."""
    _, codes, counts = np.unique(tokens, return_inverse=True, return_counts=True)
    is_shared = counts > 1
    token_mask = is_shared[codes]
    positions = (np.cumsum(is_shared) - 1)[codes[token_mask]].astype(np.uint64)
    bitmaps = np.zeros((len(bounds) - 1, int(is_shared.sum()) // 64 + 1), np.uint64)
    np.bitwise_or.at(
        bitmaps,
        (segment_ids(bounds)[token_mask], positions >> 6),
        np.uint64(1) << (positions & 63),
    )
    return bitmaps


def find_similar_pairs(
    bitmaps: np.ndarray,
    sizes: np.ndarray,
    percent: int,
    left: np.ndarray,
    right: np.ndarray | None = None,
) -> np.ndarray:
    """Return the pairs with a Jaccard similarity of at least `percent`, as a 2 x N array of set indices.

    Joins `left` with `right`, or self-joins `left` if `right` is None.
    """
    depth = (max(len(left), 1 if right is None else len(right)) - 1).bit_length()
    left_tree = SignatureTree(left, bitmaps, sizes, depth)
    right_tree = (
        left_tree if right is None else SignatureTree(right, bitmaps, sizes, depth)
    )
    return np.hstack(
        [np.empty((2, 0), np.int64), *_traverse(left_tree, right_tree, percent)]
    )


def filter_by_overlap_bound(
    left: SignatureTree, right: SignatureTree, pairs: np.ndarray, percent: int
) -> np.ndarray:
    """Keep the node pairs whose overlap upper bound meets the threshold. The test is exact for pairs of leaves."""
    a, b = pairs
    sizes_compatible = (100 * left.largest[a] >= percent * right.smallest[b]) & (
        100 * right.largest[b] >= percent * left.smallest[a]
    )
    min_overlap = -(
        -percent * (left.smallest[a] + right.smallest[b]) // (100 + percent)
    )
    is_candidate = sizes_compatible & (
        np.minimum(left.fullest[a], right.fullest[b]) >= min_overlap
    )
    a, b = pairs = pairs[:, is_candidate]
    return pairs[
        :, _bit_counts(left.bits[a] & right.bits[b]) >= min_overlap[is_candidate]
    ]


def _traverse(
    left: SignatureTree, right: SignatureTree, percent: int
) -> Iterator[np.ndarray]:
    """Traverse both trees depth-first in lockstep, processing node pairs in batches of bounded size."""
    batch_size = max(1, _WORDS_PER_BATCH // left.bits.shape[1])
    stack = [np.ones((2, 1), np.int64)]
    while stack:
        a, b = filter_by_overlap_bound(left, right, stack.pop(), percent)
        if len(a) and a[0] >= left.first_leaf:
            matches = np.stack(
                [left.members[a - left.first_leaf], right.members[b - right.first_leaf]]
            )
            yield matches[:, matches[0] != matches[1]]
        elif len(a):
            children = np.stack(
                [
                    np.add.outer(2 * a, [0, 0, 1, 1]).ravel(),
                    np.add.outer(2 * b, [0, 1, 0, 1]).ravel(),
                ]
            )
            if left is right:
                children = children[:, children[0] <= children[1]]
            stack.extend(
                children[:, start : start + batch_size]
                for start in range(0, children.shape[1], batch_size)
            )


def _bit_counts(bitmaps: np.ndarray) -> np.ndarray:
    return np.bitwise_count(bitmaps).sum(axis=1, dtype=np.int64)

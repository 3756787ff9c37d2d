"""Tiles: bounded blocks of shingle sets, each serialized to one binary value that is cheap to replicate in a join.

A tile is dictionary-encoded: each shingle is stored once, and each set is stored as delta-encoded dictionary indices.
Texts from one template use nearly the whole dictionary, so each set compresses to a few bytes regardless of its size.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard

from windsift.llm import batches
from windsift.llm.batches import BatchStream
from windsift.llm.signature_tree import find_similar_pairs, token_bitmaps

PACKED_SCHEMA = pa.schema(
    {"group": pa.int64(), "tile": pa.int64(), "packed": pa.binary()}
)
_EDGES_PER_BATCH = 1 << 16


class Tile(NamedTuple):
    """A block of sets: their `ids`, full `sizes`, and a ragged array of the `shingles` they share with other sets."""

    ids: np.ndarray
    sizes: np.ndarray
    bounds: np.ndarray
    shingles: np.ndarray

    def pack(self) -> bytes:
        """Serialize the tile to compressed bytes."""
        vocab, codes = np.unique(self.shingles, return_inverse=True)
        deltas = np.diff(
            np.sort(batches.segment_ids(self.bounds) * len(vocab) + codes), prepend=0
        )
        values = np.concatenate(
            [[len(self.ids), len(vocab)], self.ids, self.sizes, vocab, deltas]
        )
        # Byte-shuffle the values so that their high-order bytes form long runs of zeros, which compress well.
        return zstandard.compress(values.view(np.uint8).reshape(-1, 8).T.tobytes(), 1)

    @classmethod
    def unpack(cls, packed: bytes) -> "Tile":
        """Deserialize a tile. Each set's shingles are returned sorted."""
        values = (
            np.frombuffer(zstandard.decompress(packed), np.uint8)
            .reshape(8, -1)
            .T.copy()
            .view(np.int64)
            .ravel()
        )
        n_sets, vocab_size = values[:2]
        ids, sizes, vocab, deltas = np.split(
            values[2:], np.cumsum([n_sets, n_sets, vocab_size])
        )
        set_indices, codes = np.divmod(np.cumsum(deltas), vocab_size)
        return cls(
            ids,
            sizes,
            np.searchsorted(set_indices, np.arange(n_sets + 1)),
            vocab[codes],
        )


def pack_tiles(stream: BatchStream) -> BatchStream:
    """Pack consecutive sets (`set_id`, `size`, `shingles`) sharing a `tile` and `group` into a `PACKED_SCHEMA` row."""

    def iter_packed_rows() -> Iterator[dict]:
        for tile_id, tile_batches in batches.group_consecutive(stream, "tile"):
            sets = pa.concat_batches(tile_batches)
            shingles, bounds = batches.from_lists(sets["shingles"])
            packed = Tile(
                sets["set_id"].to_numpy(), sets["size"].to_numpy(), bounds, shingles
            ).pack()
            yield {"group": sets["group"][0].as_py(), "tile": tile_id, "packed": packed}

    return batches.rows_to_batches(
        iter_packed_rows(), PACKED_SCHEMA, lambda row: len(row["packed"])
    )


def join_tiles(percent: int, spanning: bool, stream: BatchStream) -> BatchStream:
    """Yield similarity edges (`a`, `b`) between the two `packed` tiles of each `meeting`, or self-join a single tile.

    With `spanning`, each `meeting` yields only a spanning forest, which has the same connected components.
    """
    edge_buffer, buffer_size = [], 0
    for _, pair_batches in batches.group_consecutive(stream, "meeting"):
        tiles = [
            Tile.unpack(packed)
            for batch in pair_batches
            for packed in batch["packed"].to_pylist()
        ]
        edge_buffer.append(_links(tiles, percent, spanning))
        buffer_size += edge_buffer[-1].shape[1] + 1
        if buffer_size >= _EDGES_PER_BATCH:
            yield pa.record_batch(list(np.hstack(edge_buffer)), ["a", "b"])
            edge_buffer, buffer_size = [], 0
    if edge_buffer:
        yield pa.record_batch(list(np.hstack(edge_buffer)), ["a", "b"])


def _links(tiles: list[Tile], percent: int, spanning: bool) -> np.ndarray:
    ids, sizes, _, shingles = map(np.concatenate, zip(*tiles))
    bitmaps = token_bitmaps(
        shingles,
        batches.sizes_to_bounds(
            np.concatenate([np.diff(tile.bounds) for tile in tiles])
        ),
    )
    join_sides = np.split(np.arange(len(ids)), [len(tiles[0].ids)])[: len(tiles)]
    pairs = find_similar_pairs(bitmaps, sizes, percent, *join_sides)
    return ids[_to_star_edges(len(ids), *pairs) if spanning else pairs]


def _to_star_edges(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return one edge from each non-root node to its root, the smallest node in its connected component."""
    roots = np.arange(n_nodes)
    while (unmerged := roots[src] != roots[dst]).any():
        src_roots = roots[src[unmerged]]
        dst_roots = roots[dst[unmerged]]
        np.minimum.at(
            roots, np.maximum(src_roots, dst_roots), np.minimum(src_roots, dst_roots)
        )
        while (roots[roots] != roots).any():
            roots = roots[roots]
    nodes = np.flatnonzero(roots != np.arange(n_nodes))
    return np.stack([nodes, roots[nodes]])

"""Incremental token counting: update counts after edits without re-encoding the whole document.

A text is split into segments at pre-token boundaries, so its token count is the sum of the segment counts. A segment
tree of character and token counts is stored alongside the text. An edit locates the segments it overlaps, with one
character of context on each side, re-encodes only those, and updates their ancestors in the tree.
"""

import re
from collections.abc import Callable, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windsift.llm import batches
from windsift.llm.byte_bpe import DEFAULT_RANKS, load_tokenizer
from windsift.llm.expressions import text_or_empty, expand_struct
from windsift.llm.runtime import resolve_tokenizer_path

SEGMENT_CHARS = 192

Encoder = Callable[[str], Sequence[int]]

# A pre-token always ends between these two characters, so only an edit to one of them can invalidate the boundary.
_SEGMENT_BOUNDARY = re.compile(r"\S(?=[ \t\r\n])|[^\W_](?=[,.;:!?/，。、])")
_TREE_SCHEMA = "tree struct<chars: array<int>, tokens: array<int>>, n_tokens long"


class SegmentTree:
    """Segment tree of a text's `chars` and `tokens` counts. Node 1 is the root, and node `n` sums `2n` and `2n + 1`."""

    def __init__(self, chars: list[int], tokens: list[int]) -> None:
        self.chars, self.tokens = chars, tokens

    @classmethod
    def of(cls, text: str, encode: Encoder) -> "SegmentTree":
        """Build a tree by encoding the full text."""
        return cls(*map(_build_sum_tree, _measure_segments(text, encode)))

    def locate(self, position: int) -> tuple[int, int]:
        """Return the leaf containing the character at `position` and the start offset of its segment."""
        node, start = 1, 0
        while 2 * node < len(self.chars):
            node *= 2
            if position >= start + self.chars[node]:
                node, start = node + 1, start + self.chars[node]
        return node, start

    def edit(
        self, text: str, start: int, stop: int, replacement: str, encode: Encoder
    ) -> tuple[str, int]:
        """Replace `text[start:stop]` and return the new text and the number of characters re-encoded."""
        first, first_start = self.locate(max(start - 1, 0))
        last, last_start = self.locate(max(min(stop, len(text) - 1), 0))
        region = (
            text[first_start:start]
            + replacement
            + text[stop : last_start + self.chars[last]]
        )
        for sums, leaves in zip(
            (self.chars, self.tokens), _measure_segments(region, encode)
        ):
            _replace_leaves(sums, first, last, leaves)
        return text[:start] + replacement + text[stop:], len(region)


def count_tokens(docs: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """Add `n_tokens`, the token count of each row's full `text`, and the segment `tree` needed for later edits.

    Existing columns with these names are overwritten. Null or empty text has 0 tokens. Rows are processed
    independently, so duplicates are kept and other columns have no effect. Empty input produces empty output.
    """
    count_fn = partial(_count, resolve_tokenizer_path(ranks_path, DEFAULT_RANKS))
    return expand_struct(
        docs,
        batches.text_udf(docs.sparkSession, count_fn, _TREE_SCHEMA)(text_or_empty()),
    )


def apply_edits(counted: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """Apply each row's `edits` to its `text`, and update the `tree` and `n_tokens` columns from `count_tokens`.

    `edits` is an array of (`start`, `stop`, `replacement`) with zero-based code point offsets. Edits are applied
    sequentially, each to the previous result, so they may be adjacent or overlap. Out-of-range offsets are clamped.
    A null `stop`, or one before `start`, inserts; a null `replacement` deletes; a null array, edit or `start` is a
    no-op. A tree that is null or doesn't match the text's length is rebuilt. `reencoded_chars` reports the number
    of characters re-encoded.
    """
    edit_fn = partial(
        _apply_edits_batch, resolve_tokenizer_path(ranks_path, DEFAULT_RANKS)
    )
    input_struct = F.struct(text_or_empty().alias("text"), "tree", "edits")
    return_schema = f"text string, {_TREE_SCHEMA}, reencoded_chars long"
    return expand_struct(
        counted,
        batches.text_udf(counted.sparkSession, edit_fn, return_schema)(input_struct),
    )


def split_segments(text: str) -> list[str]:
    """Split a text at pre-token boundaries into the shortest possible segments of at least `SEGMENT_CHARS`."""
    segments, start = [], 0
    while boundary := _SEGMENT_BOUNDARY.search(
        text, start + SEGMENT_CHARS - 1, len(text) - SEGMENT_CHARS + 1
    ):
        segments.append(text[start : boundary.end()])
        start = boundary.end()
    return [*segments, text[start:]]


def _measure_segments(text: str, encode: Encoder) -> tuple[list[int], list[int]]:
    segments = split_segments(text)
    return list(map(len, segments)), [len(encode(segment)) for segment in segments]


def _build_sum_tree(leaves: list[int]) -> list[int]:
    first_leaf = 1 << (len(leaves) - 1).bit_length()
    sums = [0] * first_leaf + leaves + [0] * (first_leaf - len(leaves))
    _update_ancestors(sums, first_leaf, len(sums) - 1)
    return sums


def _update_ancestors(sums: list[int], first: int, last: int) -> None:
    """Update the ancestors of the nodes from `first` to `last`."""
    while first > 1:
        first, last = first // 2, last // 2
        for node in range(first, last + 1):
            sums[node] = sums[2 * node] + sums[2 * node + 1]


def _replace_leaves(sums: list[int], first: int, last: int, leaves: list[int]) -> None:
    """Replace a range of leaves, padding with zeros. If they don't fit, rebuild the tree from the non-zero counts."""
    padding = last + 1 - first - len(leaves)
    if padding >= 0:
        sums[first : last + 1] = leaves + [0] * padding
        _update_ancestors(sums, first, last)
    else:
        sums[:] = _build_sum_tree(
            [
                leaf
                for leaf in sums[len(sums) // 2 : first] + leaves + sums[last + 1 :]
                if leaf
            ]
        )


def _count(ranks_path: str, texts: pa.Array) -> pa.StructArray:
    encode = load_tokenizer(ranks_path).encode
    return batches.to_struct(
        **_trees_to_columns(
            [SegmentTree.of(text, encode) for text in texts.to_pylist()]
        )
    )


def _apply_edits_batch(ranks_path: str, rows: pa.StructArray) -> pa.StructArray:
    encode = load_tokenizer(ranks_path).encode
    texts, trees, costs = [], [], []
    for row in rows.to_pylist():
        text = row["text"]
        tree = row["tree"] and SegmentTree(**row["tree"])
        cost = 0
        if not tree or tree.chars[1] != len(text):
            tree = SegmentTree.of(text, encode)
            cost = len(text)
        for edit in row["edits"] or []:
            if edit and edit["start"] is not None:
                start = min(max(edit["start"], 0), len(text))
                stop = min(max(edit["stop"] or 0, start), len(text))
                text, n_reencoded = tree.edit(
                    text, start, stop, edit["replacement"] or "", encode
                )
                cost += n_reencoded
        texts.append(text)
        trees.append(tree)
        costs.append(cost)
    return batches.to_struct(
        text=pa.array(texts),
        **_trees_to_columns(trees),
        reencoded_chars=np.array(costs, np.int64),
    )


def _trees_to_columns(trees: list[SegmentTree]) -> dict[str, pa.Array]:
    sums_type = pa.list_(pa.int32())
    return {
        "tree": pa.array(
            map(vars, trees), pa.struct([("chars", sums_type), ("tokens", sums_type)])
        ),
        "n_tokens": pa.array([tree.tokens[1] for tree in trees], pa.int64()),
    }

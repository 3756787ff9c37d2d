"""Utilities for processing Arrow batches of text within a task, in slices of bounded size.

A ragged array is stored as a flat array plus `offsets`: segment `i` is `flat[offsets[i]:offsets[i + 1]]`.
"""

from collections.abc import Callable, Iterator
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from xxhash import xxh3_64_intdigest

from windsift.llm.runtime import ship_package

# Intermediate arrays use tens of bytes of memory per byte of text.
SLICE_BYTES = 4 << 20

BatchStream = Iterator[pa.RecordBatch]


def text_udf(
    spark: SparkSession, function: Callable[[pa.Array], pa.Array], returns: str
) -> Callable[[Column], Column]:
    """Build an Arrow UDF that applies `function` to slices of non-null strings, lists, or structs with a `text`."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            values = batch.field("text") if pa.types.is_struct(batch.type) else batch
            sizes = (
                pc.list_value_length(values)
                if pa.types.is_list(values.type)
                else pc.binary_length(values)
            )
            for row_slice in slices_by_size(sizes.to_numpy()):
                yield function(batch[row_slice])
        release_memory()

    ship_package(spark)
    # Mark as nondeterministic, or Spark would push down a filter on the result and evaluate the UDF twice.
    return F.arrow_udf(apply, returns).asNondeterministic()


def map_slices(
    rows: DataFrame, function: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    """Apply `function` to size-bounded slices of `rows`, which must have a non-null `text` column."""
    return map_stream(rows, lambda stream: map(function, text_slices(stream)), schema)


def map_stream(
    rows: DataFrame,
    function: Callable[[BatchStream], BatchStream],
    schema: StructType | str,
) -> DataFrame:
    """Apply `function` to each partition's stream of record batches."""

    def apply(stream: BatchStream) -> BatchStream:
        yield from function(stream)
        release_memory()

    ship_package(rows.sparkSession)
    return rows.mapInArrow(apply, schema)


def text_slices(stream: BatchStream) -> BatchStream:
    """Split batches into slices bounded by the size of their non-null `text` column."""
    for batch in stream:
        for row_slice in slices_by_size(pc.binary_length(batch["text"]).to_numpy()):
            yield batch[row_slice]


def group_consecutive(
    stream: BatchStream, key: str
) -> Iterator[tuple[int, BatchStream]]:
    """Group consecutive rows by a numeric column into (value, batches) pairs, without buffering a whole group."""

    def split_on_key_change() -> BatchStream:
        for batch in stream:
            starts = np.flatnonzero(run_start_mask(batch[key].to_numpy())).tolist()
            yield from (
                batch[start:stop] for start, stop in pairwise([*starts, len(batch)])
            )

    return groupby(split_on_key_change(), lambda batch: batch[key][0].as_py())


def iter_rows(stream: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Yield the rows of a batch stream as dictionaries, converting them in small chunks."""
    for batch in stream:
        for start in range(0, len(batch), 256):
            yield from batch[start : start + 256].to_pylist()


def rows_to_batches(
    rows: Iterator[dict], schema: pa.Schema, size_of: Callable[[dict], int]
) -> Iterator[pa.RecordBatch]:
    """Convert dictionaries to record batches of bounded size."""
    buffer, buffered_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += size_of(row) + 256
        if buffered_bytes >= SLICE_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, schema)


def slices_by_size(sizes: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive slices whose total size is at most `limit`. An oversized item gets its own slice."""
    offsets = sizes_to_bounds(sizes)
    start = 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to offsets (a prefix sum starting at 0)."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, dtype=np.int64, out=offsets[1:])
    return offsets


def segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element of the flat array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values in each segment."""
    return np.diff(sizes_to_bounds(values)[offsets])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask of the elements that start a run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat bytes and offsets of a non-null string or binary array."""
    texts = texts.cast(pa.large_binary())
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_bytes(flat: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array in which each value holds the raw bytes of one segment."""
    offset_buffer = pa.py_buffer(offsets.astype(np.int64) * flat.itemsize)
    return pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, [None, offset_buffer, pa.py_buffer(flat)]
    )


def translate(texts: pa.Array, table: bytes) -> pa.Array:
    """Replace ASCII characters in non-null strings using a `bytes.maketrans` table."""
    data, offsets = to_bytes(texts)
    return from_bytes(
        np.frombuffer(data.tobytes().translate(table), np.uint8), offsets
    ).view(pa.large_string())


def to_lists(flat: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array with one list per segment."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), flat)


def from_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and offsets of a numeric Arrow list array."""
    return lists.flatten().to_numpy(), sizes_to_bounds(
        pc.list_value_length(lists).to_numpy()
    )


def to_struct(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Combine equal-length arrays into a struct array."""
    return pa.RecordBatch.from_pydict(fields).to_struct_array()


def decode_codes(table: pa.Array, codes: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Look up each code in `table` and concatenate the resulting binary values per segment."""
    data, byte_offsets = to_bytes(table.take(codes))
    return from_bytes(data, byte_offsets[offsets])


class Words(NamedTuple):
    """Dictionary-encoded words of a batch of texts, so that each distinct word is processed only once."""

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def encode(cls, words: pa.Array, offsets: np.ndarray) -> "Words":
        """Dictionary-encode a flat array of words."""
        encoded = words.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    @classmethod
    def split(cls, texts: pa.Array) -> "Words":
        """Split texts on ASCII whitespace, dropping empty tokens."""
        tokens = pc.ascii_split_whitespace(texts)
        distinct, codes, offsets = cls.encode(
            tokens.flatten(), sizes_to_bounds(pc.list_value_length(tokens).to_numpy())
        )
        non_empty = codes != pc.index(distinct, "").as_py()
        return cls(
            distinct,
            codes[non_empty],
            offsets - np.searchsorted(np.flatnonzero(~non_empty), offsets),
        )

    def hashes(self) -> np.ndarray:
        """Return the 64-bit hash of every word occurrence, in text order."""
        vocabulary = self.distinct.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(
            map(xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
        )[self.codes]


def release_memory() -> None:
    """Release unused Arrow memory. Python workers outlive their tasks and would otherwise stay at peak usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()

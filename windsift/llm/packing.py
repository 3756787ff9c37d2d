"""Pack tokenised documents into training sequences using first-fit decreasing bin packing.

Documents are randomly partitioned into groups of bounded size, and each group is packed independently. A tournament
tree over the sequences' remaining capacity finds the first fit in logarithmic time.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windsift.llm import batches
from windsift.llm.expressions import text_or_empty, unique_column_name
from windsift.llm.runtime import (
    join_skewed_lookup,
    store,
    task_count,
    resolve_tokenizer_path,
)
from windsift.llm.word_tokenizer import WordTokenizer, borrowed_tokenizer

SEQUENCE_TOKENS = 4096
END_ID = 2
# Each group leaves about half a sequence unused.
GROUP_SEQUENCES = 512

_BYTES_PER_TASK = 32 << 20


class TournamentTree:
    """Tracks the remaining capacity of each bin. Node `n` holds the maximum of nodes `2n` and `2n + 1`."""

    def __init__(self, num_bins: int, capacity: int) -> None:
        self._capacity = capacity
        self._first_leaf = 1 << (num_bins - 1).bit_length()
        self._room = [capacity] * (2 * self._first_leaf)

    def place(self, length: int) -> tuple[int, int]:
        """Add an item to the first bin it fits in and return the bin index and the item's offset in that bin."""
        remaining, node = self._room, 1
        if length > remaining[node]:
            raise ValueError(f"No sequence has room for {length} tokens")
        while node < self._first_leaf:
            node = 2 * node + (remaining[2 * node] < length)
        placement = node - self._first_leaf, self._capacity - remaining[node]
        remaining[node] -= length
        while node := node // 2:
            remaining[node] = max(remaining[2 * node], remaining[2 * node + 1])
        return placement


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = END_ID,
) -> DataFrame:
    """Tokenise each `text`, append `end_id`, and split the result into chunks of `capacity` tokens plus a remainder.

    Each chunk has `doc_id`, `start` (its token offset in the document), `length`, `doc_tokens` and `ids` (packed
    little-endian 32-bit integers). A null or empty text yields only the end id. Every row is tokenised, including
    duplicates and rows with a null id. Other columns are not read. Empty input returns an empty DataFrame.
    """
    chunk_fn = partial(
        _chunk_partition,
        resolve_tokenizer_path(tokenizer_path, "word_bpe_49k.json"),
        capacity,
        end_id,
    )
    texts = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    return batches.map_stream(
        texts,
        chunk_fn,
        "doc_id long, start long, length long, doc_tokens long, ids binary",
    )


def pack(
    chunks: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    group_sequences: int = GROUP_SEQUENCES,
    seed: int = 0,
) -> DataFrame:
    """Assign each chunk (`doc_id`, `start`, `length`) a `sequence_id` and an `offset`, with no gaps from offset 0.

    Existing columns with these names are replaced, and all others are passed through. Each group holds about
    `group_sequences` sequences' worth of tokens. Group assignment and the order of equal-length chunks depend only on
    row content and `seed`. The exception is a row that occurs more than `group_sequences` times, which is salted by
    input position so that its duplicates don't skew one group. Sequence ids are not consecutive. Raises ValueError
    if any chunk's length is null or outside the range 1 to `capacity`.
    """
    chunks = chunks.drop("sequence_id", "offset")
    schema = chunks.withColumns(
        dict.fromkeys(["sequence_id", "offset"], F.lit(None).cast("long"))
    ).schema
    hash_col, row_id_col, count_col, group_col = (
        unique_column_name(chunks, name)
        for name in ("_draw", "_place", "_copies", "_group")
    )
    hashed = chunks.withColumns(
        {
            hash_col: F.xxhash64(F.lit(seed), "*"),
            row_id_col: F.monotonically_increasing_id(),
        }
    )
    chunks = store(hashed, "pieces")
    is_valid_length = F.coalesce(F.col("length").between(1, capacity), F.lit(False))
    total_tokens, invalid_count = chunks.agg(
        F.sum("length"), F.count_if(~is_valid_length)
    ).first()
    if invalid_count:
        raise ValueError(f"{invalid_count} pieces have no length from 1 to {capacity}")
    num_groups = -(-(total_tokens or 1) // (capacity * group_sequences))

    hot_keys = (
        chunks.groupBy(hash_col)
        .agg(F.count("*").alias(count_col))
        .filter(F.col(count_col) > group_sequences)
    )
    salted_hash = F.when(F.isnull(count_col), F.col(hash_col)).otherwise(
        F.xxhash64(hash_col, row_id_col)
    )
    assigned = join_skewed_lookup(
        chunks, hot_keys, hash_col, "left", spread=row_id_col, counted=count_col
    )
    assigned = assigned.withColumn(
        group_col, F.pmod(salted_hash, F.lit(num_groups))
    ).drop(row_id_col, count_col)

    def pack_group(batch: pa.RecordBatch) -> pa.RecordBatch:
        batch = batch.sort_by([("length", "descending"), (hash_col, "ascending")])
        tree = TournamentTree(len(batch), capacity)
        bins, offsets = np.array(
            [tree.place(length) for length in batch["length"].to_pylist()]
        ).T
        sequence_ids = bins * num_groups + batch[group_col].to_numpy()
        packed = batch.drop_columns([hash_col, group_col])
        return packed.append_column(
            "sequence_id", pa.array(sequence_ids)
        ).append_column("offset", pa.array(offsets))

    def pack_groups(stream: batches.BatchStream) -> batches.BatchStream:
        return (
            pack_group(pa.concat_batches(group_batches))
            for _, group_batches in batches.group_consecutive(stream, group_col)
        )

    partitioned = assigned.repartitionById(
        min(num_groups, task_count(chunks, _BYTES_PER_TASK)),
        F.col(group_col).cast("int"),
    )
    return batches.map_stream(
        partitioned.sortWithinPartitions(group_col), pack_groups, schema
    )


def assemble_sequences(
    packed_chunks: DataFrame, capacity: int = SEQUENCE_TOKENS, pad_id: int = 0
) -> DataFrame:
    """Aggregate packed chunks into one row per `sequence_id` with `input_ids`, `n_tokens`, `doc_ids` and `offsets`.

    `input_ids` is padded to `capacity` unless the sequence length is a power of two. Null document ids are preserved
    and other columns are not read. Empty input returns an empty DataFrame.
    """
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    sequences = packed_chunks.groupBy("sequence_id").agg(
        parts, F.sum("length").alias("n_tokens")
    )
    concatenated_ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    pad_udf = batches.text_udf(
        packed_chunks.sparkSession,
        partial(_pad_sequences, capacity, pad_id),
        "array<int>",
    )
    return sequences.select(
        "sequence_id",
        pad_udf(concatenated_ids).alias("input_ids"),
        "n_tokens",
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.offset").alias("offsets"),
    )


def _chunk_partition(
    tokenizer_path: str, capacity: int, end_id: int, stream: batches.BatchStream
) -> batches.BatchStream:
    with borrowed_tokenizer(tokenizer_path) as tokenizer:
        yield from (
            _chunk_batch(tokenizer, capacity, end_id, docs)
            for docs in batches.text_slices(stream)
        )


def _chunk_batch(
    tokenizer: WordTokenizer, capacity: int, end_id: int, docs: pa.RecordBatch
) -> pa.RecordBatch:
    data, byte_bounds = batches.to_bytes(tokenizer.encode(docs["text"]))
    ids = np.insert(data.view("<u4"), byte_bounds[1:] // 4, end_id)
    doc_tokens = np.diff(byte_bounds) // 4 + 1
    chunk_bounds = batches.sizes_to_bounds(-(-doc_tokens // capacity))
    doc_indices = batches.segment_ids(chunk_bounds)
    starts = (np.arange(len(doc_indices)) - chunk_bounds[doc_indices]) * capacity
    lengths = np.minimum(doc_tokens[doc_indices] - starts, capacity)
    return pa.record_batch(
        {
            "doc_id": docs["doc_id"].take(doc_indices),
            "start": starts,
            "length": lengths,
            "doc_tokens": doc_tokens[doc_indices],
            "ids": batches.from_bytes(ids, batches.sizes_to_bounds(lengths)).cast(
                pa.binary()
            ),
        }
    )


def _pad_sequences(capacity: int, pad_id: int, sequences: pa.Array) -> pa.Array:
    data, byte_bounds = batches.to_bytes(sequences)
    lengths = np.diff(byte_bounds) // 4
    padded_lengths = np.where(lengths & (lengths - 1), capacity, lengths)
    ids = np.insert(
        data.view("<i4"),
        np.repeat(byte_bounds[1:] // 4, padded_lengths - lengths),
        pad_id,
    )
    return batches.to_lists(ids, batches.sizes_to_bounds(padded_lengths))

"""Compute exact counts of the frequent phrases (n-grams) in a corpus without keeping a counter for every rare one.

1. Texts are grouped into *blocks* of bounded size. Each block pre-aggregates its phrase counts by hash, so even the
   most common phrase is shuffled only once per block. These counts are distributed across hash *partitions*.
2. Each partition merges its counts into a Misra-Gries summary. The capacity exceeds the partition's total count divided
   by the threshold, so every frequent phrase is retained. The partition then emits each block's candidate hashes.
3. A second pass over the blocks counts the phrases with candidate hashes by their actual words.

A hash collision can only add a rare phrase to the second pass, so the counts are exact. Nothing is broadcast or
collected, because the number of frequent phrases grows with the corpus.
"""

from collections.abc import Iterator
from functools import partial
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from windsift.llm import batches, misra_gries
from windsift.llm.batches import BatchStream
from windsift.llm.expressions import text_or_empty
from windsift.llm.runtime import store, store_result, task_count

# Phrases never span these punctuation marks and line breaks.
PHRASE_DELIMITERS = ".,;:!?\n\x0b\x0c\r"
UNKNOWN_LANGUAGE = "und"
# Counting a block uses about 30 times its size in memory.
BLOCK_BYTES = 4 << 20

_NORMALIZATION_TABLE = bytes.maketrans(
    (ascii_uppercase + PHRASE_DELIMITERS).encode(),
    (ascii_lowercase + "\n" * len(PHRASE_DELIMITERS)).encode(),
)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_GOLDEN_RATIO = (5**0.5 - 1) / 2
_INPUT_BYTES_PER_PARTITION = 8 << 20
# With twice the minimum capacity, every candidate hash occurs at least `min_count / 2` times.
_CAPACITY_FACTOR = 2
# Each partition makes three passes over its rows: sum the counts, merge the summaries, and emit the candidates.
_WEIGH, _MERGE, _ANSWER = _READINGS = range(3)


def frequent_phrases(
    docs: DataFrame, min_count: int, max_words: int, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return, per `lang`, every `phrase` of up to `max_words` words whose `count` is at least `min_count`.

    Texts are ASCII-lowercased and split into segments on `PHRASE_DELIMITERS`, then into words on spaces and tabs. A
    phrase is a sequence of consecutive words in one segment, joined by spaces. Overlapping occurrences are counted. The
    empty phrase holds the total word count. The result is computed eagerly and does not depend on `block_bytes`.
    """
    if min_count < 1 or max_words < 1 or block_bytes < 1:
        raise ValueError("min_count, max_words and block_bytes must be positive")
    partitions = task_count(docs, _INPUT_BYTES_PER_PARTITION)

    def count_phrases() -> DataFrame:
        blocks = store(_split_into_blocks(docs, block_bytes), "blocks")
        candidates = store(
            _candidate_keys(blocks, partitions, min_count, max_words), "survivors"
        )
        combined = blocks.unionByName(candidates, allowMissingColumns=True)
        combined = combined.repartitionById(
            partitions, _round_robin_partition(partitions)
        ).sortWithinPartitions("block")
        counts = batches.map_stream(
            combined,
            partial(_count_candidate_phrases, max_words),
            "lang string, phrase string, count long",
        )
        return (
            counts.groupBy("lang", "phrase")
            .agg(F.sum("count").alias("count"))
            .filter(F.col("count") >= min_count)
        )

    return store_result(docs.sparkSession, count_phrases, "phrases")


class _Block(NamedTuple):
    """A tokenized block of texts, with each word's language, hash and distance to the end of its segment (`room`)."""

    words: batches.Words
    langs: batches.Words
    hashes: np.ndarray
    room: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch) -> "_Block":
        segments = pc.split_pattern(
            batches.translate(batch["text"], _NORMALIZATION_TABLE), "\n"
        )
        words = batches.Words.split(segments.flatten())
        segment_ids = batches.segment_ids(words.bounds)
        langs = batches.Words.encode(
            batch["lang"].take(pc.list_parent_indices(segments)), words.bounds
        )
        remaining_words = words.bounds[segment_ids + 1] - np.arange(len(segment_ids))
        return cls(
            words,
            langs._replace(codes=langs.codes[segment_ids]),
            words.hashes(),
            remaining_words,
        )

    def extend(
        self, starts: np.ndarray, hashes: np.ndarray, size: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Extend phrases by one word to `size` words. Return the starts and hashes of those that fit their segment."""
        fits_segment = self.room[starts] >= size
        starts = starts[fits_segment]
        hashes = (
            hashes[fits_segment] + self.hashes[starts + size - 1]
        ) * _HASH_MULTIPLIER
        return starts, hashes ^ hashes >> np.uint64(29)

    def spell(
        self, starts: np.ndarray, size: int, counts: np.ndarray
    ) -> pa.RecordBatch:
        """Decode the `size`-word phrases at `starts` into a batch of `lang`, `phrase` and `count`."""
        words = self.words.distinct.take(
            self.words.codes[np.add.outer(starts, np.arange(size)).ravel()]
        )
        phrases = pc.binary_join(
            batches.to_lists(
                words.cast(pa.string()), size * np.arange(len(starts) + 1)
            ),
            " ",
        )
        langs = self.langs.distinct.take(self.langs.codes[starts])
        return pa.record_batch({"lang": langs, "phrase": phrases, "count": counts})


def _split_into_blocks(docs: DataFrame, block_bytes: int) -> DataFrame:
    text = text_or_empty()
    chunks = F.when(
        F.octet_length("text") > block_bytes, F.split(text, f"[{PHRASE_DELIMITERS}]")
    ).otherwise(F.array(text))
    lang = F.coalesce(
        F.make_valid_utf8(F.col("lang").cast("string")), F.lit(UNKNOWN_LANGUAGE)
    )
    texts = docs.select(lang.alias("lang"), F.explode(chunks).alias("text"))
    return batches.map_stream(
        texts,
        partial(_assign_block_ids, block_bytes),
        "lang string, text string, block long",
    )


def _assign_block_ids(block_bytes: int, stream: BatchStream) -> BatchStream:
    first_block_id = TaskContext.get().partitionId() << 32
    bytes_seen = 0
    for batch in stream:
        offsets = bytes_seen + batches.sizes_to_bounds(
            pc.binary_length(batch["text"]).to_numpy() + 1
        )
        bytes_seen = offsets[-1]
        yield batch.append_column(
            "block", pa.array(first_block_id + offsets[:-1] // block_bytes)
        )


def _round_robin_partition(partitions: int) -> Column:
    """Assign each source partition's blocks round-robin from a staggered start. There are too few to hash evenly."""
    start = F.floor(F.shiftright("block", 32) * _GOLDEN_RATIO * partitions)
    return ((start + F.col("block").bitwiseAND(0xFFFFFFFF)) % partitions).cast("int")


def _candidate_keys(
    blocks: DataFrame, partitions: int, min_count: int, max_words: int
) -> DataFrame:
    """Return, per `block` and hash partition, the 32-bit `keys` of the block's phrases that may be frequent."""
    schema = "partition long, block long, mass long, keys binary, repeats binary"
    hash_counts = batches.map_stream(
        blocks, partial(_count_hashes, partitions, max_words), schema
    )
    pass_id = F.col("reading")
    replicated = (
        hash_counts.repartitionById(partitions, F.col("partition").cast("int"))
        .withColumn("reading", F.explode(F.lit(list(_READINGS))))
        .withColumn("keys", F.when(pass_id != _WEIGH, F.col("keys")))
        .withColumn("repeats", F.when(pass_id == _MERGE, F.col("repeats")))
        .sortWithinPartitions("partition", "reading")
    )
    return batches.map_stream(
        replicated, partial(_filter_candidates, min_count), "block long, keys binary"
    )


def _count_hashes(partitions: int, max_words: int, stream: BatchStream) -> BatchStream:
    """Yield a row per block and hash partition with its distinct `keys` and `repeats`: packed (key, count - 1) pairs."""
    for block_id, block_batches in batches.group_consecutive(stream, "block"):
        block = _Block.of(pa.concat_batches(block_batches))
        starts = np.arange(len(block.room))
        hashes = block.langs.hashes()
        keys = []
        for size in range(1, max_words + 1):
            starts, hashes = block.extend(starts, hashes, size)
            keys.append(hashes % np.uint64(partitions << 32))
        keys, counts = np.unique(
            np.concatenate(keys).view(np.int64), return_counts=True
        )
        offsets = np.append(
            np.flatnonzero(batches.run_start_mask(keys >> 32)), len(keys)
        )
        repeated_indices = np.flatnonzero(counts > 1)
        repeats = keys[repeated_indices] << 32 | counts[repeated_indices] - 1
        yield pa.record_batch(
            {
                "partition": keys[offsets[:-1]] >> 32,
                "block": np.full(len(offsets) - 1, block_id),
                "mass": batches.segment_sums(counts, offsets),
                "keys": batches.from_bytes(keys.astype(np.uint32), offsets).cast(
                    pa.binary()
                ),
                "repeats": batches.from_bytes(
                    repeats, np.searchsorted(repeated_indices, offsets)
                ).cast(pa.binary()),
            }
        )


def _filter_candidates(min_count: int, stream: BatchStream) -> BatchStream:
    for _, partition_batches in batches.group_consecutive(stream, "partition"):
        passes = (
            pass_batches
            for _, pass_batches in batches.group_consecutive(
                partition_batches, "reading"
            )
        )
        total_count = sum(pc.sum(batch["mass"]).as_py() for batch in next(passes))
        summary = misra_gries.merge(
            _decode_summaries(next(passes)),
            _CAPACITY_FACTOR * total_count // min_count + 1,
        )
        candidates = pa.array(summary.may_reach(min_count))
        for batch in next(passes):
            keys, offsets = _unpack_keys(batch["keys"])
            matches = _matching_indices(keys, candidates)
            matched_keys = batches.from_bytes(
                keys[matches], np.searchsorted(matches, offsets)
            ).cast(pa.binary())
            result = pa.record_batch({"block": batch["block"], "keys": matched_keys})
            yield result.filter(pc.not_equal(matched_keys, b""))


def _decode_summaries(stream: BatchStream) -> Iterator[misra_gries.Summary]:
    for batch in stream:
        keys = _unpack_keys(batch["keys"])[0]
        repeats = batches.to_bytes(batch["repeats"])[0].view(np.int64)
        yield misra_gries.Summary(
            (repeats >> 32).astype(np.uint32), repeats & 0xFFFFFFFF
        )
        yield misra_gries.Summary(keys, np.ones(len(keys), np.int64))


def _count_candidate_phrases(max_words: int, stream: BatchStream) -> BatchStream:
    """Count each block's candidate phrases. Prefixes of a frequent phrase are frequent, so only extend candidates."""
    for _, rows in batches.group_consecutive(stream, "block"):
        rows = pa.concat_batches(rows)
        block = _Block.of(rows.filter(rows["text"].is_valid()))
        candidates = _unpack_keys(rows["keys"].drop_null())[0]
        starts = np.arange(len(block.room))
        hashes = block.langs.hashes()
        # Two start positions share a code if they have the same language and the same words so far.
        codes = block.langs.codes.astype(np.int64)
        for size in range(max_words + 1):
            if size:
                starts, hashes = block.extend(starts, hashes, size)
                matches = _matching_indices(
                    hashes.astype(np.uint32), pa.array(candidates)
                )
                starts, hashes = starts[matches], hashes[matches]
                codes[starts] = (
                    codes[starts] << 32 | block.words.codes[starts + size - 1]
                )
            codes[starts] = phrase_ids = (
                pa.array(codes[starts]).dictionary_encode().indices.to_numpy()
            )
            counts = np.bincount(phrase_ids)
            representative_starts = np.empty(len(counts), np.int64)
            representative_starts[phrase_ids] = starts
            yield block.spell(representative_starts, size, counts)


def _unpack_keys(packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, byte_offsets = batches.to_bytes(packed)
    return data.view(np.uint32), byte_offsets // 4


def _matching_indices(keys: np.ndarray, candidates: pa.Array) -> np.ndarray:
    """Return the indices of the `keys` that appear in `candidates`."""
    return np.flatnonzero(pc.is_in(keys, candidates).to_numpy(zero_copy_only=False))

"""Remove repeated substrings from a corpus by sorting its suffixes one bucket at a time.

A substring of `length` bytes repeats if and only if two suffixes share it as a prefix, which makes them adjacent in a
suffix array. No task ever holds the full array. Suffixes are partitioned into buckets by an anchor within their first
`length` bytes, so matching suffixes land in the same bucket. Consecutive suffixes usually share an anchor and are
shuffled together as one text *fragment*. Tasks then sort blocks of buckets with a difference cover (see
`difference_cover`).

Three optimizations keep the sort small without losing matches:

- A bucket with a single fragment has nothing to compare, so its text is never fetched.
- Identical fragments are counted before the shuffle and sorted only once.
- Oversized buckets, such as those holding the many contexts of a licence text, are repartitioned by a longer anchor.
  The final anchor is the whole substring, at which point all fragments in a bucket are identical.

Fragment equality uses 128-bit digests; all other comparisons use the raw bytes.

Word-level passages are found by running the same search over words encoded as symbols (see `word_symbols`).
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from windsift.llm import batches, word_symbols
from windsift.llm.difference_cover import BlockwiseSorter
from windsift.llm.expressions import (
    row_key,
    text_or_empty,
    unique_column_name,
    expand_struct,
)
from windsift.llm.minimizers import find_anchor_runs
from windsift.llm.runtime import (
    join_skewed_lookup,
    split_by_bloom_filter,
    store,
    store_result,
)

REPEAT_BYTES = 400
PASSAGE_WORDS = 51
BUCKET_FRAGMENTS = 256
# Sorting a block takes about forty times its size in memory.
BLOCK_BYTES = 1 << 20

_RANGES_TYPE = "array<struct<start: long, stop: long>>"
_REMOVAL_SCHEMA = f"spans {_RANGES_TYPE}, passages {_RANGES_TYPE}, n_bytes long, n_removed long, kept binary"
_SPANS_ARROW_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))

_Encoder = Callable[[pa.Array], pa.Array] | None


def remove_repeated_substrings(
    docs: DataFrame,
    length: int = REPEAT_BYTES,
    whole_characters: bool = False,
    bucket_fragments: int = BUCKET_FRAGMENTS,
    words: int | None = None,
    keep_passages: bool = False,
) -> DataFrame:
    """Remove every byte of `text` covered by a `length`-byte substring that occurs more than once in the corpus.

    All occurrences are removed, within or across documents, overlapping or not; a match never spans two documents.
    Each row of `docs` (`doc_id`, `text`) is returned with these columns, which overwrite any of the same name:
    `spans`, the maximal removed byte ranges; `n_bytes`; `n_removed`; and `kept`, the remaining bytes.
    With `whole_characters`, spans are expanded to character boundaries, so `kept` is valid UTF-8.
    With `words`, `passages` holds the maximal byte ranges covered by repeated passages of that many words, regardless
    of byte length or whitespace. These are removed too, unless `keep_passages` is set, which only reports them.

    Null text is treated as empty. Texts too short to match are unchanged. Long texts are searched in full and need
    about twenty times their size in task memory. Duplicate rows count as repeats of each other. IDs may be null or
    non-unique. Empty input gives empty output.
    Buckets with more than `bucket_fragments` distinct fragments are split; this setting does not affect the result.
    """
    if length < 1 or bucket_fragments < 1:
        raise ValueError("length and bucket_fragments must be positive")
    if words is not None and words < 2:
        raise ValueError("words must be at least 2")
    text = text_or_empty().cast("binary").alias("text")
    key_col, ranges_col, passages_col = (
        unique_column_name(docs, name) for name in ("_key", "_ranges", "_passages")
    )

    def find_repeats(
        output_col: str, size: int, width: int = 1, encode: _Encoder = None
    ) -> DataFrame:
        pieces = docs.select(row_key().alias("piece"), text)
        anchor_lengths = sorted({(size + 1) // 2, size - size // 16, size})
        matches = _find_repeated_windows(
            pieces, size, anchor_lengths, bucket_fragments, width, encode
        )
        return matches.groupBy(F.col("piece").alias(key_col)).agg(
            F.collect_set(F.struct("start", "windows")).alias(output_col)
        )

    repeats = store_result(
        docs.sparkSession, partial(find_repeats, ranges_col, length), "repeats"
    )
    fields = [text, F.col(ranges_col).alias("ranges")]
    if words:
        symbol_args = (
            word_symbols.passage_length(words),
            word_symbols.SYMBOL_BYTES,
            word_symbols.encode,
        )
        word_repeats = store_result(
            docs.sparkSession,
            partial(find_repeats, passages_col, *symbol_args),
            "passages",
        )
        repeats = store(repeats.join(word_repeats, key_col, "full"), "repeats")
        fields.append(F.col(passages_col).alias("passages"))
    remove_fn = partial(_remove_spans, length, words, keep_passages, whole_characters)
    remove_udf = batches.text_udf(docs.sparkSession, remove_fn, _REMOVAL_SCHEMA)
    candidates, unmatched = split_by_bloom_filter(
        docs.withColumn(key_col, row_key()), repeats, key_col
    )
    joined = candidates.join(repeats.hint("merge"), key_col, "left").unionByName(
        unmatched, allowMissingColumns=True
    )
    return expand_struct(joined, remove_udf(F.struct(*fields))).drop(
        key_col, ranges_col, passages_col
    )


def _find_repeated_windows(
    pieces: DataFrame,
    length: int,
    anchor_lengths: Sequence[int],
    max_fragments: int,
    width: int,
    encode: _Encoder = None,
) -> DataFrame:
    """Return the position ranges (`piece`, `start`, `windows`) at which repeated substrings start in (`piece`, `text`).

    Positions and lengths are measured in symbols of `width` bytes, after applying `encode` to the text if given.
    """
    schema = f"piece {pieces.schema['piece'].dataType.simpleString()}, start long, windows long, bucket long"
    assign_buckets = partial(_deal, length, anchor_lengths[0], width, encode)
    runs = store(
        batches.map_slices(pieces, assign_buckets, f"{schema}, fragment binary"), "runs"
    )
    shared_buckets = runs.groupBy("bucket").count().filter("count > 1")
    runs = store(
        join_skewed_lookup(
            runs, shared_buckets, "bucket", "left_semi", spread="piece", counted="count"
        ),
        "runs",
    )

    example = F.min(F.struct("piece", "start", "windows")).alias("example")
    fragments = runs.groupBy("bucket", "fragment").agg(
        F.count("*").alias("copies"), example
    )
    fragments = store(
        fragments.select("bucket", "fragment", "copies", "example.*"), "fragments"
    )
    duplicates = fragments.filter("copies > 1").select(
        "fragment", F.lit(0).alias("start"), "windows"
    )

    colliding = _fetch_colliding_fragments(fragments, pieces, length, width, encode)
    is_oversized = (F.col("rivals") > max_fragments) & F.lit(len(anchor_lengths) > 1)
    partitioned = (
        colliding.filter(~is_oversized)
        .drop("rivals")
        .repartition("bucket")
        .sortWithinPartitions("bucket", "fragment")
    )
    repeats = batches.map_stream(
        partitioned,
        partial(_sort_blocks, length, width),
        "fragment binary, start long, windows long",
    )
    if not colliding.filter(is_oversized).isEmpty():
        sub_pieces = colliding.filter(is_oversized).select(
            F.col("fragment").alias("piece"), "text"
        )
        sub_repeats = _find_repeated_windows(
            sub_pieces, length, anchor_lengths[1:], max_fragments, width
        )
        repeats = repeats.unionByName(
            sub_repeats.withColumnRenamed("piece", "fragment")
        )

    relative_ranges = F.collect_set(
        F.struct(F.col("start").alias("shift"), "windows")
    ).alias("within")
    joined = join_skewed_lookup(
        runs,
        duplicates.unionByName(repeats).groupBy("fragment").agg(relative_ranges),
        "fragment",
        spread="piece",
    )
    joined = joined.select("piece", "start", F.inline("within"))
    return joined.select(
        "piece", (F.col("start") + F.col("shift")).alias("start"), "windows"
    )


def _fetch_colliding_fragments(
    fragments: DataFrame, pieces: DataFrame, length: int, width: int, encode: _Encoder
) -> DataFrame:
    """Fetch the text of each fragment that shares its bucket with a different one, with the bucket size as `rivals`."""
    bucket_sizes = (
        fragments.groupBy("bucket")
        .agg(F.count("*").alias("rivals"))
        .filter("rivals > 1")
    )
    colliding = store(
        join_skewed_lookup(
            fragments, bucket_sizes, "bucket", spread="fragment", counted="rivals"
        ),
        "wanted",
    )
    pieces, _ = split_by_bloom_filter(
        pieces, colliding.select("piece").distinct(), "piece"
    )
    if encode:
        pieces = pieces.withColumn(
            "text",
            batches.text_udf(pieces.sparkSession, encode, "binary")(F.col("text")),
        )
    # A sort-merge join reads a long text only once for all of its fragments.
    joined = pieces.join(colliding.hint("merge"), "piece")
    start = width * F.col("start")
    size = width * (F.col("windows") + length - 1)
    text = F.substring("text", (start + 1).cast("int"), size.cast("int"))
    return store(
        joined.select("bucket", "fragment", "rivals", text.alias("text")), "rivals"
    )


def _deal(
    length: int,
    anchor_length: int,
    width: int,
    encode: _Encoder,
    pieces: pa.RecordBatch,
) -> pa.RecordBatch:
    """Assign suffixes to buckets, returning one row (without text) per run of suffixes in the same bucket."""
    data, bounds = batches.to_bytes(
        encode(pieces["text"]) if encode else pieces["text"]
    )
    bounds = bounds // width
    runs = find_anchor_runs(data.view(f"<u{width}"), bounds, length, anchor_length)
    raw = data.tobytes()
    starts = width * runs.start
    stops = width * (runs.start + runs.windows + length - 1)
    buckets = [
        xxh3_64_intdigest(raw[pos : pos + width * anchor_length])
        for pos in (width * runs.anchor).tolist()
    ]
    digests = [
        xxh3_128_digest(raw[start:stop])
        for start, stop in zip(starts.tolist(), stops.tolist())
    ]
    return pa.record_batch(
        {
            "piece": pieces["piece"].take(runs.text),
            "start": runs.start - bounds[runs.text],
            "windows": runs.windows,
            "bucket": np.array(buckets, np.uint64).view(np.int64),
            "fragment": pa.array(digests, pa.binary()),
        }
    )


def _sort_blocks(
    length: int, width: int, stream: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Group fragments into blocks of whole buckets and suffix-sort each block. The input must be sorted by bucket."""
    block: dict[bytes, bytes] = {}
    block_size, current_bucket = 0, None
    for batch in stream:
        for bucket, fragment, text in zip(
            batch["bucket"].to_pylist(), batch["fragment"].to_pylist(), batch["text"]
        ):
            if bucket != current_bucket and block_size >= BLOCK_BYTES:
                yield _find_repeats_in_block(block, length, width)
                block, block_size = {}, 0
            block[fragment] = text.as_py()
            block_size = block_size + len(block[fragment])
            current_bucket = bucket
    if block:
        yield _find_repeats_in_block(block, length, width)


def _find_repeats_in_block(
    block: dict[bytes, bytes], length: int, width: int
) -> pa.RecordBatch:
    """Return each fragment's ranges of suffixes that share `length` symbols with a neighbour in the suffix array."""
    texts = pa.array(block.values(), pa.binary())
    data, bounds = batches.to_bytes(texts)
    bounds = bounds // width
    fragment_ids = batches.segment_ids(
        batches.sizes_to_bounds(np.diff(bounds) - length + 1)
    )
    starts = np.arange(len(fragment_ids)) + fragment_ids * (length - 1)

    is_repeated = np.zeros(len(data) // width, bool)
    for suffixes, labels in BlockwiseSorter(
        data, width * starts, width * length
    ).buckets():
        is_repeated[suffixes // width] = np.bincount(labels)[labels] > 1

    fragment_ids = fragment_ids[is_repeated[starts]]
    starts = starts[is_repeated[starts]]
    run_starts = np.flatnonzero(
        batches.run_start_mask(starts - np.arange(len(starts)))
        | batches.run_start_mask(fragment_ids)
    )
    return pa.record_batch(
        {
            "fragment": pa.array(block.keys(), pa.binary()).take(
                fragment_ids[run_starts]
            ),
            "start": starts[run_starts] - bounds[fragment_ids[run_starts]],
            "windows": np.diff(run_starts, append=len(starts)),
        }
    )


def _remove_spans(
    length: int,
    words: int | None,
    keep_passages: bool,
    whole_characters: bool,
    docs: pa.StructArray,
) -> pa.StructArray:
    all_spans, all_passages, kept_texts = [], [], []
    word_spans = (
        _runs_to_spans(docs.field("passages"), 0) if words else [[]] * len(docs)
    )
    byte_spans = _runs_to_spans(docs.field("ranges"), length - 1)
    for text, covered, passage_starts in zip(
        docs.field("text").to_pylist(), byte_spans, word_spans
    ):
        passages = []
        if passage_starts:
            passages = _merge_spans(
                sorted(word_symbols.passage_spans(text, words, passage_starts))
            )
            covered = covered if keep_passages else sorted([*covered, *passages])
        all_passages.append(passages)
        spans = _merge_spans(
            [_expand_to_char_boundaries(text, *span) for span in covered]
            if whole_characters
            else covered
        )
        offsets = [0, *(offset for span in spans for offset in span), len(text)]
        all_spans.append(spans)
        kept_texts.append(
            b"".join(
                text[start:stop] for start, stop in zip(offsets[::2], offsets[1::2])
            )
        )
    kept = pa.array(kept_texts, pa.binary())
    n_bytes = pc.binary_length(docs.field("text")).cast(pa.int64())
    n_removed = pc.subtract(n_bytes, pc.binary_length(kept))
    spans, passages = pa.array(all_spans, _SPANS_ARROW_TYPE), pa.array(
        all_passages, _SPANS_ARROW_TYPE
    )
    return batches.to_struct(
        spans=spans, passages=passages, n_bytes=n_bytes, n_removed=n_removed, kept=kept
    )


def _runs_to_spans(
    run_lists: pa.ListArray, padding: int
) -> list[list[tuple[int, int]]]:
    """Merge each text's runs (`start`, `windows`) into maximal spans, after extending each run's end by `padding`."""
    runs = run_lists.flatten()
    bounds = batches.sizes_to_bounds(
        pc.list_value_length(run_lists).fill_null(0).to_numpy()
    )
    starts = batches.segment_ids(bounds) << 32 | runs.field("start").to_numpy()
    starts, stops = np.sort(starts), np.sort(
        starts + runs.field("windows").to_numpy() + padding
    )
    is_span_start = starts > np.append(-1, stops)[:-1]
    spans: list[list[tuple[int, int]]] = [[] for _ in range(len(run_lists))]
    for start, stop in zip(
        starts[is_span_start].tolist(), stops[np.roll(is_span_start, -1)].tolist()
    ):
        spans[start >> 32].append((start & 0xFFFFFFFF, stop & 0xFFFFFFFF))
    return spans


def _expand_to_char_boundaries(text: bytes, start: int, stop: int) -> tuple[int, int]:
    while text[start] & 0xC0 == 0x80:
        start -= 1
    while stop < len(text) and text[stop] & 0xC0 == 0x80:
        stop += 1
    return start, stop


def _merge_spans(sorted_spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for start, stop in sorted_spans:
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(stop, merged[-1][1])
        else:
            merged.append((start, stop))
    return merged

"""Build word shingle sets and identify the sets that cannot have a near duplicate."""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from windsift.llm import batches
from windsift.llm.batches import BatchStream
from windsift.llm.runtime import store, task_count

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SHARED = 0
_INPUT_BYTES_PER_BUCKET = 8 << 20


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct `width`-word shingles as sorted 64-bit hashes, after ASCII lowercasing.

    A text with fewer than `width` words yields a single shingle, and a text with no words yields none.
    """
    words = batches.Words.split(pc.ascii_lower(texts))
    # Zero-pad each text so that shingles never span two texts and short texts still fill one shingle.
    padded = np.insert(words.hashes(), np.repeat(words.bounds[1:], width), 0)
    shingles = np.zeros(len(padded) - width + 1, np.uint64)
    for offset in range(width):
        shingles += padded[offset : offset + len(shingles)]
        shingles *= _MULTIPLIER
        shingles ^= shingles >> np.uint64(29)

    sets = []
    for i, (start, stop) in enumerate(pairwise(words.bounds.tolist())):
        first = start + i * width
        count = max(stop - start - width + 1, min(stop - start, 1))
        sorted_hashes = np.sort(shingles[first : first + count].view(np.int64))
        sets.append(sorted_hashes[batches.run_start_mask(sorted_hashes)])
    return sets


def shingle_set_column(spark: SparkSession, text: Column, width: int) -> Column:
    """Return the shingle set of `text` as an array column."""
    return batches.text_udf(spark, partial(_shingle_list_array, width), "array<long>")(
        text
    )


def profile_shingle_sets(texts: DataFrame, width: int) -> tuple[DataFrame, DataFrame]:
    """Profile the shingle sets of (`row`, `text`) in one pass and return two materialized DataFrames.

    The first has each distinct `row`, its count (`copies`), and its set's `size`, 128-bit `digest` and 64-bit ID
    (`owner`). The second has, per `owner`, a lower bound (`private`) on the number of shingles exclusive to that set.

    The bound counts only shingles with a negative hash, across all texts. This halves the shuffle and still proves that
    most sets have no near duplicate; an underestimate only sends a set on to the exact comparison. Shingles are
    deduplicated per slice and shuffled as arrays, so a shingle that occurs in every text does not skew its bucket.
    """
    buckets = task_count(texts, _INPUT_BYTES_PER_BUCKET)
    row_type = texts.schema["row"].dataType.simpleString()
    member_field = (
        f"member struct<row: {row_type}, size: long, digest: binary, owner: long>"
    )

    def map_and_shuffle(
        df: DataFrame, func: Callable[[BatchStream], BatchStream]
    ) -> DataFrame:
        packed = batches.map_stream(
            df, func, f"bucket int, values binary, owners binary, {member_field}"
        )
        return packed.repartitionById(buckets, "bucket")

    # Routing must be deterministic: a retried task may receive its rows in a different order.
    routed = texts.withColumn(
        "route",
        F.pmod(F.xxhash64(F.col("row.doc_id"), F.spark_partition_id()), F.lit(buckets)),
    )
    partial_counts = map_and_shuffle(
        map_and_shuffle(routed, partial(_partition_shingles, width, buckets)),
        partial(_count_exclusive_shingles, buckets),
    )
    counts = batches.map_stream(
        partial_counts, _sum_owner_counts, f"{member_field}, owner long, count long"
    )
    counts = store(
        counts.groupBy("owner", "member").agg(F.sum("count").alias("count")), "survey"
    )
    members = counts.filter("member IS NOT NULL").select(
        "member.*", F.col("count").alias("copies")
    )
    return members, counts.filter("member IS NULL").select(
        "owner", F.col("count").alias("private")
    )


def _shingle_list_array(width: int, texts: pa.Array) -> pa.Array:
    sets = shingle_sets(texts, width)
    return batches.to_lists(
        np.concatenate(sets), batches.sizes_to_bounds(_set_sizes(sets))
    )


def _set_sizes(sets: list[np.ndarray]) -> np.ndarray:
    return np.array([len(shingles) for shingles in sets], np.int64)


def _owner_ids(sets: list[np.ndarray]) -> np.ndarray:
    """Hash each set to an owner ID. IDs are odd, so they never collide with `_SHARED`."""
    return np.array(
        [xxh3_64_intdigest(shingles) | 1 for shingles in sets], np.uint64
    ).view(np.int64)


def _resolve_owners(
    shingles: np.ndarray, owners: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct shingles and the owner of each, or `_SHARED` if it has several."""
    order = np.argsort(shingles)
    shingles, owners = shingles[order], owners[order]
    is_run_start = batches.run_start_mask(shingles)
    resolved = owners[is_run_start]
    resolved[
        np.cumsum(is_run_start)[batches.run_start_mask(owners) & ~is_run_start] - 1
    ] = _SHARED
    return shingles[is_run_start], resolved


def _partition_shingles(width: int, buckets: int, stream: BatchStream) -> BatchStream:
    """Partition (shingle, owner) pairs into buckets by shingle hash."""
    for docs in batches.text_slices(stream):
        sets = shingle_sets(docs["text"], width)
        owner_ids = _owner_ids(sets)
        digests = pa.array(map(xxh3_128_digest, sets), pa.binary())
        shingles = np.concatenate(sets)
        is_sampled = shingles < 0
        # Within a bucket, a shingle is identified by 32 bits. A collision can only make exclusive shingles look shared.
        shingles, owners = _resolve_owners(
            shingles[is_sampled] % (buckets << 32),
            np.repeat(owner_ids, _set_sizes(sets))[is_sampled],
        )
        members = batches.to_struct(
            row=docs["row"], size=_set_sizes(sets), digest=digests, owner=owner_ids
        )
        yield from _pack_buckets(
            shingles >> 32, shingles, owners, docs["route"].to_numpy(), members
        )


def _count_exclusive_shingles(buckets: int, stream: BatchStream) -> BatchStream:
    """Count each owner's exclusive shingles in one bucket, and partition the counts by owner."""
    for shingles, owners, members in _opened(stream):
        owners = _resolve_owners(shingles, owners)[1]
        owners, counts = np.unique(
            owners[owners != _SHARED].view(np.uint64), return_counts=True
        )
        member_buckets = np.full(len(members), TaskContext.get().partitionId())
        yield from _pack_buckets(
            (owners >> 32) * buckets >> 32, counts, owners, member_buckets, members
        )


def _sum_owner_counts(stream: BatchStream) -> BatchStream:
    """Yield each owner with its total count of exclusive shingles, and each member with a `count` of 1."""
    for counts, owners, members in _opened(stream):
        owners, inverse = np.unique(owners, return_inverse=True)
        totals = {
            "owner": owners,
            "count": np.bincount(inverse, counts).astype(np.int64),
        }
        yield pa.record_batch({"member": pa.nulls(len(owners), members.type), **totals})
        null_owners = pa.nulls(len(members), pa.int64())
        ones = np.ones(len(members), np.int64)
        yield pa.record_batch({"member": members, "owner": null_owners, "count": ones})


def _pack_buckets(
    sorted_buckets: np.ndarray,
    values: np.ndarray,
    owners: np.ndarray,
    member_buckets: np.ndarray,
    members: pa.Array,
) -> BatchStream:
    """Pack 32-bit `values` and their `owners` into one row per bucket. Members pass through as separate rows."""
    bounds = np.append(
        np.flatnonzero(batches.run_start_mask(sorted_buckets)), len(sorted_buckets)
    )
    packed = {
        "bucket": sorted_buckets[bounds[:-1]].astype(np.int32),
        "values": batches.from_bytes(values.astype(np.uint32), bounds).cast(
            pa.binary()
        ),
        "owners": batches.from_bytes(owners, bounds).cast(pa.binary()),
    }
    tables = [
        pa.table(packed),
        pa.table({"bucket": member_buckets.astype(np.int32), "member": members}),
    ]
    return iter(pa.concat_tables(tables, promote_options="default").to_batches())


def _opened(stream: BatchStream) -> Iterator[tuple[np.ndarray, np.ndarray, pa.Array]]:
    """Unpack all of a partition's batches into one (values, owners, members) tuple. Yield nothing if it is empty."""
    values, owners, members = [], [], []
    for batch in stream:
        values.append(batches.to_bytes(batch["values"].drop_null())[0].view(np.uint32))
        owners.append(batches.to_bytes(batch["owners"].drop_null())[0].view(np.int64))
        members.append(batch["member"].filter(batch["member"].is_valid()))
    if members:
        values = np.concatenate(values)
        owners = np.concatenate(owners)
        yield values, owners, pa.concat_arrays(members)

"""Compact encoding of numeric series, so that they shuffle in a few bytes per row.

A *chunk* (the `piece` column) packs a key's nearby rows within one task into a single binary value. Packing needs no
shuffle and no sort of a task's whole input. It is lossless, and chunks are smaller the closer together a key's rows are.
"""

from collections.abc import Sequence
from functools import partial

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windsift.functions.times import month_number
from windsift.operators import arrays
from windsift.operators.joins import shuffle_partitions

cloudpickle.register_pickle_by_value(arrays)

# Number of rows a task buffers at a time while packing chunks.
BUNDLE_ROWS = 1 << 18

_ARROW_TYPES = {
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
}


def pack_chunks(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], rank: Sequence[str] = ()
) -> DataFrame:
    """Return one or more rows per key, each with a binary `piece` that encodes the other columns, sorted by `order`.

    If `rank` is given, rows that tie on `order` are deduplicated within each chunk, keeping the greatest by `rank`.
    """
    pack_batches = partial(
        arrays.bundle, keys=list(keys), order=order, rank=rank, max_rows=BUNDLE_ROWS
    )
    return df.mapInArrow(
        pack_batches, to_ddl([*df.select(*keys).dtypes, ("piece", "binary")])
    )


def shuffle_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    num_partitions: int | None = None,
) -> DataFrame:
    """Repartition by `keys`, shuffling packed chunks if the column types allow. `order` puts similar rows together.

    Unlike with `repartition`, Spark doesn't know the output partitioning: sort or write the result, but don't join it.
    """
    num_partitions = num_partitions or shuffle_partitions(df.sparkSession)
    value_dtypes = df.drop(*keys).dtypes
    if any(dtype not in _ARROW_TYPES for _, dtype in value_dtypes):
        return df.repartition(num_partitions, *keys)
    shuffled_chunks = pack_chunks(df, keys, order).repartition(num_partitions, *keys)
    schema = to_ddl([*df.select(*keys).dtypes, *value_dtypes])
    return shuffled_chunks.mapInArrow(
        partial(arrays.unbundle, schema=to_arrow_schema(value_dtypes)), schema
    ).select(df.columns)


def keep_newest(
    dealt: DataFrame, keys: Sequence[str], rank: Sequence[str]
) -> DataFrame:
    """Deduplicate like `keep_last` but without a shuffle, for input already partitioned by key. Keys must not be null."""
    sorted_df = dealt.sortWithinPartitions(*keys, *map(F.desc, rank))
    return sorted_df.mapInArrow(partial(arrays.firsts, keys=keys), to_ddl(dealt.dtypes))


def full_join_series(
    old: DataFrame, new: DataFrame, key: str, time: str, value_cols: Sequence[str]
) -> DataFrame:
    """Full outer join two series on `key` and `time`, with each side's `value_cols` in the structs `old` and `new`.

    Spark joins the chunks by key and month, then each task joins the rows inside them.
    """

    def pack_by_month(df: DataFrame, side: str) -> DataFrame:
        chunks = pack_chunks(
            df.select(key, month_number(time).alias("_month"), time, *value_cols),
            [key, "_month"],
            [time],
        )
        return chunks.groupBy(key, "_month").agg(F.collect_list("piece").alias(side))

    joined = pack_by_month(old, "old").join(
        pack_by_month(new, "new").hint("merge"), [key, "_month"], "full"
    )
    schema = to_ddl(
        old.select(
            key, time, *[F.struct(*value_cols).alias(side) for side in ("old", "new")]
        ).dtypes
    )
    chunk_schema = to_arrow_schema(old.select(time, *value_cols).dtypes)
    return joined.mapInArrow(
        partial(arrays.join_sides, schema=chunk_schema, key=key, time=time), schema
    )


def to_arrow_schema(dtypes: Sequence[tuple[str, str]]) -> pa.Schema:
    """Convert `DataFrame.dtypes` pairs to the Arrow schema used to unpack chunks of those columns."""
    return pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in dtypes])


def to_ddl(dtypes: Sequence[tuple[str, str]]) -> str:
    """Convert `DataFrame.dtypes` pairs to a Spark DDL schema string."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in dtypes)

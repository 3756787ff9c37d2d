"""Runtime helpers for corpus operators: materialising intermediate tables, sizing tasks and shipping code to executors."""

import io
import os
import zipfile
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from windsift.llm.expressions import unique_column_name
from windsift.operators.bloom import FILTER_WORDS, bloom_filter
from windsift.operators.joins import fits_broadcast, shuffle_partitions
from windsift.storage.folder import Folder, ScratchFolder
from windsift.storage.scratch import new_scratch_path, scratch_scope, get_scratch_root

_STORE_SESSION_OPTIONS = {
    # Shuffle files are never read again once the table is written, and they can be as large as the corpus.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Each batch is copied several times during transfer to Python, into off-heap buffers that are then retained.
    "spark.sql.execution.arrow.maxBytesPerBatch": "2m",
    # Without this, a sort-merge join re-sorts buckets that are already sorted.
    "spark.sql.legacy.bucketedTableScan.outputOrdering": "true",
}
# The Parquet writer buffers a full row group in memory.
_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.block.size": 32 << 20,
}

_MAX_FILTER_KEYS = 24 * FILTER_WORDS
_MERGE_FAN_IN = 64

_shipped_app_ids: set[str] = set()


def store(df: DataFrame, label: str) -> DataFrame:
    """Materialise `df` as a table in the shared checkpoint folder so that it survives executor loss."""
    return _write(df, new_scratch_path(df.sparkSession, label))


def store_result(
    spark: SparkSession, compute: Callable[[], DataFrame], label: str
) -> DataFrame:
    """Materialise the result of `compute` and delete the intermediate tables it created."""
    path = new_scratch_path(spark, label)
    with scratch_scope(spark):
        return _write(compute(), path)


def write_bucketed(
    df: DataFrame, path: str, keys: Sequence[str], num_buckets: int
) -> None:
    """Write `df` to a new folder as a bucketed table, with one file per bucket sorted by `keys`."""
    spark = df.sparkSession
    writer = (
        df.repartition(num_buckets, *keys)
        .write.options(**_WRITE_OPTIONS)
        .bucketBy(num_buckets, *keys)
        .sortBy(*keys)
    )
    with _temporary_table_name(spark) as name, _session_options(
        spark, _STORE_SESSION_OPTIONS
    ):
        writer.saveAsTable(name, "parquet", path=Folder(spark, path).location)


def read_bucketed(
    spark: SparkSession, path: str, schema: str, keys: Sequence[str], num_buckets: int
) -> DataFrame:
    """Read `write_bucketed` output in any session. A sort-merge join on `keys` neither shuffles nor sorts it."""
    columns = ", ".join(keys)
    location = Folder(spark, path).location.replace("\\", "\\\\").replace("'", "\\'")
    bucket_spec = (
        f"CLUSTERED BY ({columns}) SORTED BY ({columns}) INTO {num_buckets} BUCKETS"
    )
    with _temporary_table_name(spark) as name:
        spark.sql(
            f"CREATE TABLE {name} ({schema}) USING parquet {bucket_spec} LOCATION '{location}'"
        )
        return spark.table(name)


def join_skewed_lookup(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "inner",
    *,
    spread: str,
    counted: str | None = None,
    merge: bool = False,
) -> DataFrame:
    """Join `df`, which may be heavily skewed on `key`, to a lookup table with one row per key.

    A lookup table under the broadcast threshold is left for Spark to broadcast, which avoids shuffling `df`. Otherwise
    each hot key (one with more than a task's share of the rows) is salted into buckets of that size, and only the
    lookup rows for hot keys are replicated. The salt is derived from the `spread` column and the partition id, so that
    duplicate rows are also spread out.

    `counted` names a lookup column holding each key's row count in `df`, which avoids recomputing the counts.
    Keys missing from the lookup table must then be rare. `how` is "inner", "left" or "left_semi".
    `merge` forces a sort-merge join instead of a broadcast, which suits a lookup table that scales with the corpus.
    """
    lookup = store(lookup, "summary")
    if not merge and fits_broadcast(lookup):
        return df.join(lookup, key, how)
    salt_col = unique_column_name(df, "_lane")
    num_salts_col = unique_column_name(df, "_lanes")
    hot_keys = _find_hot_keys(
        lookup.select(key, counted) if counted else df.groupBy(key).count()
    )
    if hot_keys is None:
        return df.join(lookup.hint("merge") if merge else lookup, key, how)

    hot_keys = F.broadcast(hot_keys.toDF(key, num_salts_col))
    num_salts = F.coalesce(num_salts_col, F.lit(1))
    salt_hash = F.hash(spread).cast("long") + F.spark_partition_id()
    salted = df.join(hot_keys, key, "left").withColumn(
        salt_col, F.pmod(salt_hash, num_salts)
    )
    replicated = lookup.join(hot_keys, key, "left").withColumn(
        salt_col, F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    replicated = (
        replicated.drop(num_salts_col).hint("merge")
        if merge
        else replicated.drop(num_salts_col)
    )
    return (
        salted.drop(num_salts_col).join(replicated, [key, salt_col], how).drop(salt_col)
    )


def split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows whose `key` may be in `keys_df` and definite non-matches, which can bypass the join.

    This costs a second scan but no shuffle. If the keys exceed the filter's capacity, all rows are possible matches.
    """
    if keys_df.count() > _MAX_FILTER_KEYS:
        return df, df.limit(0)
    return bloom_filter(df, keys_df, [key]), bloom_filter(
        df, keys_df, [key], "left_anti"
    )


def top_per_group(
    df: DataFrame, group_col: str, order: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the top `limit` rows of each group by `order`, with a 1-based `rank` column.

    Each group is salted across all tasks, and the partial results are merged in stages with a bounded fan-in, so no
    single task ranks an entire group.
    """
    num_salts = shuffle_partitions(df.sparkSession)
    row_hash = F.xxhash64(*df.columns)
    while num_salts > 1:
        partial_rank = F.row_number().over(
            Window.partitionBy(group_col, F.pmod(row_hash, F.lit(num_salts))).orderBy(
                *order
            )
        )
        df = df.withColumn("rank", partial_rank).filter(F.col("rank") <= limit)
        num_salts = -(-num_salts // _MERGE_FAN_IN)
    final_rank = F.row_number().over(Window.partitionBy(group_col).orderBy(*order))
    return df.withColumn("rank", final_rank).filter(F.col("rank") <= limit)


def task_count(df: DataFrame, bytes_per_task: int) -> int:
    """Return the session's shuffle partition count, or more if the input size of `df` exceeds `bytes_per_task` each."""
    sql_conf = df.sparkSession._jsparkSession.sessionState().conf()
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = [int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size())]
    known_bytes = sum(size for size in sizes if size < sql_conf.defaultSizeInBytes())
    return max(sql_conf.numShufflePartitions(), known_bytes // bytes_per_task)


def resolve_tokenizer_path(path: str | None, default_name: str) -> str:
    """Return `path`, falling back to `default_name` in `$TOKENIZER_DIR`. The file must be readable on every executor."""
    return str(path or Path(os.environ["TOKENIZER_DIR"], default_name))


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the application's Python workers, even if it is not installed there."""
    context = spark.sparkContext
    if context.applicationId in _shipped_app_ids:
        return
    package_dir = Path(__file__).parents[1]
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in package_dir.rglob("*.py"):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    folder = ScratchFolder(spark, get_scratch_root(spark))
    folder.publish_bytes(f"{folder.name}.zip", buffer.getvalue())
    context.addPyFile(f"{folder.uri}/{folder.name}.zip")
    _shipped_app_ids.add(context.applicationId)


def _find_hot_keys(key_counts: DataFrame) -> DataFrame | None:
    """Return keys with more than one task's share of rows and their salt counts, or None. Always fewer keys than tasks."""
    key_counts = key_counts.toDF("key", "rows")
    total_rows, max_rows = key_counts.agg(
        F.zeroifnull(F.sum("rows")), F.zeroifnull(F.max("rows"))
    ).first()
    rows_per_task = -(-total_rows // shuffle_partitions(key_counts.sparkSession))
    if max_rows <= rows_per_task:
        return None
    return store(
        key_counts.filter(F.col("rows") > rows_per_task).select(
            "key", F.ceil(F.col("rows") / rows_per_task).alias("lanes")
        ),
        "hot",
    )


def _write(df: DataFrame, path: str) -> DataFrame:
    spark = df.sparkSession
    with _session_options(spark, _STORE_SESSION_OPTIONS):
        df.write.options(**_WRITE_OPTIONS).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit.

    Spark only gets bucketing metadata from the catalog. An external table's files and existing scans survive the drop.
    """
    name = f"windsift_{uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


@contextmanager
def _session_options(spark: SparkSession, options: dict[str, str]) -> Iterator[None]:
    original_options = {key: spark.conf.get(key) for key in options}
    try:
        for key, value in options.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_options.items():
            spark.conf.set(key, value)

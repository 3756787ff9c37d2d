"""Plain Parquet exports partitioned by key, for tools that fit one farm at a time and don't use this library."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from windsift.storage.datasets import read_datasets, supports_arrow_io, write_datasets
from windsift.storage.folder import Folder
from windsift.storage.swap import SUCCESS_MARKER, FolderSwapper


def write_by_key(
    df: DataFrame, path: str, key: str, order: Sequence[str], replace: bool = False
) -> str | None:
    """Export `df` to `path` with one `<key>=<value>` partition per key, sorted by `order` across its files.

    Data is written to a staging folder and swapped in once complete. With `replace`, any previous export is moved to
    `<path>.archive`, named by the time it was replaced, and its new path is returned. No stale keys remain, and nothing
    is deleted. Raises `FileExistsError` if the folder contains anything other than such an export.

    A run interrupted at any point is safe to retry. The retry first completes any partial swap. It then behaves as if
    the interrupted run had never happened, and returns the export that preceded it.

    Rows are range-partitioned by key and `order`, so a short series is one file and a long one is written in parallel.
    """
    swapper = FolderSwapper(df.sparkSession, path)
    swapper.finish()
    if swapper.delivered() and not replace:
        raise FileExistsError(f"{path} isn't empty; ask for it to be replaced")
    if unexpected := [
        name
        for name in swapper.target.names()
        if not name.startswith((f"{key}=", SUCCESS_MARKER))
    ]:
        raise FileExistsError(
            f"{path} holds {unexpected[0]}, which is no part of an export by {key}"
        )

    staging = swapper.new_draft()
    sorted_df = df.repartitionByRange(key, *order).sortWithinPartitions(key, *order)
    if supports_arrow_io(staging, df.schema, key):
        write_datasets(sorted_df, staging, key)
        staging.touch(SUCCESS_MARKER)
    else:
        sorted_df.write.partitionBy(key).parquet(staging.path)
    previous = swapper.install(staging)
    return previous.path if previous and previous.has(SUCCESS_MARKER) else None


def recover_export(spark: SparkSession, path: str) -> bool:
    """Complete an interrupted swap of the export folder, and return whether there was one."""
    return FolderSwapper(spark, path).finish()


def read_by_key(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a `write_by_key` export. The explicit schema stops Spark inferring the key's type from folder names."""
    return (
        spark.read.schema(schema)
        .parquet(_get_completed_folder(spark, path).path)
        .select(StructType.fromDDL(schema).names)
    )


def read_all_keys(spark: SparkSession, path: str, schema: str, key: str) -> DataFrame:
    """Read like `read_by_key`, optimized for a full scan of many keys. Filtering on the key won't prune partitions."""
    folder = _get_completed_folder(spark, path)
    parsed_schema = StructType.fromDDL(schema)
    if supports_arrow_io(folder, parsed_schema, key):
        return read_datasets(folder, parsed_schema, key)
    return read_by_key(spark, path, schema)


def _get_completed_folder(spark: SparkSession, path: str) -> Folder:
    swapper = FolderSwapper(spark, path)
    if swapper.under_way() or not swapper.target.has(SUCCESS_MARKER):
        raise FileNotFoundError(f"{path} holds no completed export")
    return swapper.target

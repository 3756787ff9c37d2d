"""Read and write large numbers of small Parquet datasets on a mounted file system, using Arrow inside Spark tasks.

On a mounted file system, Hadoop spawns a process to set permissions on each file and folder it creates, and its
committer renames folders sequentially. Reading them back takes one task for every few files. With one folder per farm
in a large fleet, this overhead far exceeds the cost of processing the rows.
"""

import os
from collections.abc import Iterator
from itertools import groupby
from pathlib import Path
from urllib.parse import urlparse

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import IntegralType, StructType

from windsift.operators.joins import shuffle_partitions
from windsift.storage.folder import Folder, ManagedFolder

_NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"
_BATCH_ROWS = 65_536
_DATASETS_PER_TASK = 256


def supports_arrow_io(folder: Folder, schema: StructType, key: str) -> bool:
    """Check that tasks can access the folder without Hadoop, key values need no escaping, and non-key columns exist."""
    return (
        urlparse(folder.uri).scheme == "file"
        and isinstance(schema[key].dataType, IntegralType)
        and len(schema) > 1
    )


def write_datasets(sorted_df: DataFrame, folder: ManagedFolder, key: str) -> None:
    """Write rows to `<key>=<value>/part-<task>.parquet`. The input must be sorted by `key` within each partition.

    Files stay hidden until complete. Task retries are idempotent: they write the same rows to the same file names.
    """
    root = _to_local_path(folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def split_by_key() -> Iterator[tuple[int | None, pa.RecordBatch]]:
            for batch in batches:
                offset, payload = 0, batch.drop_columns([key])
                for key_count in pc.value_counts(batch[key]).to_pylist():
                    yield key_count["values"], payload.slice(
                        offset, key_count["counts"]
                    )
                    offset += key_count["counts"]

        task = TaskContext.get()
        for (key_value, schema), key_chunks in groupby(
            split_by_key(), lambda item: (item[0], item[1].schema)
        ):
            dataset_dir = Path(
                root,
                f"{key}={_NULL_PARTITION_VALUE if key_value is None else key_value}",
            )
            dataset_dir.mkdir(parents=True, exist_ok=True)
            temp_path = dataset_dir / f".attempt-{task.taskAttemptId()}"
            with open(temp_path, "wb") as file, pq.ParquetWriter(
                file, schema, store_schema=False
            ) as writer:
                for _, chunk in key_chunks:
                    writer.write_batch(chunk)
            temp_path.replace(dataset_dir / f"part-{task.partitionId():06d}.parquet")
        yield from ()

    sorted_df.mapInArrow(write_partition, sorted_df.select(key).schema).write.format(
        "noop"
    ).mode("append").save()


def read_datasets(folder: Folder, schema: StructType, key: str) -> DataFrame:
    """Read all datasets in the folder. The driver lists only dataset names; tasks list and open the files."""
    root = _to_local_path(folder)
    arrow_schema = to_arrow_schema(schema)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def read_dataset(name: str) -> Iterator[pa.RecordBatch]:
            raw_key = name.removeprefix(f"{key}=")
            key_value = pa.scalar(
                None if raw_key == _NULL_PARTITION_VALUE else int(raw_key),
                arrow_schema.field(key).type,
            )
            for filename in (
                entry
                for entry in os.listdir(f"{root}/{name}")
                if not entry.startswith((".", "_"))
            ):
                with pa.OSFile(f"{root}/{name}/{filename}") as file:
                    for chunk in pq.ParquetFile(file).iter_batches(
                        _BATCH_ROWS, use_threads=False
                    ):
                        keyed_chunk = chunk.append_column(
                            key, pa.repeat(key_value, chunk.num_rows)
                        )
                        yield pa.record_batch(
                            keyed_chunk.select(arrow_schema.names).columns,
                            schema=arrow_schema,
                        )

        buffer, buffered_rows = [], 0
        for chunk in (
            chunk
            for batch in batches
            for name in batch["name"].to_pylist()
            for chunk in read_dataset(name)
        ):
            buffer.append(chunk)
            buffered_rows += chunk.num_rows
            if buffered_rows >= _BATCH_ROWS:
                yield from pa.Table.from_batches(buffer).combine_chunks().to_batches()
                buffer, buffered_rows = [], 0
        yield from pa.Table.from_batches(
            buffer, arrow_schema
        ).combine_chunks().to_batches()

    names = pa.array(
        [name for name in folder.names() if name.startswith(f"{key}=")], pa.string()
    )
    num_tasks = min(len(names) // _DATASETS_PER_TASK, shuffle_partitions(folder.spark))
    num_tasks = max(
        num_tasks, min(len(names), folder.spark.sparkContext.defaultParallelism), 1
    )
    return (
        folder.spark.createDataFrame(pa.table({"name": names}))
        .repartition(num_tasks)
        .mapInArrow(read_partition, schema)
    )


def _to_local_path(folder: Folder) -> str:
    return folder.location.removeprefix("file:")

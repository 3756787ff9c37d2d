"""Intermediate tables, kept in the shared folder that `spark.checkpoint.dir` names."""

import re
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from windsift.storage.folder import ScratchFolder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Skip success markers and statistics: scratch tables are read in full, and only by the job that wrote them.
_WRITE_OPTIONS = {
    "compression": "zstd",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
    "parquet.column.statistics.enabled": "false",
    "parquet.size.statistics.enabled": "false",
}

_application_folders: dict[str, ScratchFolder] = {}
_scratch_scope: ContextVar[ScratchFolder | None] = ContextVar(
    "scratch_scope", default=None
)


def get_scratch_root(spark: SparkSession) -> str:
    """Return the shared folder for intermediate data. It must be configured unless Spark runs in local mode."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    return tempfile.gettempdir()


def _get_current_folder(spark: SparkSession) -> ScratchFolder:
    if scoped_folder := _scratch_scope.get():
        return scoped_folder
    root = get_scratch_root(spark)
    if root not in _application_folders:
        _application_folders[root] = ScratchFolder(spark, root)
    return _application_folders[root]


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path that is cleaned up when the enclosing `scratch_scope`, or else the application, exits."""
    return f"{_get_current_folder(spark).path}/{label}-{uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the intermediate tables created inside the block on exit, so they don't accumulate in long jobs."""
    folder = ScratchFolder(spark, _get_current_folder(spark).path)
    token = _scratch_scope.set(folder)
    try:
        yield
    finally:
        _scratch_scope.reset(token)
        folder.discard()


def materialize(
    rows: DataFrame, label: str = "rows", reader: SparkSession | None = None
) -> DataFrame:
    """Compute `rows` once into a scratch table and return a scan of it.

    This truncates lineage and survives executor loss. Unlike an RDD checkpoint it is columnar, so
    downstream reads get column pruning, and it gives the optimizer an accurate table size.
    `reader` is the session to scan it in, for streaming batches, whose own session has adaptive execution disabled.
    """
    spark = reader or rows.sparkSession
    path = new_scratch_path(spark, label)
    rows.write.options(**_WRITE_OPTIONS).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)

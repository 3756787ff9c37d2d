"""Parquet tables with atomic writes and snapshot isolation for readers.

Spark's overwrite mode deletes existing data before writing, so a run that fails in between loses the table.
Here every write goes to a new directory, and a small commit file then records which directories are active:

    <table>/data/<write id>/month=201103/part-*.parquet
    <table>/commits/0000000002.json

A long-running writer, such as a streaming job, deletes its own superseded writes after a grace period.
Data written by other runs is never deleted; `StoredTable.superseded` lists it for a retention policy.
"""

import json
import logging
import time
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from datetime import timedelta
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from windsift.storage.folder import Folder, ManagedFolder

AuditFn = Callable[[DataFrame], None]
ResolveFn = Callable[[DataFrame], DataFrame]
# Table-level metadata needed to assign a row to its partition.
Layout = dict[str, list[int]]

# How long a snapshot remains readable after it is superseded.
READER_GRACE = timedelta(hours=6)
# Maximum number of writes in a partition before it is compacted.
MAX_PIECES = 64

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Commit:
    """A table snapshot that maps each partition to the IDs of the writes containing its rows."""

    number: int = 0
    partitions: dict[str, list[str]] = field(default_factory=dict)
    properties: dict[str, int | str] = field(default_factory=dict)
    schema: str = ""
    layout: Layout = field(default_factory=dict)

    @classmethod
    def last_in(cls, folder: Folder) -> Self:
        """Load the latest commit of the table in `folder`. Its number is 0 if no write has been committed."""
        filename = folder.last_match("commits/*.json")
        return (
            cls(**json.loads(folder.read_text(f"commits/{filename}")))
            if filename
            else cls()
        )

    @property
    def writes(self) -> set[str]:
        """The IDs of all writes referenced by this commit."""
        return {
            write_id for write_ids in self.partitions.values() for write_id in write_ids
        }


class WritePlan(NamedTuple):
    """The partitions affected by a write, the subset that must be repartitioned, and the resulting layout."""

    touched: set[str]
    refiled: set[str]
    layout: Layout


class StoredTable:
    """A table with a declared schema that supports a single writer and concurrent readers.

    `partition_by` maps partition column names to non-null, low-cardinality integer expressions. A partition is
    identified by its relative path, such as `month=201103`. The writer's `properties` are recorded in every commit.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: Mapping[str, Column] | None = None,
    ) -> None:
        self.spark = spark
        self.folder = Folder(spark, path)
        self.schema = StructType.fromDDL(schema)
        self.partition_by = dict(partition_by or {})
        self.properties: dict[str, int | str] = {}
        self._last_live: dict[ManagedFolder, float] = {}

    def last_commit(self) -> Commit:
        """Return the latest commit."""
        return Commit.last_in(self.folder)

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self.last_commit().number > 0

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the current snapshot, optionally limited to `partitions`. Later writes do not affect the result."""
        active = self.last_commit().partitions
        return self._scan(
            {
                name: active[name]
                for name in active
                if partitions is None or name in partitions
            }
        )

    def partitions_of(self, rows: DataFrame) -> set[str]:
        """Return the partitions that `rows` belong to."""
        partition_cols = self._levels(self.last_commit().layout)
        values_df = rows.select(
            [expr.alias(name) for name, expr in partition_cols.items()]
        ).distinct()
        return {
            "/".join(f"{name}={row[name]}" for name in partition_cols)
            for row in values_df.collect()
        }

    def replace(
        self,
        rows: DataFrame,
        partitions: Collection[str] | None = None,
        audit: AuditFn | None = None,
    ) -> None:
        """Overwrite the whole table, or only the given partitions, with `rows`.

        `audit` validates the written rows before they are committed. If it raises, the table is left unchanged.
        """
        base = self.last_commit()
        self._swap(
            base,
            rows,
            partitions,
            self._layout_for(rows) if partitions is None else base.layout,
            audit,
        )

    def merge(self, rows: DataFrame, resolve: ResolveFn) -> set[str]:
        """Merge `rows` into the table, rewriting only the affected partitions, and return those partitions.

        `resolve` takes the union of existing and new rows and returns the rows to keep. `rows` is read twice.
        """
        base = self.last_commit()
        affected, _, layout = self._reach(base, rows)
        if affected or not base.number:
            self._swap(
                base,
                resolve(
                    self.read(affected).unionByName(rows.select(self.schema.names))
                ),
                affected,
                layout,
            )
        return affected

    def merge_by(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        resolve: Callable[[DataFrame, Sequence[str]], DataFrame],
    ) -> set[str]:
        """Like `merge`, but with one shuffle instead of two. Rows with the same `keys` must share a partition.

        `resolve` must group by the columns passed to it: the partition columns and `keys`.
        """
        base = self.last_commit()
        affected, _, layout = self._reach(base, rows)
        if affected or not base.number:
            group_cols = [*self._levels(layout), *keys]
            combined_df = self._filed(
                self.read(affected).unionByName(rows.select(self.schema.names)), layout
            )
            written = self._write(
                combined_df,
                layout,
                lambda df: resolve(df, group_cols).sortWithinPartitions(*group_cols),
            )
            retained = {
                name: write_ids
                for name, write_ids in base.partitions.items()
                if name not in affected
            }
            self._commit(base, retained | written, layout)
        return affected

    def append_new(self, rows: DataFrame, keys: Sequence[str]) -> None:
        """Deduplicate `rows` on the numeric `keys` and append those not already in the table.

        Keys must be non-null, and rows with the same keys must be exact duplicates. `rows` is read three times.
        The lookup of existing keys is pruned to the affected partitions and to row groups within the key range.
        Existing rows are not rewritten until a partition reaches `MAX_PIECES` writes and is compacted.
        """
        base = self.last_commit()
        affected, to_repartition, layout = self._reach(base, rows)
        to_rewrite = to_repartition | {
            name
            for name in affected
            if len(base.partitions.get(name, ())) >= MAX_PIECES
        }
        existing_df = self.read(affected - to_rewrite)
        group_cols = [*self._levels(layout), *keys]
        for key, (lower, upper) in zip(
            keys, rows.agg(*[F.array(F.min(key), F.max(key)) for key in keys]).first()
        ):
            existing_df = existing_df.filter(F.col(key).between(lower, upper))

        # Duplicates share a partition, so the write shuffle co-locates them. Rows left in place shuffle only keys.
        existing_keys_df = self._filed(existing_df, layout).select(
            *group_cols, F.lit("staying").alias("_kind")
        )
        rewrite_df = self._filed(self.read(to_rewrite), layout).withColumn(
            "_kind", F.lit("moving")
        )
        incoming_df = self._filed(rows, layout).withColumn("_kind", F.lit("new"))
        row_num = F.row_number().over(
            Window.partitionBy(*group_cols).orderBy(F.col("_kind") == "new")
        )
        write_filter = "_kind = 'moving' OR _kind = 'new' AND _place = 1"
        written = self._write(
            incoming_df.union(rewrite_df).unionByName(
                existing_keys_df, allowMissingColumns=True
            ),
            layout,
            lambda df: df.withColumn("_place", row_num)
            .filter(write_filter)
            .drop("_kind", "_place"),
        )
        retained = {
            name: write_ids
            for name, write_ids in base.partitions.items()
            if name not in to_rewrite
        }
        self._commit(
            base,
            {
                name: retained.get(name, []) + written.get(name, [])
                for name in retained | written
            },
            layout,
        )

    def superseded(self) -> list[str]:
        """List the directories of superseded and uncommitted writes. Safe to delete while no job uses the table."""
        active_writes = self.last_commit().writes
        return [
            f"{self.folder.path}/data/{name}"
            for name in self.folder.names("data")
            if name not in active_writes
        ]

    def _levels(self, layout: Layout) -> dict[str, Column]:
        return self.partition_by

    def _layout_for(self, rows: DataFrame) -> Layout:
        return {}

    def _reach(self, base: Commit, incoming_df: DataFrame) -> WritePlan:
        return WritePlan(self.partitions_of(incoming_df), set(), base.layout)

    def _filed(self, rows: DataFrame, layout: Layout) -> DataFrame:
        return rows.to(self.schema).withColumns(self._levels(layout))

    def _arrange(
        self, rows: DataFrame, layout: Layout, resolve: ResolveFn | None = None
    ) -> DataFrame:
        """Distribute `rows` across write tasks and apply `resolve`. `rows` must include the partition columns."""
        return resolve(rows) if resolve else rows

    def _save(self, writer: DataFrameWriter, target: Folder, layout: Layout) -> None:
        writer.parquet(target.path)

    def _swap(
        self,
        base: Commit,
        rows: DataFrame,
        partitions: Collection[str] | None,
        layout: Layout,
        audit: AuditFn | None = None,
    ) -> None:
        written = self._write(self._filed(rows, layout), layout)
        retained = (
            {}
            if partitions is None
            else {p: w for p, w in base.partitions.items() if p not in partitions}
        )
        if conflicts := sorted(retained.keys() & written.keys()):
            raise ValueError(
                f"Rows fall in stored partitions that aren't being replaced: {conflicts}"
            )
        if audit:
            audit(self._scan(written))
        self._commit(base, retained | written, layout)

    def _commit(
        self, base: Commit, partitions: dict[str, list[str]], layout: Layout
    ) -> None:
        commit = Commit(
            base.number + 1, partitions, self.properties, self.schema.toDDL(), layout
        )
        self.folder.publish_text(
            f"commits/{commit.number:010d}.json", json.dumps(asdict(commit))
        )
        log.info(
            "%s: commit %d is live, with %d partitions",
            self.folder.path,
            commit.number,
            len(partitions),
        )
        self._expire_own_writes(in_use=base.writes | commit.writes)

    def _expire_own_writes(self, in_use: Collection[str]) -> None:
        now = time.monotonic()
        for write_dir, last_active_at in list(self._last_live.items()):
            if write_dir.name in in_use:
                self._last_live[write_dir] = now
            elif now - last_active_at > READER_GRACE.total_seconds():
                write_dir.discard()
                del self._last_live[write_dir]

    def _write(
        self, df: DataFrame, layout: Layout, resolve: ResolveFn | None = None
    ) -> dict[str, list[str]]:
        target = ManagedFolder(self.spark, f"{self.folder.path}/data")
        partition_cols = self._levels(layout)
        output_df = self._arrange(df, layout, resolve)
        self._save(
            output_df.write.option("compression", "zstd").partitionBy(*partition_cols),
            target,
            layout,
        )
        self._last_live[target] = time.monotonic()

        paths = ["."]
        for col in partition_cols:
            paths = [
                f"{path}/{name}"
                for path in paths
                for name in target.names(path)
                if name.startswith(f"{col}=")
            ]
        return {
            path.removeprefix(".").removeprefix("/"): [target.name] for path in paths
        }

    def _scan(self, partitions: Mapping[str, list[str]]) -> DataFrame:
        if not partitions:
            return empty_dataframe(self.spark, self.schema)
        paths = [
            f"{self.folder.path}/data/{write_id}/{name}"
            for name in sorted(partitions)
            for write_id in partitions[name]
        ]
        return self.spark.read.schema(self.schema).parquet(*paths)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the current snapshot of the table at `path`, using the schema recorded in its latest commit."""
    commit = Commit.last_in(Folder(spark, path))
    if not commit.number:
        raise FileNotFoundError(f"{path} holds no completed table")
    return StoredTable(spark, path, commit.schema).read()


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer recognizes as an empty relation."""
    return (
        spark.range(0)
        .select(
            [F.lit(None).cast(column.dataType).alias(column.name) for column in schema]
        )
        .limit(0)
    )

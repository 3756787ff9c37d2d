"""Stored tables that use Spark's native bucketing, so that a join shuffles only the other side."""

from collections.abc import Collection, Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from windsift.session import session_options
from windsift.storage.bucketed import SeriesTable
from windsift.storage.folder import Folder
from windsift.storage.table import Commit, Layout, WritePlan, empty_dataframe

_BUCKETING_PROPERTIES = {"filing": "spark_buckets"}
# Without this setting, Spark reshuffles a bucketed table unless it is bucketed by all the join keys.
_COLOCATED_JOIN_CONF = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}


class ColocatedTable(SeriesTable):
    """Time series partitioned by month and Spark bucket of the key, sorted by key and `time` within each file.

    The partitions that a merge rewrites line up with the buckets that a join reads, so each is still a single file.
    Every month uses the bucket count that the largest month needs, so join parallelism scales with the table.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: str,
        time: str = "datetime",
    ) -> None:
        super().__init__(spark, path, schema, key, time)
        self.properties = dict(_BUCKETING_PROPERTIES)
        self._hash = F.hash(F.col(key).cast(self.schema[key].dataType))

    @contextmanager
    def in_place(self, partitions: Collection[str]) -> Iterator[DataFrame]:
        """Yield a bucketed scan of `partitions` that needs no shuffle when the join keys include the table's key.

        Spark only gets bucket metadata from the catalog. The files are registered as an external table for the duration
        of the block, so execute the join inside it. All rows for a key go to one task: repartition high-fan-out keys.
        """
        commit = self.last_commit()
        if commit.number and commit.properties != _BUCKETING_PROPERTIES:
            raise ValueError(
                f"{self.folder.path} isn't filed in Spark's buckets; adopt it first"
            )
        paths = [
            f"data/{write_id}/{name}"
            for name in sorted(partitions)
            for write_id in commit.partitions.get(name, ())
        ]
        if not paths:
            yield empty_dataframe(self.spark, self.schema)
            return
        partition_specs = [
            f"PARTITION (_piece = {i}) {_location(self.folder.child(path))}"
            for i, path in enumerate(paths)
        ]
        with _temp_table_name(self.spark) as table, session_options(
            self.spark, _COLOCATED_JOIN_CONF
        ):
            self.spark.sql(
                f"CREATE TABLE {table} ({self.schema.toDDL()}, _piece int) USING parquet PARTITIONED BY (_piece) "
                f"CLUSTERED BY (`{self.key}`) INTO {_max_bucket_count(commit.layout)} BUCKETS {_location(self.folder)}"
            )
            self.spark.sql(f"ALTER TABLE {table} ADD {' '.join(partition_specs)}")
            yield self.spark.table(table).drop("_piece")

    def adopt(self) -> None:
        """Migrate data written by a plain `BucketedTable` to Spark's native bucketing. Otherwise a no-op."""
        commit = self.last_commit()
        if commit.number and commit.properties != _BUCKETING_PROPERTIES:
            self.replace(self.read())

    def _reach(
        self, before: Commit, added_df: DataFrame, removed_df: DataFrame | None = None
    ) -> WritePlan:
        affected_partitions, rebucketed, layout = super()._reach(
            before, added_df, removed_df
        )
        if _max_bucket_count(layout) != _max_bucket_count(before.layout):
            rebucketed = set(before.partitions)
        uniform_layout = {
            month: [_max_bucket_count(layout), rows]
            for month, (_, rows) in layout.items()
        }
        return WritePlan(affected_partitions | rebucketed, rebucketed, uniform_layout)

    def _save(self, writer: DataFrameWriter, target: Folder, layout: Layout) -> None:
        writer = writer.bucketBy(_max_bucket_count(layout), self.key).sortBy(
            self.key, self.time
        )
        with _temp_table_name(self.spark) as table:
            writer.saveAsTable(table, "parquet", path=target.location)


def _max_bucket_count(layout: Layout) -> int:
    return max((buckets for buckets, _ in layout.values()), default=1)


def _location(folder: Folder) -> str:
    escaped = folder.location.replace("\\", "\\\\").replace("'", "\\'")
    return f"LOCATION '{escaped}'"


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique name for an external table and drop the table on exit, leaving its data files intact."""
    name = f"windsift_{uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")

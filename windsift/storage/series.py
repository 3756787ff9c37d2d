"""Time series stores that support reading or replacing each key's series independently."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windsift.storage.bucketed import SeriesTable
from windsift.storage.table import Layout, ResolveFn

HISTORY_SCHEMA = (
    "datetime timestamp_ntz, ws double, gen_mw double, gen_id bigint, capacity double"
)
METERING_SCHEMA = "gen_id bigint, datetime timestamp_ntz, gen_mw double, seq bigint"


class SeriesStore(SeriesTable):
    """Time series partitioned by bucket and month, and sorted by key and `order` within each partition.

    The first column of `order` is the time column. Partitioning by key would create millions of small files
    for a large fleet. With buckets, reading one key opens one partition per month, and the sort lets Parquet
    statistics skip the other keys' pages.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: str,
        order: Sequence[str] = ("datetime",),
        buckets: int = 1,
    ) -> None:
        super().__init__(spark, path, schema, key, order[0], buckets)
        self.order = list(order)

    def read_one(self, key: int | str) -> DataFrame:
        """Read a single key's series in time order."""
        partitions = self._partitions_holding(
            self.spark.range(1).select(F.lit(key).alias(self.key))
        )
        return self.read(partitions).filter(F.col(self.key) == key).orderBy(*self.order)

    def _arrange(
        self, rows: DataFrame, layout: Layout, resolve: ResolveFn | None = None
    ) -> DataFrame:
        """Repartition and sort rows for writing.

        An unversioned series has at most one row per second, which bounds its rows per key and month.
        A versioned series has no such bound, so it is range-partitioned.
        """
        sort_cols = [*self._levels(layout), self.key, *self.order]
        if len(self.order) == 1:
            return (
                super()._arrange(rows, layout, resolve).sortWithinPartitions(*sort_cols)
            )
        return (
            (resolve(rows) if resolve else rows)
            .repartitionByRange(*sort_cols)
            .sortWithinPartitions(*sort_cols)
        )


def open_history_store(spark: SparkSession, path: str, buckets: int = 1) -> SeriesStore:
    """Open the store of cleaned histories, keyed by generator."""
    return SeriesStore(spark, path, HISTORY_SCHEMA, "gen_id", buckets=buckets)


def open_metering_store(
    spark: SparkSession, path: str, buckets: int = 1
) -> SeriesStore:
    """Open the store of all meter reading versions, keyed by generator."""
    return SeriesStore(
        spark, path, METERING_SCHEMA, "gen_id", ("datetime", "seq"), buckets
    )

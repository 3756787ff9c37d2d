"""Tables partitioned by period and key hash bucket, so that write cost scales with the data affected."""

from collections.abc import Callable, Mapping, Sequence
from functools import partial
from math import isqrt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from windsift.functions.times import day_number, month_number
from windsift.operators.joins import (
    align_series,
    shuffle_partitions,
    bloom_filtered_join,
)
from windsift.operators.pieces import shuffle_by_key, keep_newest
from windsift.storage.table import Commit, Layout, WritePlan, ResolveFn, StoredTable

MAX_PARTITION_ROWS = 1 << 24
# A period with fewer than four times this many rows is too small to be worth splitting across files.
SMALL_PARTITION_ROWS = 2048
# Target row count per write task, small enough to sort in memory.
TASK_ROWS = 1 << 20


def partition_by_day(time: str = "datetime") -> dict[str, Column]:
    """Return a daily partition spec, for tables that are appended to by a daily load."""
    return {"day": day_number(time)}


def partition_by_month(time: str = "datetime") -> dict[str, Column]:
    """Return a monthly partition spec, for tables that are read by key or have few rows per day."""
    return {"month": month_number(time)}


def compute_bucket_count(rows: int) -> int:
    """Return a power-of-two bucket count that grows with sqrt(`rows`), then linearly once buckets are full."""
    sqrt_buckets = 1 << max(isqrt(rows // SMALL_PARTITION_ROWS), 1).bit_length() - 1
    return max(sqrt_buckets, 1 << (max(rows - 1, 0) // MAX_PARTITION_ROWS).bit_length())


class BucketedTable(StoredTable):
    """A table whose bucket count scales with the row count of each `period`, with a minimum of `buckets`.

    The layout tracks each period's bucket count and the number of rows written to it. When a period outgrows its
    buckets, the same write rebuckets it. This happens only each time its row count doubles or quadruples.

    A *group* is the set of rows that share a key and a value of `grain`, an expression that defaults to the period.
    Groups are specified by a DataFrame with one representative row per group, containing the key and time columns.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: str,
        period: Mapping[str, Column] | None = None,
        buckets: int = 1,
    ) -> None:
        super().__init__(spark, path, schema, period or {"all": F.lit(0)})
        [(self._period_name, self._period)] = self.partition_by.items()
        self.key, self._least_buckets = key, buckets
        self._hash = F.xxhash64(F.col(key).cast(self.schema[key].dataType))

    def read_keys(self, keys: DataFrame, from_period: int = 0) -> DataFrame:
        """Read the rows for the given keys, starting at period number `from_period`."""
        partitions = {
            name
            for name in self._partitions_holding(keys)
            if int(_parse_partition_period(name)) >= from_period
        }
        return in_groups(self.read(partitions), keys, self.key, F.lit(0))

    def read_groups(self, groups: DataFrame) -> DataFrame:
        """Read the rows for the given groups."""
        return in_groups(
            self.read(self.partitions_of(groups)), groups, self.key, self._period
        )

    def replace_keys(self, rows: DataFrame, keys: DataFrame) -> None:
        """Overwrite `keys` with `rows`. Listed keys with no new rows are deleted; other keys are unchanged."""
        group_filter = partial(in_groups, groups=keys, key=self.key, grain=F.lit(0))
        self._exchange(rows, group_filter, self._partitions_holding(keys))

    def replace_groups(
        self, rows: DataFrame, groups: DataFrame, grain: Column | None = None
    ) -> None:
        """Delete `groups` and insert `rows`. Groups must not span periods, and `rows` is evaluated twice."""
        candidate_partitions = self.partitions_of(groups) if self.exists() else set()
        filter_fn, grain = (
            (in_groups, self._period) if grain is None else (in_small_groups, grain)
        )
        self._exchange(
            rows,
            partial(filter_fn, groups=groups, key=self.key, grain=grain),
            candidate_partitions,
        )

    def merge_versions(
        self, rows: DataFrame, keys: Sequence[str], rank: Sequence[str]
    ) -> set[str]:
        """Upsert `rows` with `merge_by`, keeping the row with the highest `rank` per `keys`, which must be non-null."""
        return self.merge_by(rows, keys, partial(keep_newest, rank=rank))

    def _exchange(
        self,
        rows: DataFrame,
        group_filter: Callable[..., DataFrame],
        candidate_partitions: set[str],
    ) -> None:
        before = self.last_commit()
        affected_partitions, _, layout = self._reach(
            before, rows, group_filter(self.read(candidate_partitions))
        )
        if affected_partitions:
            retained_df = group_filter(self.read(affected_partitions), how="left_anti")
            self._swap(
                before,
                retained_df.unionByName(rows.select(self.schema.names)),
                affected_partitions,
                layout,
            )
        else:
            self._commit(before, before.partitions, layout)

    def _partitions_holding(self, keys: DataFrame) -> set[str]:
        layout = self.last_commit().layout
        if not layout:
            return set()
        counts_df = keys.withColumn(
            "_count",
            F.explode(F.lit(sorted({buckets for buckets, _ in layout.values()}))),
        )
        bucket_ids = dict(
            counts_df.groupBy("_count")
            .agg(F.collect_set(F.pmod(self._hash, "_count")))
            .collect()
        )
        return {
            self._name(bucket, period)
            for period, (count, _) in layout.items()
            for bucket in bucket_ids.get(count, ())
        }

    def _name(self, bucket: int, period: int | str) -> str:
        return f"bucket={bucket}/{self._period_name}={period}"

    def _levels(self, layout: Layout) -> dict[str, Column]:
        bucket_count = F.lit(1)
        for buckets in {buckets for buckets, _ in layout.values()} - {1}:
            periods = [int(period) for period in layout if layout[period][0] == buckets]
            bucket_count = F.when(self._period.isin(periods), buckets).otherwise(
                bucket_count
            )
        return {"bucket": F.pmod(self._hash, bucket_count), **self.partition_by}

    def _layout_for(self, rows: DataFrame) -> Layout:
        return self._reach(Commit(), rows).layout

    def _reach(
        self, before: Commit, added_df: DataFrame, removed_df: DataFrame | None = None
    ) -> WritePlan:
        partition_cols = [
            expr.alias(name) for name, expr in self._levels(before.layout).items()
        ]
        deltas = added_df.select(*partition_cols, F.lit(1).alias("change"))
        if removed_df is not None:
            deltas = deltas.union(removed_df.select(*partition_cols, F.lit(-1)))
        deltas = deltas.groupBy("bucket", self._period_name).sum("change").collect()

        layout = {period: list(entry) for period, entry in before.layout.items()}
        for _, period, delta in deltas:
            layout.setdefault(str(period), [self._least_buckets, 0])[1] += delta
        layout = {
            period: [max(buckets, compute_bucket_count(rows)), rows]
            for period, (buckets, rows) in layout.items()
        }
        resized_periods = {
            period
            for period in before.layout
            if layout[period][0] != before.layout[period][0]
        }
        rebucketed = {
            name
            for name in before.partitions
            if _parse_partition_period(name) in resized_periods
        }
        return WritePlan(
            {self._name(bucket, period) for bucket, period, _ in deltas} | rebucketed,
            rebucketed,
            layout,
        )

    def _arrange(
        self, rows: DataFrame, layout: Layout, resolve: ResolveFn | None = None
    ) -> DataFrame:
        partition_count, row_count = (
            sum(entry[i] for entry in layout.values()) for i in (0, 1)
        )
        tasks = min(
            partition_count + 1,
            max(shuffle_partitions(self.spark), row_count // TASK_ROWS),
        )
        return super()._arrange(
            self._deal(rows, tasks, ["bucket", self._period_name]), layout, resolve
        )

    def _deal(self, rows: DataFrame, tasks: int, levels: list[str]) -> DataFrame:
        return rows.repartition(tasks, *levels)


class SeriesTable(BucketedTable):
    """A `BucketedTable` of time series partitioned by month, whose rows are shuffled to write tasks in chunks."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: str,
        time: str = "datetime",
        buckets: int = 1,
    ) -> None:
        super().__init__(spark, path, schema, key, partition_by_month(time), buckets)
        self.time = time

    def _deal(self, rows: DataFrame, tasks: int, levels: list[str]) -> DataFrame:
        return shuffle_by_key(rows, levels, [self.key, self.time], tasks)


def in_groups(
    rows: DataFrame, groups: DataFrame, key: str, grain: Column, how: str = "left_semi"
) -> DataFrame:
    """Semi-join `rows` to `groups` on `key` and `grain`. Pass "left_anti" to get the unmatched rows instead."""
    group_keys = groups.select(key, grain.alias("_grain")).distinct()
    return bloom_filtered_join(
        rows.withColumn("_grain", grain), group_keys, [key, "_grain"], how, rows.columns
    ).drop("_grain")


def in_small_groups(
    rows: DataFrame, groups: DataFrame, key: str, grain: Column, how: str = "left_semi"
) -> DataFrame:
    """Filter like `in_groups`, for a grain as fine as a day, where no salting is needed.

    These groups are never broadcast: keys and dates compress so well that Spark mistakes millions for a small table.
    """
    return align_series(
        rows,
        groups.select(key, grain.alias("_grain")),
        [key],
        how,
        grain == F.col("_grain"),
    )


def _parse_partition_period(partition: str) -> str:
    return partition.rpartition("=")[2]

"""JDBC reader for source tables in SQL databases."""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date
from decimal import Decimal
from heapq import heapify, heappop, heappush
from itertools import chain, pairwise
from os.path import commonprefix

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from windsift.operators.joins import semi_join
from windsift.sources.predicates import KeyBatch, iter_key_batches, to_sql_literal
from windsift.sources.schemas import get_column_types
from windsift.storage.scratch import materialize

# The column used to range-partition each table for parallel reads.
SPLIT_COLUMNS = {
    "generators": "gen_id",
    "generator_locations": "gen_id",
    "locations": "loc_id",
    "location_stations": "loc_id",
    "stations": "stnum",
    "observations": "seq",
    "forecasts": "seq",
    "meter_readings": "seq",
    "units": "bmu_id",
    "acceptances": "sett_date",
    "constraint_bids": "sett_date",
    "settlement_calendar": "sett_date",
}
_ALWAYS_TRUE = "1 = 1"


@dataclass(frozen=True)
class DatabaseSource:
    """A SQL database read over JDBC.

    Integer and date filters are pushed down. String and timestamp filters are evaluated in Spark, because a database
    may ignore case or trailing spaces, and JDBC converts timestamps using the machine's time zone.

    Attributes:
        url: the JDBC URL.
        options: additional options for Spark's JDBC reader, such as `user` and `password`.
        relations: maps a source table to its name in the database or to a parenthesized, aliased subquery.
        connections: the maximum number of concurrent tasks reading one table.
        split_columns: overrides for `SPLIT_COLUMNS`, such as an indexed column; an empty name reads with one task.
        add_seconds: the SQL template for adding `{seconds}` to `{time}`; set it if the driver lacks this JDBC function.
        keys_per_statement: the maximum number of keys that the database accepts in an IN list.
    """

    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    relations: Mapping[str, str] = field(default_factory=dict)
    connections: int = 8
    split_columns: Mapping[str, str] = field(default_factory=dict)
    add_seconds: str = "{{fn TIMESTAMPADD(SQL_TSI_SECOND, {seconds}, {time})}}"
    keys_per_statement: int = 1000

    def query(
        self, spark: SparkSession, sql: str, split_column: str | None = None
    ) -> DataFrame:
        """Run `sql` in the database and return the result. Pass `split_column` to read a large result in parallel."""
        relation = f"({sql}) result_rows"
        return self._load(
            spark,
            relation,
            self._ranges(spark, relation, split_column, self.connections),
        )

    def read(
        self, spark: SparkSession, table: str, conditions: Sequence[str] = ()
    ) -> DataFrame:
        """Read the rows of a table that match all SQL `conditions`, which are evaluated in the database."""
        relation = self.relation(table)
        ranges = self._ranges(
            spark, relation, self._split_column(table), self.connections
        )
        return self._load(
            spark,
            relation,
            [_combine_conditions(predicate, *conditions) for predicate in ranges],
            get_column_types(table),
        )

    def read_keys(
        self, table: str, column: str, keys: DataFrame, conditions: Sequence[str] = ()
    ) -> DataFrame:
        """Read rows whose `column` exactly matches a value in `keys`, a single-column DataFrame of any size.

        Keys are pushed down in batches. The database returns rows for other keys only if its collation treats them as
        equal, and Spark filters those out. Rows are first counted per batch. A batch larger than one connection's
        share, such as one with a hot key, is split into ranges, and the statements are balanced across connections.
        """
        spark = keys.sparkSession
        relation = self.relation(table)
        declared_types = get_column_types(table)
        keys = materialize(
            keys.toDF(column)
            .select(F.col(column).cast(declared_types[column]))
            .dropna()
            .distinct(),
            "keys",
        )
        batches = list(
            iter_key_batches(
                keys, self.stored_types(spark, table)[column], self.keys_per_statement
            )
        )
        if not batches:
            return self._load(spark, relation, ["1 = 0"], declared_types)

        row_counts = (
            self._count_rows(spark, relation, column, batches, conditions)
            if len(batches) > 1
            else [1]
        )
        statements = []
        rows_per_connection = sum(row_counts) / self.connections
        for batch_index, (batch, n_rows) in enumerate(zip(batches, row_counts)):
            batch_filter, n_partitions = _combine_conditions(
                batch.condition, *conditions
            ), (self.connections if n_rows > rows_per_connection else 1)
            ranges = self._ranges(
                spark, relation, self._split_column(table), n_partitions, batch_filter
            )
            statements += [
                (
                    n_rows / len(ranges),
                    batch_index,
                    _combine_conditions(predicate, batch_filter),
                )
                for predicate in ranges
            ]
        _, batch_indices, predicates = zip(
            *_balance_statements(statements, self.connections)
        )

        df = self._load(spark, relation, predicates, declared_types)
        key_col = F.col(column).cast(declared_types[column])
        if declared_types[column] != "string":
            return df.coalesce(self.connections)
        # The database may treat keys in different batches as equal. Keep a row only in the batch with its exact key.
        batch_bounds = F.from_json(
            F.lit(json.dumps([batches[i][1:] for i in batch_indices])),
            "array<array<string>>",
        )
        partition_bounds = batch_bounds[F.spark_partition_id()]
        df = df.filter(
            key_col.between(partition_bounds[0], partition_bounds[1])
        ).coalesce(self.connections)
        return semi_join(df, keys, [column], spread=df.columns)

    def relation(self, table: str) -> str:
        """Return the table name or subquery to use in a FROM clause."""
        return self.relations.get(table, table)

    def stored_types(self, spark: SparkSession, table: str) -> dict[str, str]:
        """Return the Spark type of each column as stored in the database, keyed by lowercase column name."""
        return {
            name.lower(): dtype
            for name, dtype in self._reader(spark)
            .jdbc(self.url, self.relation(table))
            .dtypes
        }

    def _reader(self, spark: SparkSession) -> DataFrameReader:
        return spark.read.options(**{"fetchsize": "10000", **self.options})

    def _split_column(self, table: str) -> str:
        return self.split_columns.get(table, SPLIT_COLUMNS[table])

    def _count_rows(
        self,
        spark: SparkSession,
        relation: str,
        column: str,
        batches: Sequence[KeyBatch],
        conditions: Sequence[str],
    ) -> list[int]:
        count_sql = f"SELECT {column}, COUNT(*) AS n_rows FROM {relation} WHERE {_combine_conditions(*conditions)} GROUP BY {column}"
        key_counts = self._reader(spark).jdbc(
            self.url,
            f"({count_sql}) counted",
            predicates=[x.condition for x in batches],
        )
        counts_with_batch = key_counts.withColumn(
            "batch", F.spark_partition_id()
        ).coalesce(self.connections)
        row_counts = dict(
            counts_with_batch.groupBy("batch")
            .agg(F.sum("n_rows").cast("long"))
            .collect()
        )
        return [row_counts.get(i, 0) for i in range(len(batches))]

    def _load(
        self,
        spark: SparkSession,
        relation: str,
        predicates: Sequence[str],
        declared_types: Mapping[str, str] | None = None,
    ) -> DataFrame:
        reader = self._reader(spark)
        stored_types = dict(self._reader(spark).jdbc(self.url, relation).dtypes)
        timestamp_cols = [
            name
            for name, dtype in stored_types.items()
            if dtype.startswith("timestamp")
        ]
        decimal_overrides = {
            name: declared_types[name.lower()]
            for name, dtype in stored_types.items()
            if dtype.startswith("decimal") and name.lower() in (declared_types or {})
        }
        if custom_schema := dict.fromkeys(timestamp_cols, "string") | decimal_overrides:
            reader.option(
                "customSchema",
                ", ".join(f"`{name}` {dtype}" for name, dtype in custom_schema.items()),
            )

        df = reader.jdbc(self.url, relation, predicates=list(predicates))

        # Spark only pushes down filters on bare columns, so wrapping a column in a function prevents pushdown.
        string_cols = {
            name: F.concat(df[name], F.lit(""))
            for name, dtype in df.dtypes
            if dtype == "string"
        }
        return df.withColumns(
            string_cols
            | {name: string_cols[name].cast("timestamp_ntz") for name in timestamp_cols}
        )

    def _ranges(
        self,
        spark: SparkSession,
        relation: str,
        column: str | None,
        n_partitions: int,
        condition: str = _ALWAYS_TRUE,
    ) -> list[str]:
        """Build range predicates so each row matches exactly one, however the database sorts the split points."""
        if not column or n_partitions < 2:
            return [_ALWAYS_TRUE]
        bounds_sql = f"(SELECT MIN({column}) AS low, MAX({column}) AS high FROM {relation} WHERE {condition}) bounds"
        bounds = self._reader(spark).jdbc(self.url, bounds_sql)
        (low, high), dtype = (
            bounds.selectExpr("string(low)", "string(high)").first(),
            bounds.dtypes[0][1],
        )
        if low == high:
            return [_ALWAYS_TRUE]
        split_points = [
            to_sql_literal(point, dtype)
            for point in dict.fromkeys(
                _compute_split_points(low, high, dtype, n_partitions)
            )
        ]
        lower_bounds = [f"{column} >= {point}" for point in split_points]
        ranges = [
            " AND ".join([*lower_bounds[:i], f"{column} < {point}"])
            for i, point in enumerate(split_points)
        ]
        return [
            f"{ranges[0]} OR {column} IS NULL",
            *ranges[1:],
            " AND ".join(lower_bounds),
        ]


def _combine_conditions(*conditions: str) -> str:
    return " AND ".join(f"({condition})" for condition in conditions) or _ALWAYS_TRUE


def _balance_statements(statements: list[tuple], connections: int) -> list[tuple]:
    """Order `(size, ...)` statements so that the contiguous groups formed by `coalesce` have similar total sizes."""
    boundaries = [len(statements) * i // connections for i in range(connections + 1)]
    buckets: list[list[tuple]] = [[] for _ in range(connections)]
    load_heap = [
        (0.0, stop - start, i)
        for i, (start, stop) in enumerate(pairwise(boundaries))
        if stop > start
    ]
    heapify(load_heap)
    for statement in sorted(statements, reverse=True):
        load, free_slots, bucket_index = heappop(load_heap)
        buckets[bucket_index].append(statement)
        if free_slots > 1:
            heappush(load_heap, (load + statement[0], free_slots - 1, bucket_index))
    return list(chain(*buckets))


def _compute_split_points(
    low: str, high: str, dtype: str, n_partitions: int
) -> list[int | str | date]:
    """Return evenly spaced split points between two bounds given as strings."""

    def interpolate(first: int, last: int) -> list[int]:
        return [
            first + 1 + (last - first) * i // n_partitions
            for i in range(1, n_partitions)
        ]

    if dtype == "string":
        prefix = commonprefix([low, high]).partition("\\")[0]
        first, last = (
            min(ord(bound[len(prefix) :][:1] or "0"), ord("z")) for bound in (low, high)
        )
        return [
            prefix + chr(code)
            for code in interpolate(first, last)
            if chr(code).isalnum()
        ] or [f"{prefix}M"]
    if dtype == "date" or dtype.startswith("timestamp"):
        ordinals = (date.fromisoformat(bound[:10]).toordinal() for bound in (low, high))
        return [date.fromordinal(ordinal) for ordinal in interpolate(*ordinals)]
    return interpolate(int(Decimal(low)), int(Decimal(high)))

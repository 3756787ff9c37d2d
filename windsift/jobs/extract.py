"""Extract the source tables to a staging directory, so downstream jobs put no load on the source systems."""

from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windsift.session import run_concurrently
from windsift.sources.schemas import SCHEMAS, SourceError
from windsift.sources.tables import Tables
from windsift.storage.table import StoredTable


@dataclass(frozen=True)
class StagingArea:
    """A staging directory populated by `extract`. Can be used as the source for either system."""

    folder: str

    def table(self, spark: SparkSession, table: str) -> StoredTable:
        """Return a handle to the staged copy of `table`."""
        return StoredTable(spark, f"{self.folder}/{table}", SCHEMAS[table])

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        staged_table = self.table(spark, table)
        if not staged_table.exists():
            raise SourceError(f"Table {table} hasn't been staged in {self.folder}")
        return staged_table.read()


def extract(tables: Tables, path: str) -> Tables:
    """Stage all tables in `path` with their declared schemas, overwriting earlier copies, and return the copies."""
    spark = tables.check().spark
    staging_area = StagingArea(path)
    run_concurrently(
        spark,
        [
            partial(staging_area.table(spark, name).replace, tables[name])
            for name in SCHEMAS
        ],
    )
    return Tables.from_systems(spark, staging_area, staging_area)


def null_profile(tables: Tables) -> DataFrame:
    """Compute row and null counts for every column of every table, scanning each table once."""

    def profile_table(table: str) -> DataFrame:
        df = tables[table]
        counts_df = df.agg(
            F.count("*").alias("n_rows"),
            *[F.count(name).alias(name) for name in df.columns],
        )
        return counts_df.unpivot(
            "n_rows", df.columns, "column_name", "n_filled"
        ).select(
            F.lit(table).alias("table_name"),
            "column_name",
            "n_rows",
            (F.col("n_rows") - F.col("n_filled")).alias("n_null"),
        )

    return reduce(DataFrame.union, map(profile_table, SCHEMAS))

"""Uniform access to a job's source tables, regardless of where each is stored."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial
from os import PathLike
from typing import Protocol, Self

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from windsift.session import run_concurrently
from windsift.sources.schemas import (
    FORECASTING_SCHEMAS,
    SCHEMAS,
    SETTLEMENT_SCHEMAS,
    SourceError,
    conform_to_schema,
)


class Source(Protocol):
    """A data source that provides tables by name."""

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        """Read the table as stored in this source."""


@dataclass(frozen=True)
class ParquetSource:
    """A directory with one `<table>.parquet` file or subdirectory per table."""

    folder: str

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        # Applying the declared schema here would read a missing column as nulls instead of failing.
        return spark.read.parquet(f"{self.folder}/{table}.parquet")


class Tables:
    """Source tables by name, opened lazily and conformed to their declared schemas.

    Each table is read from a `Source` or supplied as a DataFrame.
    """

    def __init__(
        self, spark: SparkSession, origins: Mapping[str, Source | DataFrame]
    ) -> None:
        if unknown_tables := sorted(origins.keys() - SCHEMAS.keys()):
            raise SourceError(
                f"No schema is declared for table {', '.join(unknown_tables)}"
            )
        self.spark = spark
        self._origins = dict(origins)
        self._opened: dict[str, DataFrame] = {}

    @classmethod
    def from_systems(
        cls, spark: SparkSession, forecasting: Source, settlement: Source
    ) -> Self:
        """Create the table set from the forecasting and settlement sources."""
        origins = dict.fromkeys(FORECASTING_SCHEMAS, forecasting) | dict.fromkeys(
            SETTLEMENT_SCHEMAS, settlement
        )
        return cls(spark, origins)

    @classmethod
    def open(cls, spark: SparkSession, source: "Input") -> "Tables":
        """Create the table set from a directory of Parquet extracts, or reuse an existing `Tables` or `Run`."""
        if isinstance(source, str | PathLike):
            parquet_source = ParquetSource(str(source))
            return cls.from_systems(spark, parquet_source, parquet_source)
        return source if isinstance(source, Tables) else source.tables

    def __getitem__(self, table: str) -> DataFrame:
        if table not in self._opened:
            self._opened[table] = conform_to_schema(self._read(table), table)
        return self._opened[table]

    def origin(self, table: str) -> Source | DataFrame | None:
        """Return the source or DataFrame configured for a table, or None if there is none."""
        return self._origins.get(table)

    def check(self) -> Self:
        """Open every table eagerly so that a missing table or column fails the job before it writes."""
        run_concurrently(
            self.spark,
            [partial(self.__getitem__, t) for t in SCHEMAS if t not in self._opened],
        )
        return self

    def replace(self, **origins: Source | DataFrame) -> Self:
        """Return a copy with the sources of the named tables overridden."""
        replaced = type(self)(self.spark, self._origins | origins)
        replaced._opened = {
            table: df for table, df in self._opened.items() if table not in origins
        }
        return replaced

    def _read(self, table: str) -> DataFrame:
        if table not in self._origins:
            raise SourceError(f"No source was given for table {table}")
        origin = self._origins[table]
        try:
            return (
                origin
                if isinstance(origin, DataFrame)
                else origin.read(self.spark, table)
            )
        except (PySparkException, Py4JJavaError) as error:
            raise SourceError(f"Table {table} can't be read") from error


class Run(Protocol):
    """A pipeline run that exposes its source tables, such as a `Fleet`."""

    tables: Tables


# Input to a named query: a directory of Parquet extracts, tables from any other sources, or an existing run to reuse.
Input = str | PathLike | Tables | Run

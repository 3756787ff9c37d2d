"""Row filters, written on stored columns so that they reach the scan."""

from collections.abc import Iterable, Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from windsift.functions.times import gmt_literal, shift_time
from windsift.operators.joins import semi_join


def filter_active_as_of(rows: DataFrame, end: str, moment: datetime) -> DataFrame:
    """The rows whose `end` is open or strictly after `moment`."""
    return rows.filter(F.isnull(end) | (F.col(end) > gmt_literal(moment)))


def filter_since(rows: DataFrame, column: str, start: date) -> DataFrame:
    """The rows from the day `start` on, whether `column` is a time, a date, ISO text or a YYYYMMDD number."""
    kind = dict(rows.dtypes)[column]
    literal = f"{start:%Y%m%d}" if kind in ("int", "bigint") else f"{start:%Y-%m-%d}"
    return rows.filter(F.col(column) >= F.lit(literal).cast(kind))


def filter_within_horizon(
    rows: DataFrame, target: str, issued: str, horizon: timedelta
) -> DataFrame:
    """The rows whose `target` lies strictly between `issued` and `horizon` after it."""
    return rows.filter(
        (F.col(target) > F.col(issued))
        & (F.col(target) < shift_time(F.col(issued), horizon))
    )


def with_costly(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that is evaluated once, however many later filters test it.

    A filter is pushed below a plain projection, with a copy of `value` for each use. It can't pass a generator.
    """
    return rows.withColumn(name, F.explode(F.array(value)))


def with_non_null_column(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a costly column and drop the rows where it is null."""
    return with_costly(rows, name, value).filter(F.isnotnull(name))


def filter_keys(
    rows: DataFrame,
    key: str,
    values: DataFrame | Iterable,
    spread: Sequence[str] | None = None,
) -> DataFrame:
    """The rows whose `key` is among `values`: a short list, or a table of any size with that column.

    For a table, `spread` is as in `join_dimension` and defaults to every column.
    """
    if isinstance(values, DataFrame):
        return semi_join(rows, values, [key], spread or rows.columns)
    return rows.filter(F.col(key).isin(list(values)))

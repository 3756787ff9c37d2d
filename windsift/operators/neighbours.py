"""Skew-safe `lag` over time series, without loading a whole series into one task.

A `lag` over a window partitioned by key sorts all of a key's rows in one task. Here the window is partitioned
by key and day, so it holds at most 86,400 rows for a series with one row per second. Only the first and
last row of each day then go through a window partitioned by key alone.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from windsift.functions.times import gmt_date


def lag_within_days(
    series: DataFrame, keys: Sequence[str], time: str, value_cols: Sequence[str]
) -> DataFrame:
    """Add `<value>_before` from the previous row of the same day, and flag each day's first and last row.

    The `day` column must hold the date of `time`, and is dropped from the result. Input that is already partitioned
    by `day` and any of the keys isn't shuffled again.
    """
    day_window = Window.partitionBy(*keys, "day").orderBy(time)
    lag_cols = {f"{name}_before": F.lag(name).over(day_window) for name in value_cols}
    boundary_flags = {
        "opens_day": F.lag(time).over(day_window).isNull(),
        "closes_day": F.lead(time).over(day_window).isNull(),
    }
    return series.withColumns(lag_cols | boundary_flags).drop("day")


def lag_across_days(
    lagged: DataFrame, keys: Sequence[str], time: str, value_cols: Sequence[str]
) -> DataFrame:
    """Fill in the lags that `lag_within_days` leaves null in each day's first row, and flag each key's first row as `is_first`."""
    key_window = Window.partitionBy(*keys).orderBy(time)
    lag_cols = {f"{name}_before": F.lag(name).over(key_window) for name in value_cols}
    day_first_rows = (
        lagged.filter("opens_day OR closes_day")
        .withColumns(lag_cols | {"is_first": F.lag(time).over(key_window).isNull()})
        .filter("opens_day")
    )
    remaining_rows = lagged.filter("NOT opens_day").withColumn("is_first", F.lit(False))
    return remaining_rows.unionByName(day_first_rows).drop("opens_day", "closes_day")


def with_previous(
    series: DataFrame, keys: Sequence[str], time: str, value_cols: Sequence[str]
) -> DataFrame:
    """Add `is_first`, and `<value>_before` from the key's previous row regardless of the time gap."""
    lagged = lag_within_days(
        series.withColumn("day", gmt_date(time)), keys, time, value_cols
    )
    return lag_across_days(lagged, keys, time, value_cols)

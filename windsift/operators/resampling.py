"""As-of joins and interpolation for time series."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from windsift.functions.times import (
    HALF_HOUR_SECONDS,
    epoch_seconds,
    floor_half_hour_index,
    half_hour_index_to_time,
    shift_time,
)
from windsift.operators.joins import align_series
from windsift.operators.neighbours import with_previous


def join_as_of(
    df: DataFrame,
    points: DataFrame,
    key: str,
    time: str,
    point_time: str,
    tolerance: timedelta,
) -> DataFrame:
    """Join each row to its key's latest point that is at most `tolerance` old, or to nulls if there is none.

    `points` must have at most one row per key and time. Each point is replicated into the few half-hour buckets
    that its tolerance covers, which makes this an equi-join that spreads hot keys across partitions by time.
    """
    start = F.col(point_time)
    end = shift_time(start, tolerance)
    bucketed_points = points.withColumn(
        "_mark",
        F.explode(F.sequence(floor_half_hour_index(start), floor_half_hour_index(end))),
    )
    bucketed_points = bucketed_points.withColumn(
        "_next", F.lead(start).over(Window.partitionBy(key, "_mark").orderBy(start))
    )
    is_current = F.col(time).between(start, end) & (
        F.isnull("_next") | (F.col(time) < F.col("_next"))
    )
    bucketed_df = df.withColumn("_mark", floor_half_hour_index(F.col(time)))
    return align_series(
        bucketed_df, bucketed_points, [key, "_mark"], "left", where=is_current
    ).drop("_mark", "_next")


def interpolate_to_half_hours(
    series: DataFrame, key: str, time: str, value_col: str, max_gap: timedelta
) -> DataFrame:
    """Resample the series to a half-hourly grid, linearly interpolating across gaps of up to `max_gap`.

    `interpolated` is false where the series has a row exactly on the grid. Longer gaps are left entirely unfilled.
    """
    prev_time = F.col(f"{time}_before")
    prev_value = F.col(f"{value_col}_before")
    within_max_gap = F.col(time) <= shift_time(prev_time, max_gap)
    points = with_previous(
        series.select(key, time, value_col), [key], time, [time, value_col]
    ).withColumns(
        {
            "_to": epoch_seconds(F.col(time)),
            "_from": F.when(within_max_gap, epoch_seconds(prev_time)),
        }
    )

    # Each point emits the grid times in (previous time, own time]. After a longer gap, only its own time can qualify.
    start = F.coalesce("_from", F.col("_to") - 1)
    end = F.col("_to")
    first_index = F.floor(start / HALF_HOUR_SECONDS) + 1
    last_index = F.floor(end / HALF_HOUR_SECONDS)
    grid = points.withColumn(
        "_mark",
        F.explode(
            F.when(first_index <= last_index, F.sequence(first_index, last_index))
        ),
    )

    grid_seconds = F.col("_mark") * HALF_HOUR_SECONDS
    interpolated_value = prev_value + (F.col(value_col) - prev_value) * (
        grid_seconds - start
    ) / (end - start)
    return grid.select(
        key,
        half_hour_index_to_time(F.col("_mark")).alias(time),
        F.when(grid_seconds < end, interpolated_value)
        .otherwise(F.col(value_col))
        .alias(value_col),
        (grid_seconds < end).alias("interpolated"),
    )

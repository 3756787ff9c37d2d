"""Skew-safe trailing window aggregates, without loading a whole series into one task."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from windsift.functions.times import epoch_seconds

# Block length as a multiple of the lookback. At this size, the overlap between blocks adds about 3% more rows.
LOOKBACKS_PER_BLOCK = 32


def with_trailing_aggregates(
    series: DataFrame,
    key: str,
    time: str,
    farthest: timedelta,
    nearest: timedelta = timedelta(0),
    **aggregates: Column
) -> DataFrame:
    """Add `aggregates` over the key's rows from `farthest` to `nearest` before each row, bounds inclusive.

    The series is partitioned into time blocks, and each block also gets a copy of the end of the previous one.
    Times and durations are measured in whole seconds.
    """
    lookback_seconds = int(farthest.total_seconds())
    gap_seconds = int(nearest.total_seconds())
    block_seconds = max(lookback_seconds, 1) * LOOKBACKS_PER_BLOCK
    own_block, last_block = (
        F.floor((F.col("_second") + offset) / block_seconds)
        for offset in (0, lookback_seconds)
    )
    trailing_window = (
        Window.partitionBy("_block", key)
        .orderBy("_second")
        .rangeBetween(-lookback_seconds, -gap_seconds)
    )
    return (
        series.withColumn("_second", epoch_seconds(F.col(time)))
        .withColumn("_block", F.explode(F.sequence(own_block, last_block)))
        .withColumns(
            {
                name: aggregate.over(trailing_window)
                for name, aggregate in aggregates.items()
            }
        )
        .filter(F.col("_block") == own_block)
        .drop("_second", "_block")
    )

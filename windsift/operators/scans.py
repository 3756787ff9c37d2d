"""Skew-safe prefix scans (running calculations) per key, without loading a whole key into one task.

A window partitioned by key alone sorts all of a key's rows in one task. Here the rows are split into
consecutive blocks. Each block is aggregated to one summary row, a window over the summaries computes each
block's carry-in value from the preceding blocks, and a window within each block produces the per-row results.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from windsift.functions.times import gmt_date
from windsift.operators.joins import align_series, find_high_fanout_keys, join_dimension
from windsift.storage.scratch import materialize

# One day of a series that reports every second, with headroom for corrections.
MAX_BLOCK_ROWS = 100_000

_BLOCK_KEYS = ("_day", "_piece")


class Scan(NamedTuple):
    """A prefix scan, defined in three phases."""

    summarise: Callable[[Column], Column]
    """Aggregate a block to its summary, given the sort key of its rows."""
    combine: Callable[[Column], Column]
    """Aggregate the summaries of the preceding blocks into one carry-in value."""
    finish: Callable[[Column, WindowSpec], Column]
    """Compute a row's result from the carry-in value and the ordered window over its block."""


def row_number() -> Scan:
    """Return a scan for the 1-based row number within each key."""
    return Scan(
        summarise=lambda sort_key: F.count("*"),
        combine=F.sum,
        finish=lambda carry, window: F.coalesce(carry, F.lit(0))
        + F.row_number().over(window),
    )


def previous(column: str) -> Scan:
    """Return a scan for the previous row's value of `column`, which is null in a key's first row."""
    return Scan(
        summarise=lambda sort_key: F.max_by(column, sort_key),
        combine=F.last,
        finish=lambda carry, window: F.when(
            F.row_number().over(window) == 1, carry
        ).otherwise(F.lag(column).over(window)),
    )


def max_before(column: str) -> Scan:
    """Return a scan for the maximum of `column` over all preceding rows, which is null in a key's first row."""
    return Scan(
        summarise=lambda sort_key: F.max(column),
        combine=F.max,
        finish=lambda carry, window: F.greatest(
            carry, F.max(column).over(_preceding_rows(window))
        ),
    )


def scan_rows(
    rows: DataFrame,
    key: str,
    order: Sequence[str],
    max_block_rows: int = MAX_BLOCK_ROWS,
    **scans: Scan,
) -> DataFrame:
    """Add a column for each scan. Any number of rows may share a timestamp. The input is read twice.

    `order` must start with the time column, and neither it nor the key may be null. Rows that tie on all of `order`
    must be exact duplicates. A block is one day of one key. Days with more than `max_block_rows` rows are split
    further by range partitioning, which shuffles only the rows of those days.
    """
    blocks = rows.withColumns({"_day": gmt_date(order[0]), "_piece": F.lit(0)})
    summaries = materialize(_summarise_blocks(blocks, key, order, scans), "blocks")
    within_limit = F.col("_block_rows") <= max_block_rows
    if not summaries.filter(~within_limit).isEmpty():
        oversized_days = materialize(
            summaries.filter(~within_limit).select(key, "_day"), "days"
        )
        sub_blocks = _range_partition(
            join_dimension(
                blocks, oversized_days, [key, "_day"], "left_semi", spread=order
            ),
            key,
            order,
        )
        blocks = join_dimension(
            blocks, oversized_days, [key, "_day"], "left_anti", spread=order
        ).unionByName(sub_blocks)
        summaries = summaries.filter(within_limit).unionByName(
            _summarise_blocks(sub_blocks, key, order, scans)
        )
    return _apply_block_summaries(blocks, summaries, key, order, scans)


def with_previous(
    rows: DataFrame,
    key: str,
    order: Sequence[str],
    column: str,
    max_block_rows: int = MAX_BLOCK_ROWS,
) -> DataFrame:
    """Add `<column>_before` like `scan_rows`, with the same preconditions, for input where most keys have few rows.

    Such input would produce nearly one block summary per row. Keys with up to `max_block_rows` rows therefore use a
    plain window, and only larger keys are split into blocks. The result doesn't depend on that limit.
    """
    output_col = f"{column}_before"
    prev_value = F.lag(column).over(Window.partitionBy(key).orderBy(*order))
    hot_keys = find_high_fanout_keys(rows, key, max_block_rows)
    if hot_keys.isEmpty():
        return rows.withColumn(output_col, prev_value)
    hot_keys = materialize(hot_keys, "crowded")
    regular_rows, hot_rows = (
        join_dimension(rows, hot_keys, [key], how, spread=order)
        for how in ("left_anti", "left_semi")
    )
    scanned = scan_rows(
        hot_rows, key, order, max_block_rows, **{output_col: previous(column)}
    )
    return regular_rows.withColumn(output_col, prev_value).unionByName(scanned)


def _range_partition(rows: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    # The input partition ID breaks ties between duplicates, and is stable across task retries.
    partitioned = rows.withColumn("_piece", F.spark_partition_id()).repartitionByRange(
        key, *order, "_piece"
    )
    return materialize(
        partitioned.withColumn("_piece", F.spark_partition_id()), "pieces"
    )


def _preceding_rows(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _summarise_blocks(
    rows: DataFrame, key: str, order: Sequence[str], scans: Mapping[str, Scan]
) -> DataFrame:
    sort_key = F.col(order[0]) if len(order) == 1 else F.struct(*order)
    summary_cols = [
        scan.summarise(sort_key).alias(name) for name, scan in scans.items()
    ]
    return rows.groupBy(key, *_BLOCK_KEYS).agg(
        F.count("*").alias("_block_rows"), *summary_cols
    )


def _apply_block_summaries(
    rows: DataFrame,
    summaries: DataFrame,
    key: str,
    order: Sequence[str],
    scans: Mapping[str, Scan],
) -> DataFrame:
    preceding_blocks = _preceding_rows(Window.partitionBy(key).orderBy(*_BLOCK_KEYS))
    carry_cols = [
        scan.combine(F.col(name)).over(preceding_blocks).alias(name)
        for name, scan in scans.items()
    ]
    block_window = Window.partitionBy(key, *_BLOCK_KEYS).orderBy(*order)
    return (
        align_series(
            rows, summaries.select(key, *_BLOCK_KEYS, *carry_cols), [key, *_BLOCK_KEYS]
        )
        .withColumns(
            {
                name: scan.finish(F.col(name), block_window)
                for name, scan in scans.items()
            }
        )
        .drop(*_BLOCK_KEYS)
    )

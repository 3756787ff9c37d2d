"""Pair each document with its predecessor in id order, without a single-partition sort of the corpus."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from windsift.llm.expressions import count_below, long_array, unique_column_name
from windsift.llm.runtime import task_count

MAX_BLOCKS = 1 << 16


def with_next_lower(
    docs: DataFrame,
    columns: Sequence[str],
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Add `next_<column>` from the row with the next lower `doc_id`, wrapping around from the lowest to the highest.

    Null ids sort first, ties are broken by `columns`, and a single row is paired with itself. Rows are shuffled once
    into at most `MAX_BLOCKS` id ranges, and the last row of each range is replicated into the next range.
    `transform` can add row-wise derived columns after the shuffle, so that they do not need to be shuffled.
    """
    block_col = unique_column_name(docs, "_block")
    is_replica_col = unique_column_name(docs, "_guest")
    num_blocks = min(MAX_BLOCKS, 8 * task_count(docs, 64 << 20))
    quantiles = F.split(
        F.lit(",".join(str(i / num_blocks) for i in range(num_blocks))), ","
    ).cast("array<double>")
    sort_key = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63)))
    split_points = docs.agg(
        F.percentile_approx(sort_key, quantiles, 4 * num_blocks)
    ).first()[0] or [0]
    upper_bounds = docs.groupBy(
        count_below(split_points, sort_key).alias(block_col)
    ).agg(F.max(sort_key).alias("top"))
    upper_bounds = sorted(row.top for row in upper_bounds.collect()) or [0]

    with_blocks = docs.withColumn(block_col, count_below(upper_bounds, sort_key))
    is_block_max = sort_key == long_array(upper_bounds)[F.col(block_col)]
    with_blocks = with_blocks.withColumn(
        is_replica_col,
        F.explode(F.when(is_block_max, F.lit([False, True])).otherwise(F.lit([False]))),
    )
    partitioned = with_blocks.withColumn(
        block_col,
        (F.col(block_col) + F.col(is_replica_col).cast("int")) % len(upper_bounds),
    ).repartition(block_col)

    window = Window.partitionBy(block_col).orderBy(
        F.desc(is_replica_col), "doc_id", *columns
    )
    predecessor = F.coalesce(F.lag(F.struct(*columns)).over(window), F.struct(*columns))
    neighbour_columns = {f"next_{name}": predecessor[name] for name in columns}
    return (
        transform(partitioned)
        .withColumns(neighbour_columns)
        .filter(~F.col(is_replica_col))
        .drop(block_col, is_replica_col)
    )

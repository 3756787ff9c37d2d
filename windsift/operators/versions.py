"""Deduplication of versioned records.

Superseded rows are pruned before the shuffle, so heavily duplicated rows don't cause skew.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from windsift.operators.joins import join_full_rows, prefilter_facts
from windsift.storage.scratch import materialize

MAX_TIES = 16


def keep_last(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Deduplicate to exactly one row per key, keeping the greatest by `order` even if its other values are null.

    Rows that tie on `order` must be exact duplicates. If `order` is a single column, it must not be null.
    `aggregates` adds or overrides columns with aggregates over all of a key's rows.
    """
    sort_key = F.col(order[0]) if len(order) == 1 else F.struct(*order)
    latest_values = {
        name: F.max(name) if [name] == list(order) else F.max_by(name, sort_key)
        for name in rows.columns
        if name not in keys
    }
    return rows.groupBy(*keys).agg(
        *[value.alias(name) for name, value in (latest_values | aggregates).items()]
    )


def keep_latest_vintage(
    rows: DataFrame, keys: Sequence[str], issued_col: str, max_ties: int = MAX_TIES
) -> DataFrame:
    """Return all rows with each key's latest issue time, including ties and duplicates. Materialized eagerly.

    Rows with a null key or issue time are dropped. This normally takes one scan and one shuffle, in which each task
    sends only its latest few rows per key. Only issues with more than `max_ties` rows are read again, using a join
    that can be split across tasks.
    """
    vintage_cols = [*keys, issued_col]
    latest_first = Window.partitionBy(*keys).orderBy(F.desc(issued_col))
    rank_cols = {
        "_place": F.row_number().over(latest_first),
        "_rank": F.rank().over(latest_first),
    }
    ranked = rows.dropna(subset=vintage_cols).withColumns(rank_cols)
    latest = materialize(
        ranked.filter(f"_place <= {max_ties + 1} AND _rank = 1").drop("_rank"), "newest"
    )
    oversized_vintages = latest.filter(F.col("_place") > max_ties).select(vintage_cols)
    if oversized_vintages.isEmpty():
        return latest.drop("_place")
    complete_vintages = latest.join(
        oversized_vintages, vintage_cols, "left_anti"
    ).select(rows.columns)
    return complete_vintages.union(
        join_full_rows(
            prefilter_facts(rows, oversized_vintages, vintage_cols), oversized_vintages
        )
    )


def keep_greatest(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Like `keep_last`, but `order` may have nulls, which sort lowest, and ties, which the other columns break."""
    sort_key = F.struct(
        *order, *[name for name in rows.columns if name not in (*keys, *order)]
    )
    return (
        rows.groupBy(*keys)
        .agg(F.max(sort_key).alias("greatest"))
        .select(*keys, "greatest.*")
    )

"""Time series packed into one row per key and day, with the day's `seconds` and values stored as arrays.

The key and date are shuffled once per day instead of once per reading, and readings are shuffled as encoded chunks
(see `pieces`). A day has at most 86,400 seconds, so row size is bounded regardless of a series' length or density.
"""

from collections.abc import Sequence
from datetime import timedelta
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windsift.functions.times import gmt_date, epoch_seconds
from windsift.operators import arrays
from windsift.operators.joins import join_dimension
from windsift.operators.pieces import BUNDLE_ROWS, to_arrow_schema, to_ddl
from windsift.operators.versions import keep_last
from windsift.storage.scratch import materialize

# Maximum number of rows per key that may be grouped into days without being deduplicated first.
MAX_VERSIONS = 500_000


class Measure(NamedTuple):
    """A series' double `value` column, where NaN means null, and the integer columns that `order` its versions."""

    value: str
    order: Sequence[str]

    @property
    def schema(self) -> pa.Schema:
        """The Arrow schema of the rows in this measure's day chunks."""
        return to_arrow_schema(
            [
                ("seconds", "int"),
                *[(name, "bigint") for name in self.order],
                (self.value, "double"),
            ]
        )


def pack_days(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    order: Sequence[str],
    skewed_keys: DataFrame,
) -> DataFrame:
    """Return one row per key and `day`, with ascending `seconds` and the latest value at each according to `order`.

    `datetime` must be whole seconds, the `order` columns integers, and `value_col` a double where NaN means null.
    `skewed_keys` holds the keys with more than `MAX_VERSIONS` rows, which are deduplicated in a separate shuffle.
    It does not affect the result.
    """
    measure = Measure(value_col, order)
    return merge_day_chunks(
        pack_day_chunks(df, keys, measure, skewed_keys), keys, measure
    )


def pack_day_chunks(
    df: DataFrame,
    keys: Sequence[str],
    measure: Measure,
    skewed_keys: DataFrame | None = None,
) -> DataFrame:
    """Encode rows as one or more chunks per key and `day`, in the `piece` column. First stage of `pack_days`."""
    value_col, order = measure
    df = df.select(*keys, "datetime", *order, value_col)
    if skewed_keys is not None and not skewed_keys.isEmpty():
        skewed_keys = materialize(skewed_keys, "crowded")
        regular_df, skewed_df = (
            join_dimension(df, skewed_keys, skewed_keys.columns, how)
            for how in ("left_anti", "left_semi")
        )
        df = regular_df.unionByName(keep_last(skewed_df, [*keys, "datetime"], order))
    order_cols = [F.col(name).cast("long") for name in order]
    clean_value = F.nanvl(value_col, F.lit(None)).alias(value_col)
    encode_batches = partial(
        arrays.bundle_days, keys=keys, rank=order, max_rows=BUNDLE_ROWS
    )
    schema = to_ddl([*df.select(*keys).dtypes, ("day", "date"), ("piece", "binary")])
    return df.select(*keys, "datetime", *order_cols, clean_value).mapInArrow(
        encode_batches, schema
    )


def merge_day_chunks(
    chunks: DataFrame, keys: Sequence[str], measure: Measure
) -> DataFrame:
    """Merge chunks into one deduplicated, packed row per key and `day`. Second stage of `pack_days`."""
    days = group_day_chunks(chunks, keys, measure)
    return days.mapInArrow(
        partial(arrays.settle_days, schema=measure.schema),
        _packed_days_schema(days, measure),
    )


def group_day_chunks(
    chunks: DataFrame, keys: Sequence[str], measure: Measure
) -> DataFrame:
    """Collect chunks into the value column by key and `day`. Extra columns must be constant per day, ignoring nulls."""
    extra_cols = [
        F.first(name, ignorenulls=True).alias(name)
        for name in chunks.drop(*keys, "day", "piece").columns
    ]
    return chunks.groupBy(*keys, "day").agg(
        F.collect_list("piece").alias(measure.value), *extra_cols
    )


def collect_day_chunks(
    series: DataFrame, keys: Sequence[str], measure: Measure
) -> DataFrame:
    """Like `group_day_chunks`, but from one row per key and time. Input already partitioned by a key is not shuffled."""
    points = F.collect_list(F.struct("datetime", measure.value)).alias(measure.value)
    return series.groupBy(*keys, gmt_date("datetime").alias("day")).agg(points)


def align_on_seconds(days: DataFrame, left: Measure, right: Measure) -> DataFrame:
    """Inner join each row's two grouped series on `seconds` and pack the result. Days with no matches are dropped."""
    join_batches = partial(
        arrays.match_days, schema=left.schema, their_schema=right.schema
    )
    return days.mapInArrow(join_batches, _packed_days_schema(days, left, right))


def to_singleton_days(rows: DataFrame, values: Sequence[str]) -> DataFrame:
    """Convert each row to a packed day with single-element arrays."""
    seconds = F.pmod(epoch_seconds(F.col("datetime")), F.lit(86_400)).cast("int")
    packed_cols = {"day": gmt_date("datetime"), "seconds": F.array(seconds)} | {
        name: F.array(name) for name in values
    }
    return rows.withColumns(packed_cols).drop("datetime")


def unpack_days(days: DataFrame, values: Sequence[str]) -> DataFrame:
    """Explode `seconds` and the `values` arrays into one row per element, with its `datetime`."""
    dated_df = days.withColumn("datetime", F.col("day").cast("timestamp_ntz"))
    exploded_df = dated_df.select(
        *dated_df.drop("seconds", *values).columns,
        F.inline(F.arrays_zip("seconds", *values)),
    )
    timestamp = F.col("datetime") + F.col("seconds") * F.lit(timedelta(seconds=1))
    return exploded_df.select(
        *exploded_df.drop("seconds", "datetime").columns, timestamp.alias("datetime")
    )


def _packed_days_schema(days: DataFrame, *measures: Measure) -> str:
    values = [measure.value for measure in measures]
    return to_ddl(
        [
            *days.drop(*values).dtypes,
            ("seconds", "array<int>"),
            *[(x, "array<double>") for x in values],
        ]
    )

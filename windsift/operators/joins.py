"""Joins of fact tables to dimensions and to each other."""

from collections.abc import Sequence
from math import isqrt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from windsift.functions.times import epoch_seconds
from windsift.operators.bloom import bloom_filter
from windsift.storage.scratch import materialize

MIN_SALTS = 16
MAX_COPIES = 16
MAX_GROUP_ROWS = 100_000
# Used when the join key includes the time and both sides are large. AQE splits any partitions that are still skewed.
_SMALL_SALT_COUNT = 4


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions."""
    return spark._jsparkSession.sessionState().conf().numShufflePartitions()


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for `df`. It is accurate for scans but far too high after joins."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(df: DataFrame) -> bool:
    """Whether `rows` is within the session's `spark.sql.autoBroadcastJoinThreshold`."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimated_bytes(df) <= threshold


def join_dimension(
    facts: DataFrame,
    dimension: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    spread: Sequence[str] = ("datetime",),
    where: Column | None = None,
    salts: int | None = None,
) -> DataFrame:
    """Join facts to a smaller table on join keys that may be heavily skewed.

    A dimension within the broadcast threshold is left for Spark to broadcast, so the facts aren't shuffled.
    A larger one is salted: each key's facts are distributed over `salts` buckets by a hash of the `spread` columns.
    The default salt count grows with the square root of the shuffle partition count, which balances the size of a hot
    key's buckets against replication of the dimension. No later step can reuse that partitioning, so adaptive query
    execution (AQE) is also free to split partitions that are still skewed, which it won't do otherwise.

    `how` is "inner", "left", "left_semi" or "left_anti". `where` is an additional join condition.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"A {how} join would repeat unmatched dimension rows")
    if fits_broadcast(dimension):
        return _equi_join(facts, dimension, on, how, where)
    salts = salts or max(MIN_SALTS, 2 * isqrt(shuffle_partitions(facts.sparkSession)))
    salted_facts = facts.withColumn("_salt", F.pmod(F.hash(*spread), F.lit(salts)))
    replicated_dimension = dimension.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1)))
    )
    return _equi_join(
        salted_facts, replicated_dimension, [*on, "_salt"], how, where
    ).drop("_salt")


def join_summary(
    facts: DataFrame,
    summary: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    spread: Sequence[str] = ("datetime",),
    where: Column | None = None,
    max_rows: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """Like `join_dimension`, for a table with one row per key whose `n_rows` is the key's approximate fact count.

    Most keys have so few facts that salted copies of their summary row would outweigh them, so each key gets one salt
    per `max_rows` facts. Only keys with multiple salts are broadcast, which is at most one row per `max_rows` facts.
    """
    if how not in ("inner", "left"):
        raise ValueError(
            f"A summary is joined by an inner or a left join, not by a {how} one"
        )
    if fits_broadcast(summary):
        return _equi_join(facts, summary, on, how, where)
    salt_count = F.greatest(F.ceil(F.col("n_rows") / max_rows), F.lit(1)).cast("int")
    hot_keys = summary.filter(F.col("n_rows") > max_rows).select(
        *on, salt_count.alias("_salts")
    )
    salt = F.pmod(F.hash(*spread), F.coalesce("_salts", F.lit(1)))
    salted_facts = (
        _equi_join(facts, F.broadcast(hot_keys), on, "left")
        .withColumn("_salt", salt)
        .drop("_salts")
    )
    replicated_summary = summary.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), salt_count - 1))
    )
    return align_series(
        salted_facts, replicated_summary, [*on, "_salt"], how, where
    ).drop("_salt")


def prefilter_facts(
    facts: DataFrame,
    dimension: DataFrame,
    on: Sequence[str],
    where: Column | None = None,
) -> DataFrame:
    """Filter out, without a shuffle, facts that a later inner join to `dimension` would drop.

    A dimension over the broadcast threshold is applied as a fixed-size Bloom filter, which allows a few false positives
    and ignores `where`. Spark pushes either filter below aggregations and unions, down to the scans. The remaining
    rows therefore depend on table sizes, so never store the result.
    """
    if fits_broadcast(dimension):
        return _equi_join(facts, dimension, on, "left_semi", where)
    return bloom_filter(facts, dimension, on)


def semi_join(
    facts: DataFrame, members: DataFrame, on: Sequence[str], spread: Sequence[str]
) -> DataFrame:
    """Return the facts whose key is in `members`. A Bloom filter drops nearly all other facts before any shuffle."""
    members = members.select(*on)
    prefiltered = facts if fits_broadcast(members) else bloom_filter(facts, members, on)
    return join_dimension(prefiltered, members, on, "left_semi", spread)


def bloom_filtered_join(
    facts: DataFrame,
    members: DataFrame,
    on: Sequence[str],
    how: str,
    spread: Sequence[str],
) -> DataFrame:
    """Run a "left_semi" or "left_anti" join with minimal shuffling, for facts that are cheap to scan three times.

    The fact keys are split into members and non-members, with a Bloom filter for each. A fact that passes only one
    filter is resolved without a shuffle. Only those that pass both go through the exact join.
    """
    members = members.select(*on)
    if not fits_broadcast(members):
        members = materialize(members, "members")
    if fits_broadcast(members):
        return _equi_join(facts, members, on, how)
    non_members = materialize(
        _equi_join(facts.select(*on).distinct(), members, on, "left_anti"), "strangers"
    )
    resolved = bloom_filter(
        facts, non_members if how == "left_semi" else members, on, "left_anti"
    )
    ambiguous = bloom_filter(bloom_filter(facts, non_members, on), members, on)
    return resolved.union(
        join_dimension(ambiguous, members, on, how, spread, salts=_SMALL_SALT_COUNT)
    )


def find_high_fanout_keys(
    dimension: DataFrame, key: str, max_fanout: int = MAX_COPIES
) -> DataFrame:
    """Return the keys for which a join to `dimension` would produce more than `max_fanout` rows per fact."""
    return (
        dimension.groupBy(key).count().filter(F.col("count") > max_fanout).select(key)
    )


def join_valid_at(
    facts: DataFrame,
    dimension: DataFrame,
    key: str,
    time: str,
    start: str,
    end: str,
    how: str = "inner",
) -> DataFrame:
    """Join facts to the dimension rows of their key that are valid at `time`. Bounds are inclusive; nulls never match.

    A fact is compared with all of its key's rows only if there are at most `MAX_COPIES`. High-fanout keys use a binned
    range join that checks only nearby intervals, so the cost is roughly proportional to the number of matches.
    """
    is_valid = F.col(time).between(F.col(start), F.col(end))
    dimension = dimension.filter(F.col(start) <= F.col(end))
    hot_keys = find_high_fanout_keys(dimension, key)
    if hot_keys.isEmpty():
        return join_dimension(facts, dimension, [key], how, [time], is_valid)

    def join_hot_keys(df: DataFrame, join_type: str, spread: str) -> DataFrame:
        return join_dimension(df, hot_keys, [key], join_type, [spread])

    hot_keys = materialize(hot_keys, "crowded")
    regular_facts = join_hot_keys(facts, "left_anti", time)
    regular_intervals = join_hot_keys(dimension, "left_anti", start)
    regular_joined = join_dimension(
        regular_facts, regular_intervals, [key], how, [time], is_valid
    )
    hot_facts = join_hot_keys(facts, "left_semi", time)
    hot_intervals = join_hot_keys(dimension, "left_semi", start)
    matches = join_candidate_intervals(
        hot_facts.select(key, time).distinct(), hot_intervals, key, time, start, end
    ).filter(is_valid)
    if how in ("left_semi", "left_anti"):
        matches = matches.select(key, time).distinct()
    return regular_joined.unionByName(
        join_dimension(
            hot_facts, matches, [key, time], how, facts.columns, salts=_SMALL_SALT_COUNT
        )
    )


def join_candidate_intervals(
    points: DataFrame, intervals: DataFrame, key: str, time: str, start: str, end: str
) -> DataFrame:
    """Join each point to every interval of its key that contains it, plus some that miss it by less than their length.

    Time is binned at several scales, each 16 times wider than the last. An interval uses the widest scale that fits
    within its length and is assigned to the bins it overlaps, at most 17. A point probes its own bin at each scale in
    use. Open-ended and one-minute intervals can therefore be mixed, and there is no bin width to tune.
    """
    length = F.greatest(_to_epoch_seconds(end) - _to_epoch_seconds(start), F.lit(1))
    scaled_intervals = intervals.withColumn("_scale", 4 * (F.length(F.hex(length)) - 1))
    scales = F.lit(
        [scale for (scale,) in scaled_intervals.select("_scale").distinct().collect()]
    ).cast("array<int>")

    def bin_index(time_col: str) -> Column:
        return F.call_function(
            "shiftright", _to_epoch_seconds(time_col), F.col("_scale")
        )

    binned_intervals = scaled_intervals.withColumn(
        "_bin", F.explode(F.sequence(bin_index(start), bin_index(end)))
    )
    binned_points = points.withColumn("_scale", F.explode(scales)).withColumn(
        "_bin", bin_index(time)
    )
    joined = join_dimension(
        binned_points,
        binned_intervals,
        [key, "_scale", "_bin"],
        spread=[time],
        salts=_SMALL_SALT_COUNT,
    )
    return joined.drop("_scale", "_bin")


def align_series(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    where: Column | None = None,
) -> DataFrame:
    """Sort-merge join two fact tables on keys that include the time, with no rounding or tolerance.

    Including the time spreads a hot key across all partitions. Neither side is ever broadcast: series compress
    so well that their file size is a poor estimate of their size in memory.
    """
    return _equi_join(left, right.hint("merge"), on, how, where)


def exclude_periods(
    series: DataFrame, periods: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Return the rows of `series` whose key and time don't occur in `periods`."""
    return _equi_join(series, periods.select(*on), on, "left_anti")


def join_full_rows(df: DataFrame, selected_keys: DataFrame) -> DataFrame:
    """Return the full rows of `df` that match `selected_keys` on all of its columns, keeping ties and duplicates.

    Unlike a ranking window, this lets AQE split a very large group of ties across tasks.
    """
    return align_series(df, selected_keys, selected_keys.columns, "left_semi")


def filter_groups_with_match(
    daily_df: DataFrame, key: str, condition: Column
) -> DataFrame:
    """Return all rows of the keys that have at least one row satisfying `condition`.

    `daily_df` must have at most one row per key and calendar day, which bounds the window partition size.
    """
    has_match = F.bool_or(condition).over(Window.partitionBy(key))
    return daily_df.withColumn("_opened", has_match).filter("_opened").drop("_opened")


def _to_epoch_seconds(time: str) -> Column:
    return epoch_seconds(F.col(time).cast("timestamp_ntz"))


def _equi_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str,
    where: Column | None = None,
) -> DataFrame:
    """Equi-join with an optional extra condition, preserving the column order of `left`."""
    right_aliases = {key: f"_their_{key}" for key in on}
    keys_match = F.expr(" AND ".join(f"`{key}` = `{right_aliases[key]}`" for key in on))
    joined = left.join(
        right.withColumnsRenamed(right_aliases),
        keys_match if where is None else keys_match & where,
        how,
    )
    return joined.drop(*right_aliases.values())

"""Data quality checks and profiling for the meter feeds."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from windsift.functions.times import (
    HALF_HOUR,
    gmt_date,
    ceil_half_hour_index,
    floor_half_hour_index,
    shift_time,
)
from windsift.operators.neighbours import lag_across_days, lag_within_days
from windsift.operators.series import repeated_runs
from windsift.plans.metering import READING_KEYS, with_capacity
from windsift.storage.scratch import materialize

# HyperLogLog sketches with 2^14 registers use at most 16 kB and have a standard error of 0.8%.
SKETCH_PRECISION = 14


def find_stuck_runs(meter_series: DataFrame, generators: DataFrame) -> DataFrame:
    """Find runs of consecutive identical readings, excluding those at the generator's capacity."""
    runs = with_capacity(
        repeated_runs(meter_series, *READING_KEYS, "gen_mw"),
        generators,
        time="run_start",
    )
    return runs.filter(~F.equal_null("gen_mw", "capacity")).drop("capacity")


def find_gaps(meter_series: DataFrame) -> DataFrame:
    """Find gaps of over 30 minutes between a generator's non-null readings and count the missing half-hour slots."""
    non_null_df = meter_series.filter(F.isnotnull("gen_mw")).select(
        *READING_KEYS, gmt_date("datetime").alias("day")
    )
    start = F.col("datetime_before")
    end = F.col("datetime")
    is_gap = end > shift_time(start, HALF_HOUR)
    lagged_df = lag_within_days(non_null_df, ["gen_id"], "datetime", ["datetime"])
    candidates = materialize(
        lagged_df.filter(is_gap | F.col("opens_day") | F.col("closes_day")), "gaps"
    )
    n_missing = ceil_half_hour_index(end) - floor_half_hour_index(start) - 1
    return (
        lag_across_days(candidates, ["gen_id"], "datetime", ["datetime"])
        .filter(is_gap)
        .select(
            "gen_id",
            start.alias("gap_start"),
            end.alias("gap_end"),
            n_missing.alias("n_missing"),
        )
    )


def count_late_and_revised_readings(
    cleaned_df: DataFrame, late_after: timedelta = timedelta(hours=48)
) -> DataFrame:
    """Count each generator's late-arriving readings and those whose final value differs from the first."""
    arrival_delay = F.min("loaded_at") - F.col("datetime")
    readings = cleaned_df.groupBy(*READING_KEYS).agg(
        F.floor(arrival_delay.cast("decimal(20, 6)")).cast("long").alias("delay"),
        (~F.equal_null(F.min_by("gen_mw", "seq"), F.max_by("gen_mw", "seq"))).alias(
            "revised"
        ),
    )
    return readings.groupBy("gen_id").agg(
        F.count("*").alias("n_readings"),
        F.count_if(F.col("delay") > late_after.total_seconds()).alias("n_late"),
        F.count_if("revised").alias("n_revised"),
        F.max("delay").alias("max_delay_seconds"),
    )


def find_heavy_feeds(readings: DataFrame, min_share: float = 0.004) -> DataFrame:
    """Find generators that account for at least `min_share` of all raw rows.

    Counts are exact. Partial aggregation emits one count per generator per task, so a sketch would save little.
    """
    counts = (
        readings.filter(F.isnotnull("gen_id"))
        .groupBy("gen_id")
        .agg(F.count("*").alias("n_rows"))
    )
    counts = materialize(counts, "counts")
    counts_with_total = counts.withColumn(
        "total_rows", counts.agg(F.sum("n_rows")).scalar()
    )
    return counts_with_total.filter(F.col("n_rows") / F.col("total_rows") >= min_share)


def estimate_reporting_counts(cleaned_df: DataFrame) -> DataFrame:
    """Estimate distinct generators and readings per load date, plus cumulative distinct readings.

    Only sketches are shuffled. The cumulative count uses a window over just one row per calendar day.
    """
    daily_sketches = cleaned_df.groupBy(gmt_date("loaded_at").alias("load_date")).agg(
        F.count("*").alias("n_rows"),
        F.hll_sketch_agg("gen_id", SKETCH_PRECISION).alias("generators"),
        F.hll_sketch_agg(F.xxhash64(*READING_KEYS), SKETCH_PRECISION).alias("readings"),
    )
    cumulative_sketch = F.hll_union_agg("readings").over(Window.orderBy("load_date"))
    return daily_sketches.select(
        "load_date",
        "n_rows",
        F.hll_sketch_estimate("generators").alias("n_generators"),
        F.hll_sketch_estimate("readings").alias("n_readings"),
        F.hll_sketch_estimate(cumulative_sketch).alias("n_readings_to_date"),
    )

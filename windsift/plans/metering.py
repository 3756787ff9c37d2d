"""Clean, deduplicate and aggregate metered output."""

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windsift.functions.measures import floor_at
from windsift.functions.times import gmt_literal, text_timestamp
from windsift.operators.days import MAX_VERSIONS, Measure, pack_day_chunks
from windsift.operators.filters import filter_since, with_non_null_column
from windsift.operators.joins import (
    find_high_fanout_keys,
    join_dimension,
    prefilter_facts,
)
from windsift.operators.versions import keep_last
from windsift.settings import Settings

READING_KEYS = ("gen_id", "datetime")
OUTPUT_MEASURE = Measure("gen_mw", ["seq"])


def clean_readings(readings: DataFrame, settings: Settings) -> DataFrame:
    """Return readings with a generator ID and a valid timestamp since the history start, including `loaded_at`.

    An idle farm draws power from the grid, so negative output is clamped to 0.
    """
    recent = filter_since(
        readings.filter(F.isnotnull("gen_id")),
        "metered_datetime",
        settings.history_start,
    )
    parsed = with_non_null_column(
        recent, "datetime", text_timestamp(F.col("metered_datetime"))
    )
    return parsed.select(
        *READING_KEYS, floor_at(F.col("gen_mw")).alias("gen_mw"), "seq", "loaded_at"
    )


def metered_output(readings: DataFrame, settings: Settings) -> DataFrame:
    """Return `clean_readings` without the `loaded_at` column."""
    return clean_readings(readings, settings).drop("loaded_at")


def meter_series(readings: DataFrame, settings: Settings) -> DataFrame:
    """Deduplicate readings, keeping the last loaded one per generator and timestamp."""
    return keep_last(metered_output(readings, settings), READING_KEYS, ["seq"])


def filter_pairable(output: DataFrame, routes: DataFrame) -> DataFrame:
    """Prefilter to a superset of the readings that can be joined to wind through `routes`.

    Only forecasts can have timestamps that are not on a whole minute.
    """
    on_minute_values = F.when(F.col("observed"), F.lit([True])).otherwise(
        F.lit([True, False])
    )
    filter_keys = routes.select(
        "gen_id", F.explode(on_minute_values).alias("_on_minute")
    )
    flagged = output.withColumn("_on_minute", F.second("datetime") == 0)
    return prefilter_facts(flagged, filter_keys, filter_keys.columns).drop("_on_minute")


def meter_day_chunks(
    readings: DataFrame, settings: Settings, routes: DataFrame | None = None
) -> DataFrame:
    """Pack `metered_output` into day chunks, applying `filter_pairable` first if `routes` is given."""
    versions = metered_output(readings, settings)
    filtered = versions if routes is None else filter_pairable(versions, routes)
    return pack_day_chunks(
        filtered,
        ["gen_id"],
        OUTPUT_MEASURE,
        find_high_fanout_keys(readings, "gen_id", MAX_VERSIONS),
    )


def versioned_meter_series(readings: DataFrame, settings: Settings) -> DataFrame:
    """Return `meter_series` with `n_versions`, the number of distinct records for each reading."""
    return keep_last(
        metered_output(readings, settings),
        READING_KEYS,
        ["seq"],
        n_versions=F.count_distinct("seq"),
    )


def find_late_data_generators(
    readings: DataFrame, settings: Settings, before: date, loaded_since: datetime
) -> DataFrame:
    """Return the generators to rebuild because of late-arriving data.

    A reading is late if it is dated earlier than `before` and was loaded at or after `loaded_since`.
    """
    is_late = (F.col("datetime") < gmt_literal(before)) & (
        F.col("loaded_at") >= gmt_literal(loaded_since)
    )
    return (
        clean_readings(readings, settings).filter(is_late).select("gen_id").distinct()
    )


def output_totals(series: DataFrame, *keys: str) -> DataFrame:
    """Return the row count, time range and total output per group, for reconciling stored series."""
    return series.groupBy(*keys).agg(
        F.count("*").alias("n_rows"),
        F.min("datetime").alias("first_datetime"),
        F.max("datetime").alias("last_datetime"),
        F.sum("gen_mw").alias("sum_mw"),
    )


def with_capacity(
    df: DataFrame, generators: DataFrame, time: str = "datetime"
) -> DataFrame:
    """Add the generator's `capacity` to each row, or null if the generator is unknown."""
    return join_dimension(
        df, generators.select("gen_id", "capacity"), ["gen_id"], "left", spread=[time]
    )


def with_load_factor(df: DataFrame) -> DataFrame:
    """Keep rows whose output is non-null and does not exceed a positive `capacity`, and add `load_factor`."""
    valid_df = df.filter(
        (F.col("capacity") > 0) & (F.col("gen_mw") <= F.col("capacity"))
    )
    return valid_df.withColumn("load_factor", F.try_divide("gen_mw", "capacity"))

"""The rebuild's aggregation, sorting and deduplication steps as standalone queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windsift.operators import joins, series, versions
from windsift.plans.fleet import Fleet
from windsift.plans.history import select_best_mappings
from windsift.plans.roster import MAPPING_COLUMNS
from windsift.plans.wind import decode_dated_observations
from windsift.settings import APRIL_2011, Settings
from windsift.sources.tables import Input, Tables


def _load_observations(
    spark: SparkSession, source: Input, settings: Settings
) -> DataFrame:
    return decode_dated_observations(
        Tables.open(spark, source)["observations"], settings
    )


def distinct_rows(spark: SparkSession, source: Input) -> DataFrame:
    """Deduplicate the generator-to-location mapping."""
    return Tables.open(spark, source)["generator_locations"].distinct()


def count_by_key(spark: SparkSession, source: Input) -> DataFrame:
    """Count raw readings per generator ID."""
    return (
        Tables.open(spark, source)["meter_readings"]
        .groupBy("gen_id")
        .agg(F.count("*").alias("n_rows"))
    )


def group_max(
    spark: SparkSession, source: Input, settings: Settings = APRIL_2011
) -> DataFrame:
    """Return the sequence number of the last loaded observation for each station and timestamp."""
    return (
        _load_observations(spark, source, settings)
        .groupBy("stnum", "datetime")
        .agg(F.max("seq").alias("seq"))
    )


def join_back(
    spark: SparkSession, source: Input, settings: Settings = APRIL_2011
) -> DataFrame:
    """Return the last loaded observation for each station and timestamp, including duplicate deliveries."""
    return joins.join_full_rows(
        _load_observations(spark, source, settings), group_max(spark, source, settings)
    )


def latest_vintage(spark: SparkSession, source: Input) -> DataFrame:
    """Return all rows of the latest issue for each location and target time, ignoring the forecast horizon."""
    forecasts = Tables.open(spark, source)["forecasts"]
    return versions.keep_latest_vintage(
        forecasts, ["loc_id", "target_datetime"], "frcst_datetime"
    )


def keep_last(
    spark: SparkSession, source: Input, settings: Settings = APRIL_2011
) -> DataFrame:
    """Return the single forecast that the rebuild uses for each location and timestamp."""
    return Fleet.open(spark, source, settings).forecast_series


def last_mapping_wins(
    spark: SparkSession, source: Input, settings: Settings = APRIL_2011
) -> DataFrame:
    """Return the weather mapping selected for each generator's history."""
    fleet = Fleet.open(spark, source, settings)
    return select_best_mappings(fleet.pairs, fleet.candidates).select(
        "gen_id", *MAPPING_COLUMNS
    )


def number_rows(
    spark: SparkSession, source: Input, settings: Settings = APRIL_2011
) -> DataFrame:
    """Assign row numbers to each station's observations, ordered by timestamp and then load sequence."""
    return series.number_rows(
        _load_observations(spark, source, settings), "stnum", ["datetime", "seq"]
    )


def sort_series(
    spark: SparkSession, source: Input, settings: Settings = APRIL_2011
) -> DataFrame:
    """Sort observations by station, timestamp and load sequence."""
    return series.sort_series(
        _load_observations(spark, source, settings), "stnum", ["datetime", "seq"]
    )


def sort_table(spark: SparkSession, source: Input) -> DataFrame:
    """Sort locations by name, with nulls last."""
    return Tables.open(spark, source)["locations"].orderBy(
        F.asc_nulls_last("loc_name"), "loc_id"
    )

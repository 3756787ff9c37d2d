"""Named queries for the rebuild stages and reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from windsift.plans import history, metering, reports, roster, settlement, wind
from windsift.plans.fleet import Fleet
from windsift.settings import APRIL_2011, Settings
from windsift.sources.tables import Input, Tables
from windsift.storage.scratch import materialize


def active_generators(
    spark: SparkSession, source: Input, settings: Settings = APRIL_2011
) -> DataFrame:
    """Return the generators that have meter readings and have not reached their end date."""
    return Fleet.open(spark, source, settings).active_generators.drop("gen_full_name")


def generator_lookup(spark: SparkSession, source: Input) -> DataFrame:
    """Return each generator's unit name, capacity, weather locations and stations."""
    return roster.build_generator_lookup(Tables.open(spark, source))


def location_catalog(spark: SparkSession, source: Input) -> DataFrame:
    """Return the mapped weather locations with their stations, sorted by name with nulls last."""
    return roster.location_catalog(Tables.open(spark, source)).orderBy(
        F.asc_nulls_last("loc_name")
    )


def generator_roster(
    spark: SparkSession, source: Input, settings: Settings = APRIL_2011
) -> DataFrame:
    """Return the active generators with their forecasters, weather locations and stations."""
    return roster.build_generator_roster(Tables.open(spark, source), settings)


def observed_wind(
    spark: SparkSession, source: Input, settings: Settings = APRIL_2011
) -> DataFrame:
    """Return station observations with parsed timestamps and speeds in metres per second."""
    return wind.observed_wind(Tables.open(spark, source)["observations"], settings)


def station_series(
    spark: SparkSession, source: Input, settings: Settings = APRIL_2011
) -> DataFrame:
    """Return one wind speed per station and timestamp, flagged if its versions conflict."""
    return Fleet.open(spark, source, settings).station_series


def forecast_wind(
    spark: SparkSession, source: Input, settings: Settings = APRIL_2011
) -> DataFrame:
    """Return the latest short-range forecasts for each location and target time."""
    return wind.forecast_wind(Tables.open(spark, source)["forecasts"], settings)


def routed_wind(
    spark: SparkSession, source: Input, settings: Settings = APRIL_2011
) -> DataFrame:
    """Return the wind series for each roster mapping: observations if it has a station, otherwise forecasts."""
    fleet = Fleet.open(spark, source, settings)
    mappings = materialize(
        roster.get_weather_mappings(fleet.active_generators, fleet.tables), "mappings"
    )
    return wind.join_routed_wind(mappings, fleet.source_series)


def metered_output(
    spark: SparkSession, source: Input, settings: Settings = APRIL_2011
) -> DataFrame:
    """Return meter readings with parsed timestamps and output floored at zero."""
    return Fleet.open(spark, source, settings).metered_output


def meter_series(
    spark: SparkSession, source: Input, settings: Settings = APRIL_2011
) -> DataFrame:
    """Return the last loaded reading per generator and timestamp, with its version count."""
    return metering.versioned_meter_series(
        Tables.open(spark, source)["meter_readings"], settings
    )


def curtailed_periods(
    spark: SparkSession, source: Input, settings: Settings = APRIL_2011
) -> DataFrame:
    """Return the half-hour settlement periods in which wind units were bid down."""
    return settlement.curtailed_periods(Tables.open(spark, source), settings)


def eligible_units(
    spark: SparkSession, source: Input, settings: Settings = APRIL_2011
) -> DataFrame:
    """Return the settlement units whose constraint bids are eligible as exclusions."""
    return settlement.get_eligible_units(Tables.open(spark, source)["units"], settings)


def constrained_periods(
    spark: SparkSession, source: Input, settings: Settings = APRIL_2011
) -> DataFrame:
    """Return the half-hour settlement periods in which eligible units had constraint bids."""
    return settlement.get_constrained_periods(Tables.open(spark, source), settings)


def excluded_times(
    spark: SparkSession, source: Input, settings: Settings = APRIL_2011
) -> DataFrame:
    """Return the timestamps to exclude from each active generator's history, with the exclusion reasons."""
    fleet = Fleet.open(spark, source, settings)
    return settlement.explode_excluded_days(
        settlement.excluded_days(fleet.active_generators, fleet.tables, settings)
    )


def aligned_series(
    spark: SparkSession, source: Input, settings: Settings = APRIL_2011
) -> DataFrame:
    """Return each generator's output joined on timestamp to the wind speed from a single weather mapping."""
    fleet = Fleet.open(spark, source, settings)
    return history.aligned_series(fleet.pairs, fleet.candidates)


def drop_flatlines(
    spark: SparkSession, source: Input, settings: Settings = APRIL_2011
) -> DataFrame:
    """Return the aligned series without repeated readings from stuck meters."""
    fleet = Fleet.open(spark, source, settings)
    return history.drop_flatlines(fleet.pairs, fleet.candidates)


def run_report(
    spark: SparkSession, source: Input, settings: Settings = APRIL_2011
) -> DataFrame:
    """Report each active generator's row count and status: `ok`, or the reason it has no history."""
    return reports.run_report(Fleet.open(spark, source, settings))


def cleaning_funnel(
    spark: SparkSession, source: Input, settings: Settings = APRIL_2011
) -> DataFrame:
    """Count each active generator's readings remaining after each cleaning stage."""
    return reports.cleaning_funnel(Fleet.open(spark, source, settings))


def removed_readings(
    spark: SparkSession, source: Input, settings: Settings = APRIL_2011
) -> DataFrame:
    """Return the readings missing from the clean history, with the reason each was dropped."""
    return reports.removed_readings(Fleet.open(spark, source, settings))


def mapping_fit(
    spark: SparkSession, source: Input, settings: Settings = APRIL_2011
) -> DataFrame:
    """Report the correlation between wind speed and output for each of a generator's weather mappings."""
    return reports.mapping_fit(Fleet.open(spark, source, settings))

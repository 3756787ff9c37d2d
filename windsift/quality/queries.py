"""Named queries for data quality checks on the source tables."""

from pyspark.sql import DataFrame, SparkSession

from windsift.plans.fleet import Fleet
from windsift.plans.metering import clean_readings
from windsift.quality import keys, meters, weather
from windsift.settings import APRIL_2011, Settings
from windsift.sources.tables import Input, Tables


def stuck_meter_runs(
    spark: SparkSession, source: Input, settings: Settings = APRIL_2011
) -> DataFrame:
    """Return runs of consecutive identical meter readings, excluding those at full capacity."""
    fleet = Fleet.open(spark, source, settings)
    return meters.find_stuck_runs(fleet.meter_series, fleet.tables["generators"])


def meter_gaps(
    spark: SparkSession, source: Input, settings: Settings = APRIL_2011
) -> DataFrame:
    """Return the gaps in each generator's meter readings."""
    return meters.find_gaps(Fleet.open(spark, source, settings).meter_series)


def late_and_revised_readings(
    spark: SparkSession, source: Input, settings: Settings = APRIL_2011
) -> DataFrame:
    """Return the late and revised reading counts and the maximum arrival delay for each generator."""
    return meters.count_late_and_revised_readings(
        clean_readings(Tables.open(spark, source)["meter_readings"], settings)
    )


def heavy_meter_feeds(spark: SparkSession, source: Input) -> DataFrame:
    """Return the generators that account for a large share of the rows in the meter table."""
    return meters.find_heavy_feeds(Tables.open(spark, source)["meter_readings"])


def approx_reporting_counts(
    spark: SparkSession, source: Input, settings: Settings = APRIL_2011
) -> DataFrame:
    """Return approximate distinct counts of generators and readings by load date."""
    return meters.estimate_reporting_counts(
        clean_readings(Tables.open(spark, source)["meter_readings"], settings)
    )


def station_daily_coverage(
    spark: SparkSession, source: Input, settings: Settings = APRIL_2011
) -> DataFrame:
    """Return daily observation completeness for each mapped station."""
    return weather.compute_station_daily_coverage(Fleet.open(spark, source, settings))


def forecast_error_by_lead(
    spark: SparkSession, source: Input, settings: Settings = APRIL_2011
) -> DataFrame:
    """Return forecast errors against observed wind speed, grouped by lead time in hours."""
    return weather.compute_forecast_error_by_lead(Fleet.open(spark, source, settings))


def forecast_revisions(spark: SparkSession, source: Input) -> DataFrame:
    """Summarize how the forecast for each location and target time changed between issues."""
    return weather.summarize_forecast_revisions(Tables.open(spark, source)["forecasts"])


def orphan_key_audit(spark: SparkSession, source: Input) -> DataFrame:
    """Return counts of orphaned foreign keys across the source tables."""
    return keys.count_orphan_keys(Tables.open(spark, source))


def unit_validity_audit(spark: SparkSession, source: Input) -> DataFrame:
    """Return unit registrations whose validity intervals would drop or duplicate curtailments."""
    return keys.find_validity_issues(Tables.open(spark, source)["units"])

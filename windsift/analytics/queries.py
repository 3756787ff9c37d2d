"""Named queries for the wind, output and curtailment reports."""

from pyspark.sql import DataFrame, SparkSession

from windsift.analytics import curtailment, output, wind
from windsift.plans.fleet import Fleet
from windsift.plans.settlement import get_accepted_bids, get_eligible_constraint_bids
from windsift.plans.wind import decode_dated_observations
from windsift.settings import APRIL_2011, Settings
from windsift.sources.tables import Input, Tables


def align_recent_wind(
    spark: SparkSession, source: Input, settings: Settings = APRIL_2011
) -> DataFrame:
    """Join each meter reading to the latest wind observation from the preceding hour."""
    return wind.join_recent_wind(Fleet.open(spark, source, settings))


def interpolate_station_wind(
    spark: SparkSession, source: Input, settings: Settings = APRIL_2011
) -> DataFrame:
    """Resample hourly and irregular station wind observations to the half-hourly meter grid."""
    return wind.resample_wind_half_hourly(
        Fleet.open(spark, source, settings).station_series
    )


def approx_wind_quantiles(
    spark: SparkSession, source: Input, settings: Settings = APRIL_2011
) -> DataFrame:
    """Compute approximate wind speed quantiles per station and across all stations."""
    return wind.wind_quantiles(
        decode_dated_observations(Tables.open(spark, source)["observations"], settings)
    )


def weather_sharing_groups(spark: SparkSession, source: Input) -> DataFrame:
    """Find groups of farms connected by shared weather locations or stations."""
    return wind.find_sharing_groups(Tables.open(spark, source))


def settlement_period_energy(
    spark: SparkSession, source: Input, settings: Settings = APRIL_2011
) -> DataFrame:
    """Compute the fleet's metered energy per settlement period."""
    fleet = Fleet.open(spark, source, settings)
    return output.period_energy(fleet.meter_series, fleet.tables["settlement_calendar"])


def load_factor_rollup(
    spark: SparkSession, source: Input, settings: Settings = APRIL_2011
) -> DataFrame:
    """Aggregate energy and load factor by farm and month, with farm, month and fleet totals."""
    fleet = Fleet.open(spark, source, settings)
    return output.load_factor_rollup(fleet.meter_series, fleet.tables["generators"])


def largest_ramps(
    spark: SparkSession, source: Input, settings: Settings = APRIL_2011
) -> DataFrame:
    """Return each farm's five largest half-hour changes in output."""
    fleet = Fleet.open(spark, source, settings)
    return output.largest_ramps(fleet.meter_series, fleet.tables["generators"])


def rolling_daily_output(
    spark: SparkSession, source: Input, settings: Settings = APRIL_2011
) -> DataFrame:
    """Compute each farm's mean and peak output over a rolling 24-hour window."""
    return output.rolling_output(Fleet.open(spark, source, settings).meter_series)


def peer_comparison(
    spark: SparkSession, source: Input, settings: Settings = APRIL_2011
) -> DataFrame:
    """Compare each farm's daily load factor with the other farms at its weather location."""
    fleet = Fleet.open(spark, source, settings)
    return output.peer_comparison(
        fleet.meter_series,
        fleet.tables["generators"],
        fleet.tables["generator_locations"],
    )


def curtailment_episodes(
    spark: SparkSession, source: Input, settings: Settings = APRIL_2011
) -> DataFrame:
    """Merge each wind unit's curtailed half-hours into episodes."""
    return curtailment.find_episodes(
        get_accepted_bids(Tables.open(spark, source), settings)
    )


def curtailed_energy_loss(
    spark: SparkSession, source: Input, settings: Settings = APRIL_2011
) -> DataFrame:
    """Estimate the energy each farm lost while curtailed or constrained."""
    return curtailment.energy_loss(Fleet.open(spark, source, settings))


def constraint_costs(
    spark: SparkSession, source: Input, settings: Settings = APRIL_2011
) -> DataFrame:
    """Aggregate the volume and cost of eligible units' constraint bids by group and day."""
    return curtailment.constraint_costs(
        get_eligible_constraint_bids(Tables.open(spark, source), settings)
    )

"""The rebuild's filters and joins, each exposed as a standalone step."""

from pyspark.sql import DataFrame, SparkSession

from windsift.operators import filters, joins
from windsift.plans import metering, roster, settlement, wind
from windsift.plans.fleet import Fleet
from windsift.settings import APRIL_2011, Settings
from windsift.sources.tables import Input, Tables


def active_as_of(
    spark: SparkSession, source: Input, settings: Settings = APRIL_2011
) -> DataFrame:
    """Return the generators that haven't ended as of the run time, whether or not they are metered."""
    return Fleet.open(spark, source, settings).open_generators


def filter_keys(
    spark: SparkSession, source: Input, settings: Settings = APRIL_2011
) -> DataFrame:
    """Filter raw meter readings to generators that haven't ended."""
    fleet = Fleet.open(spark, source, settings)
    return filters.filter_keys(
        fleet.tables["meter_readings"], "gen_id", fleet.open_generators
    )


def since(
    spark: SparkSession, source: Input, settings: Settings = APRIL_2011
) -> DataFrame:
    """Filter raw observations to those on or after the history start."""
    return filters.filter_since(
        Tables.open(spark, source)["observations"], "gdate", settings.history_start
    )


def within_horizon(
    spark: SparkSession, source: Input, settings: Settings = APRIL_2011
) -> DataFrame:
    """Return the forecasts whose lead time is short enough to substitute for an observation."""
    return wind.filter_short_range_forecasts(
        Tables.open(spark, source)["forecasts"], settings
    )


def accepted_bids(
    spark: SparkSession, source: Input, settings: Settings = APRIL_2011
) -> DataFrame:
    """Return the deduplicated bid acceptances that reduce a wind unit's output."""
    return settlement.get_accepted_bids(Tables.open(spark, source), settings)


def attach_attributes(
    spark: SparkSession, source: Input, settings: Settings = APRIL_2011
) -> DataFrame:
    """Enrich each valid reading with its generator's capacity."""
    fleet = Fleet.open(spark, source, settings)
    return metering.with_capacity(fleet.metered_output, fleet.tables["generators"])


def inner_join(spark: SparkSession, source: Input) -> DataFrame:
    """Inner join generators to their settlement unit registrations."""
    return roster.join_generator_units(Tables.open(spark, source))


def left_lookup(spark: SparkSession, source: Input) -> DataFrame:
    """Left join the generator-location mapping to each location's stations."""
    tables = Tables.open(spark, source)
    farms = tables["generator_locations"]
    stations = tables["location_stations"]
    joined = joins.join_dimension(
        farms, stations, ["loc_id"], "left", spread=["gen_id"]
    )
    return joined.select("loc_id", "gen_id", "frcstr_id", "station_id")


def nested_left_lookup(spark: SparkSession, source: Input) -> DataFrame:
    """Left join locations to their stations, with station names where the lookup table has them."""
    tables = Tables.open(spark, source)
    return roster.with_stations(tables["locations"], tables)


def union_distinct(spark: SparkSession, source: Input) -> DataFrame:
    """Return the distinct location IDs found in either forecaster mapping."""
    return roster.get_mapped_location_ids(Tables.open(spark, source))


def route_source(
    spark: SparkSession, source: Input, settings: Settings = APRIL_2011
) -> DataFrame:
    """Resolve each roster mapping to the station or forecast location that supplies its wind data."""
    fleet = Fleet.open(spark, source, settings)
    return wind.route_source(
        roster.get_weather_mappings(fleet.active_generators, fleet.tables)
    )


def align_series(
    spark: SparkSession, source: Input, settings: Settings = APRIL_2011
) -> DataFrame:
    """Join each generator's output to wind data from all of its sources, before one source is selected."""
    return Fleet.open(spark, source, settings).pairs


def resolve_periods(spark: SparkSession, source: Input) -> DataFrame:
    """Add the GMT start time of the settlement period to each acceptance."""
    tables = Tables.open(spark, source)
    return settlement.resolve_periods(
        tables["acceptances"], tables["settlement_calendar"]
    )


def join_valid_at(spark: SparkSession, source: Input) -> DataFrame:
    """Join each acceptance to the unit registrations valid at its period start (a point-in-time join)."""
    units = Tables.open(spark, source)["units"]
    acceptances = resolve_periods(spark, source)
    return joins.join_valid_at(
        acceptances, units, "bmu_id", "gmt_prd_dtm", "datetime_from", "datetime_to"
    )


def semi_join(
    spark: SparkSession, source: Input, settings: Settings = APRIL_2011
) -> DataFrame:
    """Filter raw constraint bids to eligible units."""
    tables = Tables.open(spark, source)
    eligible_units = settlement.get_eligible_units(tables["units"], settings)
    return filters.filter_keys(tables["constraint_bids"], "bmu_id", eligible_units)


def gate_by_existence(
    spark: SparkSession, source: Input, settings: Settings = APRIL_2011
) -> DataFrame:
    """Return the curtailed and constrained timestamps of units that were curtailed at least once."""
    return settlement.explode_excluded_days(
        settlement.build_unit_excluded_days(Tables.open(spark, source), settings)
    )


def exclude_periods(
    spark: SparkSession, source: Input, settings: Settings = APRIL_2011
) -> DataFrame:
    """Return the current meter readings, excluding times when an active generator was curtailed or constrained."""
    fleet = Fleet.open(spark, source, settings)
    return joins.exclude_periods(
        fleet.meter_series,
        settlement.explode_excluded_days(fleet.excluded_days),
        metering.READING_KEYS,
    )

"""Select the generators to process and map them to weather locations and stations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windsift.functions.text import trim_text
from windsift.operators.filters import filter_active_as_of
from windsift.operators.joins import join_dimension
from windsift.settings import Settings
from windsift.sources.tables import Tables

# Columns that identify a weather mapping within a generator, in order of precedence.
MAPPING_COLUMNS = ("frcstr_id", "loc_id", "station_id")

_CATALOG_COLUMNS = ("loc_id", "loc_name", "stnum", "stname", "stcode", "station_id")


def open_generators(tables: Tables, settings: Settings) -> DataFrame:
    """Return the generators that have not reached their end date as of the run time."""
    return filter_active_as_of(tables["generators"], "end_date", settings.run_time)


def active_generators(tables: Tables, settings: Settings) -> DataFrame:
    """Return the open generators with at least one meter reading, even an invalid or old one."""
    metered_ids = tables["meter_readings"].select("gen_id").distinct()
    return open_generators(tables, settings).join(metered_ids, "gen_id", "left_semi")


def build_generator_lookup(tables: Tables) -> DataFrame:
    """Return each generator's unit name, capacity and mapped locations and stations, without deduplicating."""
    return (
        tables["generators"]
        .join(tables["generator_locations"], "gen_id")
        .transform(_join_on_skewed_key, tables["location_stations"], "loc_id", "left")
        .select("gen_id", "gen_name", "capacity", "loc_id", "station_id")
    )


def join_generator_units(tables: Tables) -> DataFrame:
    """Join each generator to the registrations of the settlement unit whose ID exactly matches its name."""
    return (
        tables["generators"]
        .join(tables["units"], F.col("gen_name") == F.col("bmu_id"))
        .select(
            "gen_id",
            "gen_name",
            "capacity",
            "end_date",
            "fuel_i",
            "datetime_from",
            "datetime_to",
        )
    )


def get_mapped_location_ids(tables: Tables) -> DataFrame:
    """Return the distinct location IDs found in either forecaster mapping table."""
    location_ids = (
        tables["generator_locations"]
        .select("loc_id")
        .union(tables["location_stations"].select("loc_id"))
    )
    return location_ids.distinct()


def with_stations(locations: DataFrame, tables: Tables) -> DataFrame:
    """Left join each location to its stations. A station missing from the `stations` table keeps its ID."""
    station_details = tables["location_stations"].join(
        tables["stations"], F.col("station_id") == F.col("stnum"), "left"
    )
    return locations.join(station_details, "loc_id", "left")


def location_catalog(tables: Tables) -> DataFrame:
    """Return the known locations referenced by a mapping table, with their stations' names and codes trimmed."""
    mapped_locations = tables["locations"].join(
        get_mapped_location_ids(tables), "loc_id", "left_semi"
    )
    return _trim_station_columns(with_stations(mapped_locations, tables)).select(
        *_CATALOG_COLUMNS
    )


def build_generator_roster(tables: Tables, settings: Settings) -> DataFrame:
    """Return the active generators to process, with their forecasters and matching `location_catalog` rows."""
    return (
        active_generators(tables, settings)
        .withColumn("gen_full_name", trim_text(F.col("gen_full_name")))
        .join(tables["generator_locations"].distinct(), "gen_id")
        .transform(_join_on_skewed_key, tables["locations"], "loc_id")
        .transform(_join_on_skewed_key, tables["location_stations"], "loc_id", "left")
        .transform(
            _join_on_skewed_key,
            tables["stations"].withColumn("station_id", F.col("stnum")),
            "station_id",
            "left",
        )
        .transform(_trim_station_columns)
        .select(
            "gen_id",
            "gen_name",
            "gen_full_name",
            "capacity",
            "frcstr_id",
            *_CATALOG_COLUMNS
        )
    )


def get_weather_mappings(generators: DataFrame, tables: Tables) -> DataFrame:
    """Return the distinct roster mappings for `generators`, with each generator's capacity."""
    return (
        tables["generator_locations"]
        .transform(
            _join_on_skewed_key,
            tables["locations"].select("loc_id"),
            "loc_id",
            "left_semi",
        )
        .transform(
            _join_on_skewed_key,
            tables["location_stations"].distinct(),
            "loc_id",
            "left",
        )
        .join(generators, "gen_id")
        .select("gen_id", "capacity", *MAPPING_COLUMNS)
        .distinct()
    )


def _join_on_skewed_key(
    farms: DataFrame, places: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join on a location or station key, which can be skewed because one value may serve much of the fleet."""
    return join_dimension(farms, places, [key], how, spread=["gen_id"])


def _trim_station_columns(rows: DataFrame) -> DataFrame:
    return rows.withColumns(
        {name: trim_text(F.col(name)) for name in ("stname", "stcode")}
    )

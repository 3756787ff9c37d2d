"""Wind observation analytics: as-of joins, resampling, quantiles and groups of farms that share weather data."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windsift.functions.measures import plausible_speed
from windsift.operators.graph import connected_components
from windsift.operators.joins import join_dimension
from windsift.operators.resampling import interpolate_to_half_hours, join_as_of
from windsift.plans.fleet import Fleet
from windsift.sources.tables import Tables
from windsift.storage.scratch import materialize

QUANTILES = {"p10": 0.10, "p50": 0.50, "p90": 0.90, "p99": 0.99}


def join_recent_wind(
    fleet: Fleet, tolerance: timedelta = timedelta(minutes=60)
) -> DataFrame:
    """As-of join each reading to the latest valid observation from its generator's station, within `tolerance`.

    This recovers readings that an exact timestamp join drops because of hourly stations or clock skew.
    Each generator uses the highest station ID across its locations; generators with no station are excluded.
    """
    loc_stations_df = (
        fleet.tables["location_stations"]
        .dropna()
        .groupBy("loc_id")
        .agg(F.max("station_id").alias("id"))
    )
    gen_stations_df = (
        fleet.tables["generator_locations"]
        .join(loc_stations_df, "loc_id")
        .groupBy("gen_id")
        .agg(F.max("id").alias("station_id"))
    )
    readings_df = join_dimension(
        fleet.meter_series.drop("seq"),
        materialize(gen_stations_df, "stations"),
        ["gen_id"],
    )
    observations_df = fleet.station_series.filter(plausible_speed(F.col("ws"))).select(
        F.col("stnum").alias("station_id"),
        F.col("datetime").alias("wind_datetime"),
        "ws",
    )
    return join_as_of(
        readings_df,
        observations_df,
        "station_id",
        "datetime",
        "wind_datetime",
        tolerance,
    )


def resample_wind_half_hourly(
    station_series_df: DataFrame, max_gap: timedelta = timedelta(hours=2)
) -> DataFrame:
    """Resample each station's valid wind speeds to the half-hourly meter grid, interpolating across short gaps."""
    valid_df = station_series_df.filter(plausible_speed(F.col("ws")))
    return interpolate_to_half_hours(valid_df, "stnum", "datetime", "ws", max_gap)


def wind_quantiles(observations_df: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Compute approximate quantiles of valid wind speeds per station, plus an overall row with a null `stnum`.

    Each quantile is an observed value, with a relative rank error of at most 1 / `accuracy`.
    """
    quantiles = F.percentile_approx("ws", list(QUANTILES.values()), accuracy)
    return (
        observations_df.filter(plausible_speed(F.col("ws")))
        .rollup("stnum")
        .agg(
            F.count("*").alias("n_rows"),
            *[quantiles[i].alias(name) for i, name in enumerate(QUANTILES)]
        )
    )


def find_sharing_groups(tables: Tables) -> DataFrame:
    """Assign each generator to a connected component of farms linked by shared locations and stations.

    Groups share no weather data, so each can be rebuilt independently. `group_id` is the group's minimum `gen_id`.
    The graph's only nodes are locations: each generator or station adds edges from its locations to its minimum one.
    """

    def get_min_locations(mappings_df: DataFrame, key_col: str) -> DataFrame:
        return mappings_df.groupBy(key_col).agg(F.min("loc_id").alias("node"))

    def build_edges(mappings_df: DataFrame, key_col: str) -> DataFrame:
        joined_df = join_dimension(
            mappings_df,
            get_min_locations(mappings_df, key_col),
            [key_col],
            spread=["loc_id"],
        )
        return joined_df.select(F.col("loc_id").alias("a"), F.col("node").alias("b"))

    generators_df = tables["generators"].select("gen_id")
    gen_locations_df = (
        tables["generator_locations"]
        .select("gen_id", "loc_id")
        .dropna()
        .join(generators_df, "gen_id", "left_semi")
    )
    components_df = connected_components(
        build_edges(gen_locations_df, "gen_id").union(
            build_edges(tables["location_stations"].dropna(), "station_id")
        )
    )

    gen_components_df = join_dimension(
        get_min_locations(gen_locations_df, "gen_id"),
        components_df,
        ["node"],
        "left",
        spread=["gen_id"],
    )
    members_df = materialize(
        gen_components_df.select("gen_id", F.coalesce("root", "node").alias("root")),
        "members",
    )
    groups_df = members_df.groupBy("root").agg(
        F.min("gen_id").alias("group_id"), F.count("*").alias("n_generators")
    )
    gen_groups_df = join_dimension(members_df, groups_df, ["root"], spread=["gen_id"])
    return generators_df.join(gen_groups_df, "gen_id", "left").select(
        "gen_id",
        F.coalesce("group_id", "gen_id").alias("group_id"),
        F.coalesce("n_generators", F.lit(1)).alias("n_generators"),
    )

"""Build wind speed series from station observations and forecasts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from windsift.functions.measures import knots_to_mps
from windsift.functions.times import (
    is_whole_minute,
    is_whole_second,
    parse_packed_timestamp,
)
from windsift.operators.days import (
    MAX_VERSIONS,
    Measure,
    pack_day_chunks,
    pack_days,
    merge_day_chunks,
)
from windsift.operators.filters import (
    filter_since,
    with_non_null_column,
    filter_within_horizon,
)
from windsift.operators.joins import (
    find_high_fanout_keys,
    join_dimension,
    prefilter_facts,
)
from windsift.operators.versions import keep_last, keep_latest_vintage
from windsift.plans.roster import MAPPING_COLUMNS
from windsift.settings import Settings

# A wind source is a station if `observed` is true, and otherwise a forecast location.
SOURCE_KEY = ("source_id", "observed")
SPEED_MEASURE = Measure("ws", ["issued", "seq"])


def _filter_recent_observations(
    observations: DataFrame, settings: Settings
) -> DataFrame:
    return filter_since(
        observations.filter(F.isnotnull("stnum")), "gdate", settings.history_start
    )


def _with_observation_time(observations: DataFrame, settings: Settings) -> DataFrame:
    timestamp = parse_packed_timestamp(F.col("gdate"), F.col("gtime"))
    return with_non_null_column(
        _filter_recent_observations(observations, settings), "datetime", timestamp
    ).drop("gdate", "gtime")


def _convert_to_mps(observations: DataFrame, *extra_cols: str) -> DataFrame:
    return observations.select(
        "stnum", "datetime", knots_to_mps(F.col("ws")).alias("ws"), "seq", *extra_cols
    )


def observed_wind(observations: DataFrame, settings: Settings) -> DataFrame:
    """Return observations since the history start, in m/s. `datetime` is null if the date or time is unparseable."""
    timestamp = parse_packed_timestamp(F.col("gdate"), F.col("gtime"))
    return _convert_to_mps(
        _filter_recent_observations(observations, settings).withColumn(
            "datetime", timestamp
        )
    )


def decode_dated_observations(observations: DataFrame, settings: Settings) -> DataFrame:
    """Return the rows of `observed_wind` that have a valid timestamp."""
    return _convert_to_mps(_with_observation_time(observations, settings))


def station_series(observations: DataFrame, settings: Settings) -> DataFrame:
    """Keep the last loaded observation per station and timestamp, flagged `conflicting` if its versions disagree."""
    is_conflicting = F.coalesce(F.min("ws") != F.max("ws"), F.lit(False))
    latest = keep_last(
        _with_observation_time(observations, settings),
        ["stnum", "datetime"],
        ["seq"],
        conflicting=is_conflicting,
    )
    return _convert_to_mps(latest, "conflicting")


def pack_station_days(observations: DataFrame, settings: Settings) -> DataFrame:
    """Pack the wind speeds of `station_series` into daily arrays."""
    hot_keys = find_high_fanout_keys(observations, "stnum", MAX_VERSIONS)
    return pack_days(
        decode_dated_observations(observations, settings),
        ["stnum"],
        "ws",
        ["seq"],
        hot_keys,
    )


def filter_short_range_forecasts(forecasts: DataFrame, settings: Settings) -> DataFrame:
    """Keep forecasts whose lead time is short enough to substitute for an observation."""
    with_location = forecasts.filter(F.isnotnull("loc_id"))
    short_range = filter_within_horizon(
        with_location, "target_datetime", "frcst_datetime", settings.forecast_horizon
    )
    return short_range.withColumnsRenamed(
        {"target_datetime": "datetime", "f_ws_mean": "ws"}
    )


def forecast_wind(forecasts: DataFrame, settings: Settings) -> DataFrame:
    """Return all rows of the latest short-range forecast issue for each location and target time."""
    latest = keep_latest_vintage(
        filter_short_range_forecasts(forecasts, settings),
        ["loc_id", "datetime"],
        "frcst_datetime",
    )
    return latest.drop("frcst_datetime")


def best_forecasts(candidates: DataFrame) -> DataFrame:
    """Deduplicate `filter_short_range_forecasts` output per location and timestamp.

    Keeps the latest issue, breaking ties by load order.
    """
    return keep_last(candidates, ["loc_id", "datetime"], ["frcst_datetime", "seq"])


def forecast_series(forecasts: DataFrame, settings: Settings) -> DataFrame:
    """Return the single latest short-range forecast per location and timestamp."""
    return best_forecasts(filter_short_range_forecasts(forecasts, settings))


def union_wind_versions(
    observations: DataFrame, forecasts: DataFrame, settings: Settings
) -> DataFrame:
    """Union all valid observations and short-range forecasts into one table of `ws` by source and timestamp."""
    observed = decode_dated_observations(observations, settings).withColumnRenamed(
        "stnum", "source_id"
    )
    forecast = filter_short_range_forecasts(forecasts, settings).withColumnRenamed(
        "loc_id", "source_id"
    )
    return observed.withColumn("observed", F.lit(True)).unionByName(
        forecast.withColumn("observed", F.lit(False)), allowMissingColumns=True
    )


def get_latest_wind(versions: DataFrame) -> DataFrame:
    """Deduplicate `union_wind_versions` output per source and timestamp.

    Keeps the latest issue, breaking ties by load order.
    """
    return keep_last(versions, ["datetime", *SOURCE_KEY], ["frcst_datetime", "seq"])


def source_series(
    observations: DataFrame, forecasts: DataFrame, settings: Settings
) -> DataFrame:
    """Return `station_series` and `forecast_series` as one table of `ws` by source and timestamp.

    Deduplicating after the union leaves the rows partitioned by the downstream join keys.
    """
    return get_latest_wind(union_wind_versions(observations, forecasts, settings)).drop(
        "frcst_datetime", "seq"
    )


def pack_source_days(
    observations: DataFrame,
    forecasts: DataFrame,
    sources: DataFrame,
    settings: Settings,
) -> DataFrame:
    """Pack `source_series` into daily arrays for at least the given `sources`.

    Timestamps with fractional seconds are dropped, since no meter reading can match them.
    """
    return merge_day_chunks(
        build_source_day_chunks(observations, forecasts, sources, settings),
        SOURCE_KEY,
        SPEED_MEASURE,
    )


def build_source_day_chunks(
    observations: DataFrame,
    forecasts: DataFrame,
    sources: DataFrame,
    settings: Settings,
) -> DataFrame:
    """Build the day chunks that `pack_source_days` merges."""
    versions = union_wind_versions(
        observations,
        forecasts.filter(is_whole_second(F.col("target_datetime"))),
        settings,
    )
    # The offset from the target time sorts a target's issues the same way as the issue time, with lower cardinality.
    issue_offset_micros = (
        (F.col("frcst_datetime") - F.col("datetime")).cast("decimal(18, 6)") * 1_000_000
    ).cast("long")
    hot_keys = find_high_fanout_keys(observations, "stnum", MAX_VERSIONS).union(
        find_high_fanout_keys(forecasts, "loc_id", MAX_VERSIONS)
    )
    filtered = prefilter_facts(versions, sources, SOURCE_KEY).withColumn(
        "issued", issue_offset_micros
    )
    return pack_day_chunks(
        filtered, SOURCE_KEY, SPEED_MEASURE, hot_keys.toDF("source_id")
    )


def may_have_wind_at(time: Column) -> Column:
    """Return whether a row's source can have a wind speed at `time`. Station timestamps are always whole minutes."""
    return ~F.col("observed") | is_whole_minute(time)


def route_source(mappings: DataFrame) -> DataFrame:
    """Add each mapping's source key: its station if set, even one with no observations, otherwise its location."""
    return mappings.withColumns(
        {
            "source_id": F.coalesce("station_id", "loc_id"),
            "observed": F.isnotnull("station_id"),
        }
    )


def join_routed_wind(mappings: DataFrame, sources: DataFrame) -> DataFrame:
    """Join each mapping to the full wind series of its source. Gaps in observations are never filled."""
    source_type = F.when(F.col("observed"), "observed").otherwise("forecast")
    joined = join_dimension(sources, route_source(mappings), SOURCE_KEY)
    return joined.select(
        "gen_id", *MAPPING_COLUMNS, "datetime", source_type.alias("source"), "ws"
    )

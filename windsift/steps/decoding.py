"""Standalone column conversions, each applied to a full source table to compare raw and converted values."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windsift.functions import measures, text, times
from windsift.settings import APRIL_2011, Settings
from windsift.sources.tables import Input, Tables


def knots_to_mps(spark: SparkSession, source: Input) -> DataFrame:
    """Return each observed wind speed in knots and in metres per second."""
    observations = Tables.open(spark, source)["observations"].select(
        "stnum", "seq", F.col("ws").alias("knots")
    )
    return observations.withColumn("ws", measures.knots_to_mps(F.col("knots")))


def floor_at(spark: SparkSession, source: Input) -> DataFrame:
    """Return each raw meter value alongside the value floored at zero."""
    readings = Tables.open(spark, source)["meter_readings"]
    return readings.select(
        "gen_id",
        "seq",
        "gen_mw",
        measures.floor_at(F.col("gen_mw")).alias("floored_mw"),
    )


def packed_timestamp(spark: SparkSession, source: Input) -> DataFrame:
    """Return each observation's packed date and time with the parsed timestamp, or null if invalid."""
    observations = Tables.open(spark, source)["observations"].drop("ws")
    return observations.withColumn(
        "datetime", times.parse_packed_timestamp(F.col("gdate"), F.col("gtime"))
    )


def text_timestamp(spark: SparkSession, source: Input) -> DataFrame:
    """Return each reading's timestamp string with the parsed timestamp, or null if invalid."""
    readings = Tables.open(spark, source)["meter_readings"].select(
        "gen_id", "seq", "metered_datetime"
    )
    return readings.withColumn(
        "datetime", times.text_timestamp(F.col("metered_datetime"))
    )


def shift_time(
    spark: SparkSession, source: Input, settings: Settings = APRIL_2011
) -> DataFrame:
    """Return each forecast with its horizon end, computed as the issue time plus the forecast horizon."""
    forecasts = Tables.open(spark, source)["forecasts"].drop("f_ws_mean")
    return forecasts.withColumn(
        "horizon_end",
        times.shift_time(F.col("frcst_datetime"), settings.forecast_horizon),
    )


def run_time(
    spark: SparkSession, source: Input, settings: Settings = APRIL_2011
) -> DataFrame:
    """Return each unit registration with the run time and a flag for whether it had started by then."""
    units = Tables.open(spark, source)["units"]
    now = times.gmt_literal(settings.run_time)
    return units.select(
        "bmu_id",
        "datetime_from",
        now.alias("run_time"),
        (units.datetime_from <= now).alias("started"),
    )


def date_label(spark: SparkSession, source: Input) -> DataFrame:
    """Return each reading's load date formatted as a snapshot label."""
    readings = Tables.open(spark, source)["meter_readings"]
    return readings.select(
        "gen_id", "seq", "loaded_at", times.date_label("loaded_at").alias("label")
    )


def trim_text(spark: SparkSession, source: Input) -> DataFrame:
    """Return each generator's raw full name alongside the trimmed name."""
    generators = Tables.open(spark, source)["generators"]
    return generators.select(
        "gen_id",
        "gen_full_name",
        text.trim_text(F.col("gen_full_name")).alias("trimmed"),
    )


def as_text(spark: SparkSession, source: Input) -> DataFrame:
    """Cast every location column to an untrimmed string for use in labels."""
    locations = Tables.open(spark, source)["locations"]
    return locations.select([F.col(name).cast("string") for name in locations.columns])


def project(spark: SparkSession, source: Input) -> DataFrame:
    """Select and rename the forecast columns used by the rebuild."""
    forecasts = Tables.open(spark, source)["forecasts"].drop("seq")
    return forecasts.withColumnsRenamed(
        {"target_datetime": "datetime", "f_ws_mean": "ws"}
    )


def derive(spark: SparkSession, source: Input) -> DataFrame:
    """Parse the timestamp and floor the output of every raw reading, including invalid ones."""
    timestamp = times.text_timestamp(F.col("metered_datetime"))
    floored_mw = measures.floor_at(F.col("gen_mw"))
    return Tables.open(spark, source)["meter_readings"].withColumns(
        {"datetime": timestamp, "gen_mw": floored_mw}
    )

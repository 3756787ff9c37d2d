"""Observation completeness and forecast accuracy checks."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windsift.functions.measures import plausible_speed
from windsift.functions.times import gmt_date, on_half_hour
from windsift.operators.joins import align_series, join_dimension
from windsift.operators.scans import MAX_BLOCK_ROWS, with_previous
from windsift.operators.versions import keep_last
from windsift.plans.fleet import Fleet
from windsift.plans.wind import decode_dated_observations

ISSUE_KEY = ("loc_id", "target_datetime", "frcst_datetime")


def compute_station_daily_coverage(fleet: Fleet) -> DataFrame:
    """Count observations per mapped station and day, from the history start up to but excluding the run date.

    `n_rows` counts all received rows, `n_times` the distinct timestamps, and `n_usable` the half-hour slots
    with a plausible speed after deduplication. Days without observations get zero counts.
    """
    start_date = fleet.settings.history_start
    run_date = fleet.settings.run_time.date()
    date_range = F.sequence(
        F.lit(start_date.isoformat()).cast("date"),
        F.lit(run_date.isoformat()).cast("date"),
    )
    station_days = (
        fleet.tables["location_stations"]
        .select("station_id")
        .dropna()
        .distinct()
        .withColumn("obs_date", F.explode(date_range))
        .filter(F.col("obs_date") < run_date.isoformat())
    )
    observations = decode_dated_observations(
        fleet.tables["observations"], fleet.settings
    )
    is_usable = on_half_hour(F.col("datetime")) & plausible_speed(F.col("ws"))
    daily_counts = (
        keep_last(observations, ["stnum", "datetime"], ["seq"], n_rows=F.count("*"))
        .groupBy(
            F.col("stnum").alias("station_id"), gmt_date("datetime").alias("obs_date")
        )
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.count("*").alias("n_times"),
            F.count_if(is_usable).alias("n_usable"),
        )
    )
    return station_days.join(daily_counts, ["station_id", "obs_date"], "left").fillna(0)


def deduplicate_forecast_issues(forecasts: DataFrame) -> DataFrame:
    """Return the last loaded speed `ws` for each location, target time and issue time, at any lead time."""
    valid_df = forecasts.filter(
        F.isnotnull("loc_id") & (F.col("target_datetime") >= F.col("frcst_datetime"))
    )
    return keep_last(valid_df.withColumnRenamed("f_ws_mean", "ws"), ISSUE_KEY, ["seq"])


def join_forecasts_to_observations(forecasts: DataFrame, fleet: Fleet) -> DataFrame:
    """Join each forecast `ws` to the `observed` speed at the same `datetime` for each station of its location.

    Pairs in which either speed is implausible are excluded.
    """
    location_stations = fleet.tables["location_stations"].dropna().distinct()
    observations = fleet.station_series.filter(plausible_speed(F.col("ws"))).select(
        F.col("stnum").alias("station_id"), "datetime", F.col("ws").alias("observed")
    )
    station_forecasts = join_dimension(
        forecasts.filter(plausible_speed(F.col("ws"))), location_stations, ["loc_id"]
    )
    return align_series(station_forecasts, observations, ["station_id", "datetime"])


def compute_forecast_error_by_lead(fleet: Fleet) -> DataFrame:
    """Compute forecast bias, MAE and RMSE per whole hour of lead time, to help evaluate the forecast horizon."""
    issues = deduplicate_forecast_issues(fleet.tables["forecasts"]).withColumnRenamed(
        "target_datetime", "datetime"
    )
    lead_seconds = (F.col("datetime") - F.col("frcst_datetime")).cast("long")
    error = F.col("ws") - F.col("observed")
    return (
        join_forecasts_to_observations(issues, fleet)
        .groupBy(F.floor(lead_seconds / timedelta(hours=1).seconds).alias("lead_hours"))
        .agg(
            F.count("*").alias("n_pairs"),
            F.avg(error).alias("bias"),
            F.avg(F.abs(error)).alias("mae"),
            F.sqrt(F.avg(error * error)).alias("rmse"),
        )
    )


def summarize_forecast_revisions(
    forecasts: DataFrame, max_issues: int = MAX_BLOCK_ROWS
) -> DataFrame:
    """Summarize how plausible forecasts for each location and target time changed from first issue to last.

    Issues are deduplicated first. A target that still has more than `max_issues` issues is split across tasks.
    """
    positive_lead_df = deduplicate_forecast_issues(forecasts).filter(
        F.col("frcst_datetime") < F.col("target_datetime")
    )
    target_key = F.struct("loc_id", "target_datetime").alias("target")
    issues = positive_lead_df.filter(plausible_speed(F.col("ws"))).select(
        target_key, "frcst_datetime", "ws"
    )
    return (
        with_previous(issues, "target", ["frcst_datetime"], "ws", max_issues)
        .withColumn("step", F.abs(F.col("ws") - F.col("ws_before")))
        .groupBy("target")
        .agg(
            F.count("*").alias("n_issues"),
            F.min_by("ws", "frcst_datetime").alias("first_ws"),
            F.max_by("ws", "frcst_datetime").alias("last_ws"),
            F.max("step").alias("largest_step"),
        )
        .filter(F.col("n_issues") > 1)
        .select("target.*", "n_issues", "first_ws", "last_ws", "largest_step")
    )

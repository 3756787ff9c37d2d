"""Backtest the day-ahead output forecast for every farm and day, using only data available by the deadline."""

from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from windsift.functions.measures import plausible_speed, speed_bin
from windsift.functions.times import gmt_date, shift_time
from windsift.operators.joins import align_series
from windsift.operators.versions import keep_last
from windsift.plans.fleet import Fleet
from windsift.plans.metering import READING_KEYS
from windsift.storage.scratch import materialize
from windsift.storage.table import StoredTable

# A forecast is due this long before its target day starts, i.e. at noon GMT the day before.
MIN_LEAD_TIME = timedelta(hours=12)
# Wind speed bin width, in m/s.
BIN_WIDTH = 1.0

PREDICTIONS_SCHEMA = "gen_id bigint, datetime timestamp_ntz, forecast_ws double, predicted_mw double, baseline_mw double, gen_mw double"
ERRORS_SCHEMA = (
    "gen_id bigint, n_rows bigint, predicted_mae double, baseline_mae double"
)

_CELL_KEYS = ("gen_id", "day", "ws_bin")


class BacktestResult(NamedTuple):
    """Tables of all predictions and of each generator's mean absolute errors in MW."""

    predictions: StoredTable
    errors: StoredTable


def backtest(fleet: Fleet, output_dir: str) -> BacktestResult:
    """Write the `predictions` and their errors to `output_dir`, overwriting previous results."""
    spark = fleet.tables.spark
    result = BacktestResult(
        StoredTable(spark, f"{output_dir}/predictions", PREDICTIONS_SCHEMA),
        StoredTable(spark, f"{output_dir}/errors", ERRORS_SCHEMA),
    )
    result.predictions.replace(
        predictions(fleet.verdicts.filter("kept"), fleet.tables["forecasts"])
    )
    mae_cols = [
        F.expr(f"avg(abs({kind}_mw - gen_mw))").alias(f"{kind}_mae")
        for kind in ("predicted", "baseline")
    ]
    result.errors.replace(
        result.predictions.read()
        .groupBy("gen_id")
        .agg(F.count("*").alias("n_rows"), *mae_cols)
    )
    return result


def latest_forecast_by_deadline(forecasts: DataFrame) -> DataFrame:
    """Return the latest forecast speed issued by the deadline per location and time, dropping it if implausible."""
    deadline = shift_time(
        gmt_date("target_datetime").cast("timestamp_ntz"), -MIN_LEAD_TIME
    )
    on_time_df = forecasts.filter(F.col("frcst_datetime") <= deadline)
    latest_df = keep_last(
        on_time_df, ["loc_id", "target_datetime"], ["frcst_datetime", "seq"]
    )
    valid_df = latest_df.filter(plausible_speed(F.col("f_ws_mean")))
    return valid_df.selectExpr(
        "loc_id", "target_datetime AS datetime", "f_ws_mean AS forecast_ws"
    )


def predictions(history: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Return each valid row of `history` with two output estimates based on its farm's rows before the deadline.

    `history` must include `loc_id`. `baseline_mw` is the mean output of the earlier rows. `predicted_mw` is the mean
    of those in the forecast speed's bin, falling back to the baseline if there are none. Rows with no forecast or no
    earlier rows are dropped. All days are computed at once, using cumulative sums over one row per farm, day and bin.
    """
    valid_df = history.filter(
        plausible_speed(F.col("ws")) & (F.col("gen_mw") <= F.col("capacity"))
    )
    valid_df = align_series(
        valid_df, latest_forecast_by_deadline(forecasts), ["loc_id", "datetime"], "left"
    )
    valid_df = materialize(
        valid_df.select(*READING_KEYS, "ws", "gen_mw", "forecast_ws"), "used"
    )
    targets_df = valid_df.filter(F.isnotnull("forecast_ws")).withColumns(
        {
            "day": gmt_date("datetime"),
            "ws_bin": speed_bin(F.col("forecast_ws"), BIN_WIDTH),
        }
    )
    first_usable_day = F.date_add(
        shift_time(F.col("datetime"), MIN_LEAD_TIME).cast("date"), 1
    )
    training_df = valid_df.select(
        "gen_id", first_usable_day, speed_bin(F.col("ws"), BIN_WIDTH), "gen_mw"
    )
    bin_totals_df = (
        training_df.toDF(*_CELL_KEYS, "gen_mw")
        .unionByName(targets_df.select(*_CELL_KEYS), allowMissingColumns=True)
        .groupBy(*_CELL_KEYS)
        .agg(F.sum("gen_mw").alias("total"), F.count("gen_mw").alias("rows"))
    )
    baseline = _cumulative_mean("gen_id")
    predicted = F.coalesce(_cumulative_mean("gen_id", "ws_bin"), baseline)
    estimates_df = bin_totals_df.select(
        *_CELL_KEYS, predicted.alias("predicted_mw"), baseline.alias("baseline_mw")
    )
    scored_df = align_series(
        targets_df, estimates_df.filter(F.isnotnull("baseline_mw")), _CELL_KEYS
    )
    return scored_df.select(
        *READING_KEYS, "forecast_ws", "predicted_mw", "baseline_mw", "gen_mw"
    )


def _cumulative_mean(*keys: str) -> Column:
    window = Window.partitionBy(*keys).orderBy("day")
    return F.try_divide(F.sum("total").over(window), F.sum("rows").over(window))

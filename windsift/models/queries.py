"""Named queries that fit the models and return their results."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from windsift.models import (
    change_points,
    clusters,
    curtailment_risk,
    day_ahead,
    fleet_output,
    wind,
)
from windsift.plans.fleet import Fleet
from windsift.settings import APRIL_2011, Settings
from windsift.sources.tables import Input
from windsift.storage.scratch import new_scratch_path

# Backtests score this period before the run time and train on all earlier data.
HOLDOUT_PERIOD = timedelta(days=5)


def power_curve_clusters(
    spark: SparkSession, source: Input, settings: Settings = APRIL_2011
) -> DataFrame:
    """Group farms into three clusters by power curve shape."""
    return clusters.cluster_profiles(
        clusters.curve_profiles(Fleet.open(spark, source, settings).history)
    )


def performance_change_points(
    spark: SparkSession, source: Input, settings: Settings = APRIL_2011
) -> DataFrame:
    """Return the farms whose power curve shifted permanently, with the day each shift began."""
    return change_points.detect_change_points(
        Fleet.open(spark, source, settings).stored_history
    )


def weibull_wind_fit(
    spark: SparkSession, source: Input, settings: Settings = APRIL_2011
) -> DataFrame:
    """Fit a Weibull distribution to each station's wind speeds."""
    return wind.fit_weibull(Fleet.open(spark, source, settings).station_series)


def forecast_bias_correction(
    spark: SparkSession, source: Input, settings: Settings = APRIL_2011
) -> DataFrame:
    """Fit a linear correction from forecast to observed wind speed for each location."""
    return wind.fit_bias_corrections(Fleet.open(spark, source, settings))


def fleet_output_model(
    spark: SparkSession, source: Input, settings: Settings = APRIL_2011
) -> DataFrame:
    """Score the holdout readings with a fleet-wide output model trained on all earlier readings."""
    history = Fleet.open(spark, source, settings).stored_history
    return fleet_output.backtest(history, settings.run_time - HOLDOUT_PERIOD)


def curtailment_classifier(
    spark: SparkSession, source: Input, settings: Settings = APRIL_2011
) -> DataFrame:
    """Predict the curtailment probability for each half-hour of the holdout period, training on earlier data."""
    return curtailment_risk.backtest(
        Fleet.open(spark, source, settings), settings.run_time - HOLDOUT_PERIOD
    )


def day_ahead_backtest(
    spark: SparkSession, source: Input, settings: Settings = APRIL_2011
) -> DataFrame:
    """Return each clean reading with the forecast that would have been made for it at noon the day before."""
    return day_ahead.backtest(
        Fleet.open(spark, source, settings), new_scratch_path(spark, "backtest")
    ).predictions.read()

"""Wind speed models: Weibull fitting and forecast bias correction."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windsift.functions.measures import IMPLAUSIBLE_SPEED
from windsift.models import solvers
from windsift.models.fitting import solve_groups
from windsift.operators.joins import join_dimension
from windsift.plans.fleet import Fleet
from windsift.quality.weather import join_forecasts_to_observations
from windsift.storage.scratch import materialize

DEPTH_RESOLUTION = 0.002


def fit_weibull(station_series: DataFrame, min_rows: int = 30) -> DataFrame:
    """Estimate each station's Weibull shape and scale by maximum likelihood, excluding zero wind speeds.

    The likelihood depends on a speed only through the log ratio `depth` = log(max speed / speed). Values within
    0.2% of each other are binned at their mean. This changes each likelihood term by at most about one part in a
    million, for any shape, and leaves at most 22,000 bins per station regardless of its row count.
    """
    valid_df = station_series.filter(
        (F.col("ws") > 0) & (F.col("ws") < IMPLAUSIBLE_SPEED)
    )
    speed_counts_df = materialize(
        valid_df.groupBy("stnum", "ws").agg(F.count("*").alias("n")), "speeds"
    )
    stations_df = (
        speed_counts_df.groupBy("stnum")
        .agg(
            F.max("ws").alias("top"),
            ((F.sum("n") >= min_rows) & (F.count("*") > 1)).alias("fittable"),
        )
        .filter("fittable")
    )
    log_ratio = F.log(F.col("top") / F.col("ws"))
    binned_df = (
        join_dimension(speed_counts_df, stations_df, ["stnum"], spread=["ws"])
        .groupBy(
            "stnum", "top", F.floor(F.log(log_ratio) / DEPTH_RESOLUTION).alias("cell")
        )
        .agg(
            (F.sum(log_ratio * F.col("n")) / F.sum("n")).alias("depth"),
            F.sum("n").alias("n"),
        )
    )
    return solve_groups(
        binned_df,
        ["stnum", "top"],
        ["depth", "n"],
        solvers.weibull_parameters,
        n_rows=F.sum("n"),
    ).select(
        "stnum",
        "n_rows",
        F.col("solution")[0].alias("weibull_shape"),
        (F.col("solution")[1] * F.col("top")).alias("weibull_scale"),
    )


def fit_bias_corrections(fleet: Fleet, min_pairs: int = 24) -> DataFrame:
    """Fit a least-squares line from forecast to observed wind per location, with the RMSE before and after correction.

    Applying the correction makes forecast-based histories comparable with observation-based ones.
    """
    forecast = F.col("ws")
    observed = F.col("observed")
    # Regress the forecast error rather than the observation to preserve precision when forecasts are nearly exact.
    error = observed - forecast
    error_slope = F.try_divide(F.covar_pop(forecast, error), F.var_pop(forecast))
    residual_variance = F.greatest(
        F.var_pop(error) - error_slope * F.covar_pop(forecast, error), F.lit(0.0)
    )
    mse = F.avg(error * error)
    return (
        join_forecasts_to_observations(fleet.forecast_series, fleet)
        .groupBy("loc_id")
        .agg(
            F.count("*").alias("n_pairs"),
            (1 + error_slope).alias("slope"),
            (F.avg(error) - error_slope * F.avg(forecast)).alias("intercept"),
            F.sqrt(mse).alias("rmse_before"),
            F.sqrt(F.least(residual_variance, mse)).alias("rmse_after"),
            (F.min(forecast) < F.max(forecast)).alias("varies"),
        )
        .filter((F.col("n_pairs") >= min_pairs) & F.col("varies"))
        .drop("varies")
    )

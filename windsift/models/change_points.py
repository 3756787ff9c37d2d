"""Change point detection for permanent shifts in a farm's power curve."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from windsift.functions.measures import CUT_OUT_SPEED, plausible_speed, speed_bin
from windsift.functions.times import gmt_date
from windsift.operators.joins import join_dimension
from windsift.storage.scratch import materialize

# A repowered farm may exceed its registered capacity, but a load factor above this indicates a meter fault.
MAX_LOAD_FACTOR = 3.0


def daily_performance(
    history: DataFrame, max_load_factor: float = MAX_LOAD_FACTOR
) -> DataFrame:
    """Compute each farm's `actual` daily mean load factor and the `expected` fleet average at the same wind speeds."""
    readings = history.filter(
        plausible_speed(F.col("ws"), below=CUT_OUT_SPEED) & (F.col("capacity") > 0)
    ).select(
        "gen_id",
        "datetime",
        speed_bin(F.col("ws")).alias("ws_bin"),
        F.try_divide("gen_mw", "capacity").alias("actual"),
    )
    readings = readings.filter(F.col("actual") <= max_load_factor)
    fleet_curve = materialize(
        readings.groupBy("ws_bin").agg(F.avg("actual").alias("expected")), "curve"
    )
    return (
        join_dimension(readings, fleet_curve, ["ws_bin"])
        .groupBy("gen_id", gmt_date("datetime").alias("day"))
        .agg(
            F.count("*").alias("n_rows"),
            F.avg("actual").alias("actual"),
            F.avg("expected").alias("expected"),
        )
    )


def detect_change_points(
    history: DataFrame,
    min_days: int = 7,
    min_shift: float = 0.15,
    min_score: float = 5.0,
    min_agreement: float = 0.75,
    max_load_factor: float = MAX_LOAD_FACTOR,
) -> DataFrame:
    """Return the farms with a sustained step change in performance, and the first day at the new level.

    A farm's level is its output relative to the fleet average at the same wind speed, which controls for weather.
    Every candidate split date is scored using cumulative sums, and the best two-level fit is selected.
    The change point is reported if all of these hold:

    - each side has at least `min_days` days;
    - the levels differ by at least `min_shift` times the higher level;
    - `score`, the t-statistic of that difference, is at least `min_score`;
    - on each side, and in the latest `min_days` days, a weighted fraction of at least `min_agreement` of the days
      is closer to its own level than to the other, which excludes temporary outages.

    `n_rows_before` is the number of valid readings that discarding the earlier history would drop. Window
    partitions contain one row per day. `history` is scanned twice.
    """
    actual = F.col("actual")
    expected = F.col("expected")
    before = F.col("level_before")
    after = F.col("level_after")
    farm_window = Window.partitionBy("gen_id")
    prior_window = farm_window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)

    # Terms for a least-squares regression of actual on expected through the origin, weighted by row count.
    terms = {
        "n_days": F.lit(1),
        "n_rows": F.col("n_rows"),
        "weight": F.col("n_rows") * expected * expected,
        "product": F.col("n_rows") * expected * actual,
    }
    daily = (
        daily_performance(history, max_load_factor)
        .filter(expected > 0)
        .withColumn("weight", terms["weight"])
    )
    daily = daily.withColumns(
        {
            f"{name}_before": F.sum(term).over(prior_window)
            for name, term in terms.items()
        }
    )
    daily = daily.withColumns(
        {
            f"{name}_after": F.sum(term).over(farm_window) - F.col(f"{name}_before")
            for name, term in terms.items()
        }
    )
    daily = daily.withColumns(
        {
            f"level_{side}": F.try_divide(f"product_{side}", f"weight_{side}")
            for side in ("before", "after")
        }
    )

    weights = F.col("weight_before"), F.col("weight_after")
    gain = (after - before) ** 2 * weights[0] * weights[1] / (weights[0] + weights[1])
    output_cols = [
        "n_days_before",
        "n_days_after",
        "n_rows_before",
        "level_before",
        "level_after",
    ]
    split = F.struct(
        gain.alias("gain"), F.col("day").alias("change_date"), *output_cols
    )
    has_min_days = F.least("n_days_before", "n_days_after") >= min_days
    with_best_split = daily.select(
        "gen_id",
        "day",
        "weight",
        (actual / expected).alias("level"),
        (F.col("n_days_after") <= min_days).alias("recent"),
        F.max(F.when(has_min_days, split)).over(farm_window).alias("best"),
    ).select("*", "best.*")

    is_after_change = F.col("day") >= F.col("change_date")
    residual = F.col("level") - F.when(is_after_change, after).otherwise(before)
    agrees = F.abs(residual) < F.abs(
        F.col("level") - F.when(is_after_change, before).otherwise(after)
    )
    agreement_ratios = [
        F.try_divide(
            F.sum(F.when(period & agrees, F.col("weight")).otherwise(0)),
            F.sum(F.when(period, F.col("weight"))),
        )
        for period in (~is_after_change, is_after_change, F.col("recent"))
    ]
    variance = F.greatest(
        F.sum(F.col("weight") * residual * residual)
        / F.greatest(F.count("*") - 2, F.lit(1)),
        F.lit(1e-12),
    )
    return (
        with_best_split.filter(
            F.abs(after - before) >= min_shift * F.greatest(before, after)
        )
        .groupBy("gen_id", "change_date", *output_cols)
        .agg(
            F.sqrt(F.max("gain") / variance).alias("score"),
            F.least(*agreement_ratios).alias("agreement"),
        )
        .filter((F.col("score") >= min_score) & (F.col("agreement") >= min_agreement))
    )

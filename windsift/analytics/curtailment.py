"""Reports on curtailment episodes, energy loss and constraint costs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windsift.analytics.curves import CURVE_BIN, expected_output, with_speed_bin
from windsift.functions.measures import PERIOD_HOURS, floor_at
from windsift.functions.times import HALF_HOUR, shift_time
from windsift.operators.joins import join_summary
from windsift.operators.series import sessions
from windsift.plans.fleet import Fleet


def find_episodes(accepted_bids_df: DataFrame) -> DataFrame:
    """Sessionize each unit's consecutive curtailed periods into episodes, with their total curtailed volume."""
    periods_df = accepted_bids_df.groupBy("bmu_id", "gmt_prd_dtm").agg(
        F.sum("qab").alias("qab")
    )
    episodes_df = sessions(
        periods_df,
        "bmu_id",
        "gmt_prd_dtm",
        HALF_HOUR,
        n_periods=F.count("*"),
        volume_mwh=-F.sum("qab"),
    )
    return episodes_df.select(
        "bmu_id",
        F.col("first_datetime").alias("episode_start"),
        shift_time(F.col("last_datetime"), HALF_HOUR).alias("episode_end"),
        "n_periods",
        "volume_mwh",
    )


def energy_loss(fleet: Fleet) -> DataFrame:
    """Estimate each farm's energy loss while curtailed or constrained, relative to its own cleaned power curve.

    `n_estimated` counts the excluded readings with non-null output and a wind speed covered by the curve.
    """
    excluded_df = with_speed_bin(fleet.verdicts.filter("curtailed OR constrained"))
    loss_mwh = floor_at(F.col("expected_mw") - F.col("gen_mw")) * PERIOD_HOURS
    return (
        join_summary(
            excluded_df, expected_output(fleet.stored_history), CURVE_BIN, "left"
        )
        .groupBy("gen_id")
        .agg(
            F.count("*").alias("n_excluded"),
            F.count(loss_mwh).alias("n_estimated"),
            F.zeroifnull(F.sum(loss_mwh)).alias("lost_mwh"),
        )
    )


def constraint_costs(eligible_bids_df: DataFrame) -> DataFrame:
    """Aggregate the signed volume and cost of constraint bids by constraint group and settlement date."""
    return eligible_bids_df.groupBy("cst_group", "sett_date").agg(
        F.count("*").alias("n_bids"),
        F.count_distinct("bmu_id").alias("n_units"),
        F.sum("cvol").alias("volume_mwh"),
        F.sum(F.col("cvol") * F.col("vwa_pb")).alias("cost"),
    )

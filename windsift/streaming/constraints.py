"""Streaming sessionization of the constraint bid feed."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windsift.functions.times import day_number, shift_time
from windsift.operators.joins import join_dimension
from windsift.operators.series import sessions
from windsift.plans.settlement import get_constrained_periods
from windsift.settings import Settings
from windsift.sources.tables import Tables
from windsift.storage.bucketed import BucketedTable, partition_by_day
from windsift.storage.scratch import materialize
from windsift.streaming.live import LiveTable, merge_batches

CONSTRAINT_SESSIONS_SCHEMA = "bmu_id string, first_datetime timestamp_ntz, last_datetime timestamp_ntz, n_bids bigint, volume_mwh double"


def maintain_constraint_sessions(
    bids_df: DataFrame,
    tables: Tables,
    folder: str,
    settings: Settings,
    max_gap: timedelta = timedelta(hours=2),
    every: str | None = None,
) -> LiveTable:
    """Maintain a table of constraint sessions for each eligible unit, with at most `max_gap` between bids.

    Spark's session windows need a watermark to close, after which a late bid could no longer merge two sessions.
    The table holds the state instead: each micro-batch is merged with the existing sessions that fall within
    `max_gap` of its time range for the same unit.
    """
    table = BucketedTable(
        tables.spark,
        f"{folder}/table",
        CONSTRAINT_SESSIONS_SCHEMA,
        "bmu_id",
        partition_by_day("last_datetime"),
    )
    aggregations = {name: F.sum(name) for name in ("n_bids", "volume_mwh")}

    def merge_sessions(batch_df: DataFrame) -> None:
        earliest = shift_time(F.min("datetime"), -max_gap)
        latest = shift_time(F.max("datetime"), max_gap)
        bounds_df = materialize(
            batch_df.groupBy("bmu_id").agg(
                earliest.alias("earliest"), latest.alias("latest")
            ),
            "reach",
        )
        if first_day := bounds_df.agg(F.min(day_number("earliest"))).first()[0]:
            overlaps = F.expr("last_datetime >= earliest AND first_datetime <= latest")
            existing_df = table.read_keys(bounds_df, first_day)
            affected_df = materialize(
                join_dimension(
                    existing_df,
                    bounds_df,
                    ["bmu_id"],
                    "left_semi",
                    ["last_datetime"],
                    overlaps,
                )
            )
            intervals_df = affected_df.unionByName(_aggregate_bids_by_period(batch_df))
            merged_df = sessions(
                intervals_df,
                "bmu_id",
                "first_datetime",
                max_gap,
                "last_datetime",
                **aggregations,
            )
            table.replace_groups(merged_df, affected_df, grain=F.col("last_datetime"))

    eligible_df = get_constrained_periods(
        tables.replace(constraint_bids=bids_df), settings
    ).select("bmu_id", "datetime", "cvol")
    return LiveTable(
        merge_batches(eligible_df, merge_sessions, folder, every, once_into=table),
        table.read,
    )


def _aggregate_bids_by_period(bids_df: DataFrame) -> DataFrame:
    return (
        bids_df.groupBy("bmu_id", F.col("datetime").alias("first_datetime"))
        .agg(F.count("*").alias("n_bids"), F.sum("cvol").alias("volume_mwh"))
        .withColumn("last_datetime", F.col("first_datetime"))
    )

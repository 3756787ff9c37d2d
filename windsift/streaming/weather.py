"""Streaming jobs for the observation and forecast feeds."""

from pyspark.sql import DataFrame

from windsift.jobs.ingest import ACCEPTED_OBSERVATIONS_SCHEMA
from windsift.plans.wind import (
    best_forecasts,
    decode_dated_observations,
    filter_short_range_forecasts,
)
from windsift.settings import Settings
from windsift.storage.bucketed import BucketedTable, partition_by_day
from windsift.streaming.live import LiveTable, merge_batches

BEST_FORECASTS_SCHEMA = "loc_id bigint, datetime timestamp_ntz, frcst_datetime timestamp_ntz, ws double, seq bigint"


def append_observations(
    observations: DataFrame, folder: str, settings: Settings, every: str | None = None
) -> LiveTable:
    """Decode the station feed and append valid records, deduplicating redeliveries however late they arrive."""
    table = BucketedTable(
        observations.sparkSession,
        f"{folder}/table",
        ACCEPTED_OBSERVATIONS_SCHEMA,
        "stnum",
        partition_by_day(),
    )
    valid_df = decode_dated_observations(observations, settings)
    return LiveTable(
        merge_batches(
            valid_df,
            lambda batch_df: table.append_new(batch_df, ["seq"]),
            folder,
            every,
        ),
        table.read,
    )


def maintain_best_forecasts(
    forecasts: DataFrame, folder: str, settings: Settings, every: str | None = None
) -> LiveTable:
    """Upsert the latest short-range forecast for each location and target time. The table holds all state."""
    table = BucketedTable(
        forecasts.sparkSession,
        f"{folder}/table",
        BEST_FORECASTS_SCHEMA,
        "loc_id",
        partition_by_day(),
    )
    candidates_df = filter_short_range_forecasts(forecasts, settings)
    query = merge_batches(
        candidates_df,
        lambda batch_df: table.merge(batch_df, best_forecasts),
        folder,
        every,
    )
    return LiveTable(query, table.read)

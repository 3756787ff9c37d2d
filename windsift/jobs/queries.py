"""Named queries that run the batch jobs against scratch storage and return what they wrote."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from windsift.jobs import extract, ingest, recover
from windsift.jobs.rebuild import rebuild
from windsift.plans.fleet import Fleet
from windsift.plans.metering import output_totals
from windsift.plans.wind import decode_dated_observations
from windsift.settings import APRIL_2011, Settings
from windsift.sources.tables import Input, Tables
from windsift.storage import export
from windsift.storage.scratch import new_scratch_path
from windsift.storage.series import open_metering_store


def clean_history(
    spark: SparkSession, source: Input, settings: Settings = APRIL_2011
) -> DataFrame:
    """Return active farms' wind and output without duplicates, stuck readings or curtailed/constrained half-hours."""
    return rebuild(
        Tables.open(spark, source), new_scratch_path(spark, "history"), settings
    ).read()


def clean_history_ungated(
    spark: SparkSession, source: Input, settings: Settings = APRIL_2011
) -> DataFrame:
    """Return the clean histories, excluding constrained periods even for units that were never curtailed."""
    return clean_history(spark, source, replace(settings, gate_constraints=False))


def recover_unmatched_farms(
    spark: SparkSession, source: Input, settings: Settings = APRIL_2011
) -> DataFrame:
    """Return the best-correlated station and the recovered row count for each farm that the rebuild skips."""
    return recover.recover_unmatched_farms(
        Fleet.open(spark, source, settings), new_scratch_path(spark, "history")
    )


def extract_sources(spark: SparkSession, source: Input) -> DataFrame:
    """Stage the source tables and return the row and null counts of every column."""
    return extract.null_profile(
        extract.extract(Tables.open(spark, source), new_scratch_path(spark, "staging"))
    )


def write_by_generator(
    spark: SparkSession, source: Input, settings: Settings = APRIL_2011
) -> DataFrame:
    """Write all meter readings by generator and return each generator's row count, time range and total output."""
    store = open_metering_store(spark, new_scratch_path(spark, "metering"))
    store.replace(Fleet.open(spark, source, settings).metered_output)
    return output_totals(store.read(), "gen_id")


def write_by_key(
    spark: SparkSession, source: Input, settings: Settings = APRIL_2011
) -> DataFrame:
    """Export the decoded observations partitioned by station, overwrite the export once, and read it back."""
    path = new_scratch_path(spark, "observations")
    wind = decode_dated_observations(
        Tables.open(spark, source)["observations"], settings
    )
    export.write_by_key(wind, path, "stnum", ["datetime"])
    export.write_by_key(wind, path, "stnum", ["datetime"], replace=True)
    return export.read_by_key(spark, path, ingest.ACCEPTED_OBSERVATIONS_SCHEMA)


def ingest_meter_readings(
    spark: SparkSession, source: Input, settings: Settings = APRIL_2011
) -> DataFrame:
    """Ingest the meter readings and return accepted and quarantined counts by load date and status."""
    tables = Tables.open(spark, source)
    output_path = new_scratch_path(spark, "readings")
    result = ingest.ingest_meter_readings(
        tables["meter_readings"], tables["generators"], output_path, settings
    )
    return ingest.meter_ingest_summary(result)


def ingest_observations(spark: SparkSession, source: Input) -> DataFrame:
    """Ingest the station observations and return the quarantined rows with their reasons."""
    observations = Tables.open(spark, source)["observations"]
    return ingest.ingest_observations(
        observations, new_scratch_path(spark, "observations")
    ).quarantined()

"""Backfill histories for farms that the rebuild skips because they have no weather data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windsift.jobs.refresh import is_refreshable
from windsift.models.station_search import find_best_stations
from windsift.operators.days import merge_day_chunks, unpack_days
from windsift.plans.fleet import Fleet
from windsift.plans.metering import OUTPUT_MEASURE, meter_day_chunks, with_capacity
from windsift.plans.reports import run_report
from windsift.plans.wind import pack_station_days
from windsift.storage.counts import SavedCounts, count_rows
from windsift.storage.scratch import materialize
from windsift.storage.series import open_history_store


def recover_unmatched_farms(fleet: Fleet, output: str) -> DataFrame:
    """Build each skipped farm's history from the station, mapped or not, whose wind best correlates with its output.

    The histories are written to `output`, overwriting existing rows for these farms only. The result has one row per
    skipped farm: its run report `status`, the matched `station_id` with its `n_pairs` and `correlation`, and the
    `n_rows` written. Readings above capacity are ignored when selecting the station. The source tables aren't
    modified, so add any confirmed matches to the weather mapping tables.
    """
    store = open_history_store(fleet.tables.spark, output)
    if is_refreshable(store):
        raise ValueError(
            f"{output} follows the weather maps alone; recover into another folder"
        )
    skipped = materialize(
        run_report(fleet).filter(F.col("status") != "ok").drop("n_rows"), "skipped"
    )
    skipped_fleet = fleet.only(skipped)
    generators = fleet.tables["generators"]
    meter_days = merge_day_chunks(
        meter_day_chunks(skipped_fleet.tables["meter_readings"], fleet.settings),
        ["gen_id"],
        OUTPUT_MEASURE,
    )
    output = unpack_days(with_capacity(meter_days, generators, "day"), ["gen_mw"])
    wind = unpack_days(
        pack_station_days(fleet.tables["observations"], fleet.settings), ["ws"]
    )
    matches = materialize(
        find_best_stations(output.filter(F.col("gen_mw") <= F.col("capacity")), wind),
        "matches",
    )

    store.replace_keys(skipped_fleet.at_stations(matches).history, skipped)
    SavedCounts(store).follow(skipped)
    report = skipped.join(matches, "gen_id", "left").join(
        count_rows(store.read_keys(skipped)), "gen_id", "left"
    )
    return report.fillna(0, ["n_pairs", "n_rows"])

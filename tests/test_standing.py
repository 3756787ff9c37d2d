"""Test that a refresh applies late-arriving bids and registry changes, reading bids only for the affected units."""

from dataclasses import replace
from datetime import date, datetime, timedelta
from functools import partialmethod

import pytest
from pyspark.sql import functions as F

from tests.support import make_df, make_tables, collect_sorted
from windsift import Fleet
from windsift.jobs.rebuild import rebuild, rebuild_generators
from windsift.jobs.refresh import HistoryRefresher
from windsift.jobs.standing import ReferenceData
from windsift.settings import APRIL_2011
from windsift.storage import bucketed
from windsift.storage.colocated import ColocatedTable
from windsift.storage.table import StoredTable

FARMS = range(24)
DAYS = [date(2011, 1, 10), date(2011, 2, 10)]
PERIODS = [
    (day, n, datetime(day.year, day.month, day.day, n))
    for day in DAYS
    for n in (1, 2, 3)
]
TIMES = [start + APRIL_2011.period_shift for _, _, start in PERIODS]
UNIT_TABLES = ("acceptances", "constraint_bids", "exclusions")


class SimulatedCrash(Exception):
    pass


def stop(*arguments):
    raise SimulatedCrash


@pytest.fixture(scope="module")
def tables(spark):
    """Build source tables where, each month, all farms are constrained in period 2 and all but farm 0 are curtailed in period 1."""
    return make_tables(
        spark,
        generators=[(gen_id, f"U{gen_id}", None, 9, None) for gen_id in FARMS],
        generator_locations=[(gen_id, 1, gen_id) for gen_id in FARMS],
        locations=[(gen_id, None) for gen_id in FARMS],
        forecasts=[
            (gen_id, time, time - timedelta(hours=1), gen_id, 0)
            for gen_id in FARMS
            for time in TIMES
        ],
        meter_readings=[
            (gen_id, str(time), n, 10 * gen_id + n, time)
            for gen_id in FARMS
            for n, time in enumerate(TIMES)
        ],
        units=[
            (f"U{gen_id}", "WIND", datetime(2010, 1, 1), datetime(2099, 1, 1), True)
            for gen_id in FARMS
        ],
        acceptances=[
            (f"U{gen_id}", day, 1, -1) for gen_id in FARMS[1:] for day in DAYS
        ],
        constraint_bids=[
            (f"U{gen_id}", day, 2, None, -1, 1) for gen_id in FARMS for day in DAYS
        ],
        settlement_calendar=PERIODS,
    )


@pytest.fixture
def store(tables, tmp_path, monkeypatch):
    monkeypatch.setattr(bucketed, "SMALL_PARTITION_ROWS", 1)
    return rebuild(tables, str(tmp_path), APRIL_2011, refreshable=True)


@pytest.fixture
def scanned(store, monkeypatch):
    """Track the buckets scanned in each state table since the rebuild."""
    buckets_by_table = {}

    def record_scan(table, original_scan, partitions):
        for partition in partitions:
            buckets_by_table.setdefault(
                table.folder.path.rpartition("/")[2], set()
            ).add(partition.partition("/")[0])
        return original_scan(table, partitions)

    monkeypatch.setattr(
        StoredTable, "_scan", partialmethod(record_scan, StoredTable._scan)
    )
    monkeypatch.setattr(
        ColocatedTable, "in_place", partialmethod(record_scan, ColocatedTable.in_place)
    )
    return buckets_by_table


def make_refresher(tables, store, settings=APRIL_2011):
    return HistoryRefresher(tables, store.folder.path, settings)


def assert_matches_rebuild(store, tables, settings=APRIL_2011):
    assert collect_sorted(store.read()) == collect_sorted(
        Fleet(tables, settings).history
    )


def update_where(df, condition, **assignments):
    return df.withColumns(
        {
            column: F.when(F.expr(condition), F.expr(expr)).otherwise(df[column])
            for column, expr in assignments.items()
        }
    )


def test_late_bid_scans_only_its_unit_buckets_and_enables_constraint_exclusions(
    spark, tables, store, scanned
):
    assert make_refresher(tables, store).merge() == set()
    assert not scanned.keys() & {*UNIT_TABLES, "readings", "wind"}

    late_df = make_df(spark, "acceptances", [("U0", DAYS[1], 3, -1)])
    refresher = make_refresher(tables, store)
    assert refresher.merge(acceptances=late_df) == {201101, 201102}
    assert [len(scanned[table]) for table in (*UNIT_TABLES, "readings", "wind")] == [
        1
    ] * 5
    assert len(
        refresher._state.standing.bids["constraint_bids"].last_commit().partitions
    ) == 4 * len(DAYS)
    assert collect_sorted(store.read_one(0), "datetime") == [
        (TIMES[0],),
        (TIMES[2],),
        (TIMES[3],),
    ]
    assert_matches_rebuild(
        store, tables.replace(acceptances=tables["acceptances"].union(late_df))
    )


def test_detects_registry_changes_and_rewrites_only_affected_generators(
    spark, tables, store
):
    generators_df = update_where(tables["generators"], "gen_id = 1", capacity="2")
    generators_df = update_where(
        update_where(generators_df, "gen_id = 2", end_date="DATE '2011-03-01'"),
        "gen_id = 3",
        gen_name="'U0'",
    )
    units_df = update_where(
        tables["units"], "bmu_id = 'U4'", datetime_from="TIMESTAMP_NTZ '2011-02-01'"
    )
    updated_tables = tables.replace(
        generators=generators_df,
        units=update_where(units_df, "bmu_id = 'U5'", mapped="false").union(
            units_df.filter("bmu_id = 'U7'")
        ),
        generator_locations=update_where(
            tables["generator_locations"], "gen_id = 6", loc_id="20"
        ),
    )
    refresher = make_refresher(tables, store)
    expected_changes = [
        (1, "farm"),
        (2, "farm"),
        (2, "unit"),
        (3, "unit"),
        (4, "unit"),
        (5, "unit"),
        (6, "farm"),
    ]
    assert collect_sorted(refresher.apply_registry(updated_tables)) == expected_changes
    assert_matches_rebuild(store, updated_tables)
    assert collect_sorted(refresher.apply_registry(updated_tables)) == []
    assert collect_sorted(refresher.apply_registry(tables)) == expected_changes
    assert_matches_rebuild(store, tables)


def test_recomputes_on_remapped_periods_or_new_settings_but_not_on_calendar_extension(
    spark, tables, store
):
    extended_calendar_df = make_df(
        spark,
        "settlement_calendar",
        [*PERIODS, (date(2011, 5, 1), 1, datetime(2011, 5, 1))],
    )
    refresher = make_refresher(tables, store)
    assert (
        collect_sorted(
            refresher.apply_registry(
                tables.replace(settlement_calendar=extended_calendar_df)
            )
        )
        == []
    )
    remapped_tables = tables.replace(
        settlement_calendar=update_where(
            extended_calendar_df, "sett_period > 1", sett_period="5 - sett_period"
        )
    )
    assert collect_sorted(refresher.apply_registry(remapped_tables)) == [
        (gen_id, "calendar") for gen_id in FARMS
    ]
    assert_matches_rebuild(store, remapped_tables)
    ungated_settings = replace(APRIL_2011, gate_constraints=False)
    make_refresher(remapped_tables, store, ungated_settings).merge()
    assert_matches_rebuild(store, remapped_tables, ungated_settings)


@pytest.mark.parametrize("step", ["review", "commit"])
def test_next_merge_recovers_bids_from_interrupted_merge(spark, tables, store, step):
    late_df = make_df(spark, "acceptances", [("U0", DAYS[0], 3, -1)])
    with pytest.MonkeyPatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(ReferenceData, step, stop)
        make_refresher(tables, store).merge(acceptances=late_df)
    make_refresher(tables, store).merge(tables["meter_readings"].filter("seq = 5"))
    assert_matches_rebuild(
        store, tables.replace(acceptances=tables["acceptances"].union(late_df))
    )


def test_single_generator_rebuild_persists_across_refresh(tables, store):
    readings_df = update_where(
        tables["meter_readings"], "true", gen_mw="gen_mw + 0.5"
    ).filter("metered_datetime > '2011-02'")
    rebuild_generators(
        tables.replace(meter_readings=readings_df),
        store.folder.path,
        APRIL_2011,
        [3, 404],
    )
    expected_df = (
        tables["meter_readings"]
        .filter("gen_id <> 3")
        .union(readings_df.filter("gen_id = 3"))
    )
    assert_matches_rebuild(store, tables.replace(meter_readings=expected_df))
    make_refresher(tables, store).merge(forecasts=tables["forecasts"])
    assert_matches_rebuild(store, tables.replace(meter_readings=expected_df))

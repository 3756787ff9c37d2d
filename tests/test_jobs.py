import random
from dataclasses import replace
from datetime import date, datetime, timedelta

import pytest

from tests.messy import generate_messy_rows
from tests.support import (
    assert_matches,
    make_df,
    sort_rows,
    make_tables,
    collect_sorted,
    run_sql,
)
from windsift import Fleet, ParquetSource, SourceError, Tables
from windsift.jobs import extract, ingest
from windsift.jobs.audits import AuditError, row_loss_audit
from windsift.jobs.rebuild import publish, rebuild, rebuild_generators, stored_report
from windsift.jobs.refresh import HistoryRefresher
from windsift.settings import APRIL_2011
from windsift.sources.schemas import SCHEMAS
from windsift.specs import expand_with_ctes
from windsift.storage.series import HISTORY_SCHEMA, open_history_store

MARCH_SETTINGS = replace(APRIL_2011, run_time=datetime(2011, 3, 25))
JANUARY = datetime(2011, 1, 31, 23, 30)
FEBRUARY = datetime(2011, 2, 1)
MAY = datetime(2011, 5, 9)


class SimulatedCrash(Exception):
    pass


def stop(*args):
    raise SimulatedCrash


def load(spark, *readings):
    """Build a `meter_readings` DataFrame from (gen_id, time, value, seq) tuples."""
    return make_df(
        spark,
        "meter_readings",
        [
            (gen_id, str(time), value, seq, time)
            for gen_id, time, value, seq in readings
        ],
    )


@pytest.fixture(scope="module")
def farms(spark):
    """Three farms with forecast wind. Farm 1 prefers a station with a single observation; farm 3 ends in March."""
    times = [JANUARY, FEBRUARY, MAY]
    return make_tables(
        spark,
        generators=[
            (1, None, None, 9, None),
            (2, None, None, 9, None),
            (3, None, None, 9, datetime(2011, 3, 28)),
        ],
        generator_locations=[(1, 1, 10), (1, 2, 20), (2, 1, 10), (3, 1, 10)],
        locations=[(10, None), (20, None)],
        location_stations=[(20, 200)],
        observations=[(200, 20110630, 2400, 0, 1)],
        forecasts=[
            (10, time, time - timedelta(hours=1), 5, seq)
            for seq, time in enumerate(times)
        ],
    )


def test_rebuild_fails_before_writing_when_a_table_is_missing(farms, tmp_path):
    with pytest.raises(SourceError, match="stations"):
        rebuild(
            farms.replace(stations=ParquetSource(str(tmp_path))),
            f"{tmp_path}/history",
            APRIL_2011,
        )
    assert list(tmp_path.iterdir()) == []


def test_rebuild_from_empty_tables_creates_readable_empty_store(spark, tmp_path):
    store = rebuild(make_tables(spark), str(tmp_path), APRIL_2011)
    assert (
        store.exists()
        and collect_sorted(store.read()) == collect_sorted(store.read_one(1)) == []
    )


def test_rebuild_stores_report_when_requested(spark, farms, tmp_path):
    tables = farms.replace(
        meter_readings=load(spark, (1, datetime(2011, 1, 9), 1, 1), (2, JANUARY, 1, 2))
    )
    store = rebuild(tables, str(tmp_path), APRIL_2011, with_report=True)
    assert collect_sorted(stored_report(store).read()) == [
        (1, "no_overlap", 0),
        (2, "ok", 1),
    ]


def test_row_loss_audit_does_not_offset_losses_with_growth_in_other_generators(spark):
    def make_gen_ids_df(*gen_ids):
        return make_df(spark, "gen_id bigint", [(gen_id,) for gen_id in gen_ids])

    previous_df = make_gen_ids_df(1, 1, 2, 3)
    written_df = make_gen_ids_df(1, 3, 3, 3, 4, 4)
    row_loss_audit(previous_df, 0.5)(written_df)
    row_loss_audit(make_gen_ids_df(), 0)(make_gen_ids_df())
    with pytest.raises(AuditError, match="2 of 4"):
        row_loss_audit(previous_df, 0.49)(written_df)


def test_rebuild_generators_leaves_other_generators_unchanged(spark, farms, tmp_path):
    old_rows, new_rows = (
        [(gen_id, JANUARY, value, gen_id) for gen_id in (1, 2, 3)] for value in (1, 2)
    )
    rebuild(
        farms.replace(meter_readings=load(spark, *old_rows)),
        str(tmp_path),
        MARCH_SETTINGS,
    )
    store = rebuild_generators(
        farms.replace(meter_readings=load(spark, *new_rows)),
        str(tmp_path),
        APRIL_2011,
        [2, 2, 3, 9],
    )
    assert collect_sorted(store.read(), "gen_id", "gen_mw") == [(1, 1), (2, 2)]


def test_refresh_recomputes_only_affected_months(spark, farms, tmp_path):
    refresher = HistoryRefresher(farms, str(tmp_path), APRIL_2011)

    def merge_readings(*readings):
        months = refresher.merge(load(spark, *readings))
        return sorted(month % 100 for month in months), collect_sorted(
            refresher.history.read(), "datetime", "gen_mw"
        )

    assert merge_readings((1, JANUARY, 4, 1), (1, FEBRUARY, 4, 2)) == (
        [1, 2],
        [(JANUARY, 4)],
    )
    assert merge_readings((1, MAY, 4, 3)) == ([5], [(JANUARY, 4)])
    assert merge_readings((1, JANUARY, 3, 4)) == ([1, 2], [(JANUARY, 3), (FEBRUARY, 4)])
    assert merge_readings((404, MAY, 1, 5)) == ([], [(JANUARY, 3), (FEBRUARY, 4)])
    july = datetime(2011, 7, 1)
    assert merge_readings((1, july, 4, 6)) == ([1, 2, 5, 7], [(july, 4)])


def test_refresh_does_not_rewrite_buckets_of_other_generators(spark, farms, tmp_path):
    refresher = HistoryRefresher(farms, str(tmp_path), APRIL_2011, buckets=64)
    refresher.merge(load(spark, (1, JANUARY, 4, 1), (2, JANUARY, 4, 2)))
    before = refresher.history.last_commit().partitions
    HistoryRefresher(farms, str(tmp_path), APRIL_2011).merge(
        load(spark, (2, JANUARY, 5, 3))
    )
    [rewritten_partition] = refresher.history.partitions_of(
        refresher.history.read_one(2)
    )
    after = refresher.history.last_commit().partitions
    assert len(after) == 2 and [
        name for name in after if after[name] != before[name]
    ] == [rewritten_partition]
    assert collect_sorted(refresher.history.read(), "gen_id", "gen_mw") == [
        (1, 4),
        (2, 5),
    ]


def test_refresh_rejects_store_without_refresh_state(spark, farms, tmp_path):
    open_history_store(spark, tmp_path).replace(
        make_df(spark, HISTORY_SCHEMA, [(JANUARY, 5, 4, 1, 9)])
    )
    with pytest.raises(ValueError, match="another kind of job"):
        HistoryRefresher(farms, str(tmp_path), APRIL_2011)


def test_merge_uses_latest_rebuild_and_deletes_all_rows_of_ended_farms(
    spark, farms, tmp_path
):
    def make_source_tables(ws, *readings):
        forecasts = [
            (10, time, time - timedelta(hours=1), ws, seq)
            for seq, time in enumerate([JANUARY, FEBRUARY])
        ]
        return farms.replace(
            forecasts=make_df(spark, "forecasts", forecasts),
            meter_readings=load(spark, *readings),
        )

    early_rows = [(2, JANUARY, 1, 1), (3, JANUARY, 1, 2)]
    late_rows = [(2, JANUARY, 2, 3), (3, FEBRUARY, 2, 4)]
    refresher = HistoryRefresher(make_source_tables(5), str(tmp_path), MARCH_SETTINGS)
    refresher.merge(load(spark, *early_rows))
    rebuild(make_source_tables(9, *early_rows), str(tmp_path), MARCH_SETTINGS)
    refresher.merge(load(spark, *late_rows), run_time=APRIL_2011.run_time)
    expected = collect_sorted(
        Fleet(make_source_tables(9, *early_rows, *late_rows), APRIL_2011).history
    )
    assert (
        collect_sorted(refresher.history.read()) == expected == [(JANUARY, 9, 2, 2, 9)]
    )

    refresher.merge(load(spark, *early_rows), run_time=MARCH_SETTINGS.run_time)
    assert collect_sorted(refresher.history.read()) == expected
    assert (
        collect_sorted(rebuild_generators(farms, str(tmp_path), APRIL_2011, [2]).read())
        == []
    )
    with pytest.raises(ValueError, match="from 2011-01-01"):
        HistoryRefresher(
            farms,
            str(tmp_path),
            replace(MARCH_SETTINGS, history_start=date(2010, 1, 1)),
        )


def test_late_weather_adds_rows_and_first_curtailment_enables_curtailment_filter(
    spark, farms, tmp_path
):
    times = [JANUARY, FEBRUARY, MAY]
    periods = [(time.date(), 1, time - timedelta(minutes=30)) for time in times]
    tables = farms.replace(
        generators=make_df(spark, "generators", [(2, "B", None, 9, None)]),
        units=make_df(
            spark,
            "units",
            [("B", "WIND", datetime(2010, 1, 1), datetime(2099, 1, 1), True)],
        ),
        settlement_calendar=make_df(spark, "settlement_calendar", periods),
        constraint_bids=make_df(
            spark, "constraint_bids", [("B", JANUARY.date(), 1, None, -1, 1)]
        ),
        forecasts=farms["forecasts"].filter("seq <> 1"),
        meter_readings=load(
            spark, *[(2, time, seq, seq) for seq, time in enumerate(times)]
        ),
    )
    store = rebuild(tables, str(tmp_path), APRIL_2011, refreshable=True)
    refresher = HistoryRefresher(tables, str(tmp_path), APRIL_2011)
    assert refresher.merge(forecasts=farms["forecasts"].filter("seq = 1")) == {
        201102,
        201105,
    }
    assert collect_sorted(store.read(), "datetime") == [(time,) for time in times]
    assert refresher.merge(
        acceptances=make_df(spark, "acceptances", [("B", MAY.date(), 1, -1)])
    ) == {201101, 201105}
    assert collect_sorted(store.read(), "datetime") == [(FEBRUARY,)]


def test_readings_merge_is_order_independent_and_idempotent(spark, messy, tmp_path):
    readings = generate_messy_rows()["meter_readings"]
    current_readings = ingest.CurrentReadings(spark, str(tmp_path), APRIL_2011)
    for batch in ([], readings[5000:], readings[:6000], readings[5000:]):
        current_readings.merge(make_df(spark, "meter_readings", batch))
    expected_sql = """
        SELECT gen_id, datetime, last(gen_mw ORDER BY seq) AS gen_mw, max(seq) AS seq,
               min(loaded_at) AS first_loaded_at
        FROM loaded_output GROUP BY gen_id, datetime
    """
    assert_matches(
        current_readings.table.read(), run_sql(messy, expand_with_ctes(expected_sql))
    )


def test_staged_tables_match_sources_after_repeated_extract(spark, messy, tmp_path):
    staging_area = extract.StagingArea(str(tmp_path))
    with pytest.raises(SourceError, match="units"):
        Tables.from_systems(spark, staging_area, staging_area)["units"]
    empty_tables = extract.extract(make_tables(spark), str(tmp_path))
    assert set(
        collect_sorted(extract.null_profile(empty_tables), "n_rows", "n_null")
    ) == {(0, 0)}

    tables = Tables.open(spark, messy)
    extract.extract(tables, str(tmp_path))
    staged_tables = extract.extract(tables, str(tmp_path))
    assert all(
        collect_sorted(staged_tables[table]) == collect_sorted(tables[table])
        for table in SCHEMAS
    )


def test_meter_readings_are_accepted_or_quarantined_with_first_failed_check(
    spark, farms, tmp_path
):
    rejected_rows = [
        (None, "n/a", None, 1, MAY, "unknown_generator"),
        (404, str(MAY), 1.0, 2, MAY, "unknown_generator"),
        (1, "2010-02-30 00:00:00", None, 3, MAY, "bad_time"),
        (1, "2010-12-31 23:59:59", None, 4, MAY, "too_early"),
        (1, str(MAY), None, 5, MAY, "no_value"),
    ]
    readings_df = make_df(
        spark,
        "meter_readings",
        [row[:-1] for row in rejected_rows] + [(3, str(MAY), -2.0, 6, MAY)] * 2,
    )
    for _ in range(2):
        result = ingest.ingest_meter_readings(
            readings_df, farms["generators"], str(tmp_path), APRIL_2011
        )
    assert collect_sorted(result.quarantined()) == sort_rows(rejected_rows)
    assert collect_sorted(result.accepted()) == [(3, MAY, -2.0, 6, MAY)] * 2


def test_accepted_observations_are_decoded_regardless_of_date(spark, tmp_path):
    observations_df = make_df(
        spark, "observations", [(1, 19991231, 2400, 97.0, 1), (1, 20110101, 0, 98.0, 2)]
    )
    result = ingest.ingest_observations(observations_df, str(tmp_path))
    assert collect_sorted(result.accepted()) == [
        (1, datetime(2000, 1, 1), 97 * 0.514444, 1)
    ]
    assert collect_sorted(result.quarantined()) == [
        (1, 20110101, 0, 98.0, 2, "implausible_speed")
    ]


def test_failed_ingest_preserves_previous_accepted_and_quarantined_rows(
    spark, tmp_path
):
    def make_observations(seq):
        return make_df(
            spark,
            "observations",
            [(1, 20110101, 0, 5.0, seq), (None, 20110101, 0, 5.0, seq + 1)],
        )

    result = ingest.ingest_observations(make_observations(1), str(tmp_path))
    failing_df = (
        make_observations(3)
        .repartition(2)
        .filter("assert_true(stnum > rand(), 'task failed') IS NULL")
    )
    with pytest.raises(Exception, match="task failed"):
        ingest.ingest_observations(failing_df, str(tmp_path))
    assert collect_sorted(result.accepted(), "seq") + collect_sorted(
        result.quarantined(), "seq"
    ) == [(1,), (2,)]
    assert result.table.last_commit().number == 1

"""Tests that time series packed by day match row-level results while shuffling far fewer rows."""

from datetime import timedelta

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from tests.support import (
    at,
    input_files,
    make_df,
    half_hours,
    make_tables,
    collect_sorted,
    work_done,
)
from windsift import Fleet, Settings
from windsift.operators.days import pack_days, unpack_days
from windsift.plans import history
from windsift.plans.wind import pack_source_days

TIMES = half_hours(200 * 48)


@pytest.fixture
def one_farm(spark):
    tables = make_tables(
        spark,
        generators=[(1, None, None, None, None)],
        generator_locations=[(1, 1, 1)],
        locations=[(1, None)],
        forecasts=[
            (1, time, time - timedelta(hours=1), 5, i) for i, time in enumerate(TIMES)
        ],
        meter_readings=[(1, str(time), i, i, time) for i, time in enumerate(TIMES)],
    )
    return Fleet(tables, Settings())


def test_cleaning_shuffles_packed_days_and_distributes_them_across_tasks(
    spark, conf, one_farm
):
    conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    with work_done(spark) as metrics:
        assert collect_sorted(one_farm.history, "datetime", "gen_mw") == [
            (time, i) for i, time in enumerate(TIMES)
        ]
    assert 0 < metrics["rows"] < len(TIMES) / 4
    readings_per_file = [
        len(pc.list_flatten(pq.read_table(file)["seconds"]))
        for file in input_files(one_farm.paired_days)
    ]
    assert max(readings_per_file) < len(TIMES) / 4


@pytest.mark.parametrize("crowded", [[], [(1,)]])
def test_pack_days_keeps_latest_version_even_if_value_is_null(spark, crowded):
    first, last = at("00:00"), at("23:59:59")
    rows = [
        (1, last, 1, 1.0),
        (1, first, 3, None),
        (1, first, 2, 7.0),
        *[(1, last, 4, 2.0)] * 2,
        (2, last, 0, 5.0),
    ]
    versions_df = make_df(
        spark, "key bigint, datetime timestamp_ntz, seq bigint, value double", rows
    )
    days_df = pack_days(
        versions_df, ["key"], "value", ["seq"], make_df(spark, "key bigint", crowded)
    )
    unpacked = collect_sorted(
        unpack_days(days_df, ["value"]), "key", "datetime", "value"
    )
    assert unpacked == [(1, first, None), (1, last, 2.0), (2, last, 5.0)]


def test_subsecond_precision_applies_to_issue_ordering_and_target_matching(spark):
    noon = at("12:00")
    issued_at = at("11:00")
    microsecond = timedelta(microseconds=1)
    rows = [
        (1, noon, issued_at + 2 * microsecond, 4.0, 1),
        (1, noon, issued_at + microsecond, 5.0, 2),
        (1, noon + microsecond, noon, 6.0, 3),
    ]
    sources_df = make_df(spark, "source_id bigint, observed boolean", [(1, False)])
    days_df = pack_source_days(
        make_df(spark, "observations", []),
        make_df(spark, "forecasts", rows),
        sources_df,
        Settings(),
    )
    assert collect_sorted(unpack_days(days_df, ["ws"]), "datetime", "ws") == [
        (noon, 4.0)
    ]


def test_packed_day_verdicts_match_row_level_verdicts(messy, fleet_of):
    fleet = fleet_of(messy)
    expected_df = history.verdicts(fleet.pairs, fleet.candidates, fleet.excluded_days)
    assert sorted(fleet.verdicts.columns) == sorted(expected_df.columns)
    assert collect_sorted(fleet.verdicts, *expected_df.columns) == collect_sorted(
        expected_df
    )

"""Scalability tests for query plans: scan pruning, shuffle counts and data skew handling."""

import os
import re
from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_matches,
    executed_plan,
    input_files,
    make_df,
    half_hours,
    make_tables,
    physical_plan,
    collect_sorted,
)
from windsift import Fleet, Settings
from windsift.analytics.output import peer_comparison, rolling_output
from windsift.catalog import QUERIES
from windsift.jobs.ingest import CurrentReadings
from windsift.operators import versions
from windsift.operators.filters import filter_keys
from windsift.operators.joins import join_valid_at, join_candidate_intervals
from windsift.operators.neighbours import lag_within_days
from windsift.operators.scans import with_previous
from windsift.operators.versions import keep_latest_vintage
from windsift.plans.history import CANDIDATE_KEYS
from windsift.plans.roster import build_generator_lookup, build_generator_roster
from windsift.plans.settlement import mark_excluded
from windsift.quality.weather import summarize_forecast_revisions
from windsift.settings import APRIL_2011
from windsift.storage.scratch import materialize
from windsift.storage.series import open_history_store


def max_partition_share(df):
    """Return the fraction of rows in the largest partition."""
    sizes = [
        size for _, size in collect_sorted(df.groupBy(F.spark_partition_id()).count())
    ]
    return max(sizes) / sum(sizes)


def count_shuffles(df):
    return len(re.findall(r"^\(\d+\) Exchange", physical_plan(df), re.MULTILINE))


def shuffle_row_counts(plan):
    """Yield the number of shuffle records written by each exchange in an executed plan."""
    if plan.nodeName() == "Exchange":
        yield plan.metrics().apply("shuffleRecordsWritten").value()
    for i in range(plan.children().size()):
        yield from shuffle_row_counts(plan.children().apply(i))


@pytest.fixture
def uncoalesced(conf):
    conf("spark.sql.adaptive.coalescePartitions.enabled", "false")


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("observed_wind", "GreaterThanOrEqual(gdate,20110101)"),
        ("metered_output", "GreaterThanOrEqual(metered_datetime,2011-01-01)"),
        ("curtailed_periods", "GreaterThanOrEqual(gmt_prd_dtm,2011-01-01T00:00)"),
        ("curtailed_periods", "EqualTo(fuel_i,WIND)"),
        ("active_generators", "ReadSchema: struct<gen_id:bigint>"),
    ],
)
def test_predicate_pushdown_and_column_pruning(spark, messy, name, expected):
    assert expected in physical_plan(QUERIES[name](spark, messy))


def test_timestamp_strings_are_parsed_once(spark, messy):
    assert physical_plan(QUERIES["metered_output"](spark, messy)).count("RLIKE") == 1


def test_broadcast_and_hash_joins_are_not_forced_on_unbounded_inputs(
    spark, conf, messy
):
    conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    fleet = Fleet.open(spark, messy, APRIL_2011)
    flagged_df = mark_excluded(fleet.pairs, fleet.excluded_days)
    plans = physical_plan(flagged_df) + physical_plan(fleet.history)
    hash_join_keys = re.findall(
        r"^\(\d+\) \w*HashJoin.*\n.*\nRight keys \[\d+\]: \[(\w*)", plans, re.MULTILINE
    )
    assert set(hash_join_keys) == {"_bloom_word"} and 2 * len(
        hash_join_keys
    ) == plans.count("HashJoin")
    assert count_shuffles(
        lag_within_days(flagged_df, CANDIDATE_KEYS, "datetime", ["gen_mw"])
    ) == count_shuffles(flagged_df)


def test_inactive_generator_readings_are_filtered_before_shuffle_without_auto_broadcast(
    spark, conf
):
    conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    conf("spark.sql.adaptive.enabled", "false")
    gen_ids, times = range(100), half_hours(50)
    tables = make_tables(
        spark,
        generators=[
            (gen_id, None, None, None, times[0] if gen_id else None)
            for gen_id in gen_ids
        ],
        generator_locations=[(gen_id, 1, gen_id) for gen_id in gen_ids],
        locations=[(gen_id, None) for gen_id in gen_ids],
        forecasts=[
            (gen_id, time, time - timedelta(hours=1), 5, 0)
            for gen_id in gen_ids
            for time in times
        ],
        meter_readings=[
            (gen_id, str(time), 1, 0, time) for gen_id in gen_ids for time in times
        ],
    )
    fleet = Fleet(tables, Settings())
    for df in (
        fleet.pairs,
        filter_keys(tables["meter_readings"], "gen_id", fleet.open_generators),
    ):
        assert (
            len(df.collect())
            == max(shuffle_row_counts(df._jdf.queryExecution().executedPlan()))
            == len(times)
        )


def test_range_join_candidates_stay_close_to_match_count_for_hot_key(spark):
    start_expr = "TIMESTAMP_NTZ '2011-01-01' + id * INTERVAL 1 HOUR"
    stop_expr = (
        f"if(id = 0, TIMESTAMP_NTZ '2099-01-01', {start_expr} + INTERVAL 59 MINUTE)"
    )
    units_df = spark.range(10_000).selectExpr(
        "'A' AS unit", f"{start_expr} AS start", f"{stop_expr} AS stop"
    )
    bids_df = spark.range(10_000).selectExpr(
        "'A' AS unit", f"{start_expr} + INTERVAL 30 MINUTE AS time"
    )
    joined_df = join_valid_at(bids_df, units_df, "unit", "time", "start", "stop")
    assert joined_df.count() == 19_999 and "_bin" in physical_plan(joined_df)
    assert (
        join_candidate_intervals(
            bids_df, units_df, "unit", "time", "start", "stop"
        ).count()
        < 22_000
    )


def test_latest_forecasts_use_one_scan_and_one_shuffle(spark, messy, monkeypatch):
    plans = []
    monkeypatch.setattr(
        versions,
        "materialize",
        lambda df, _: plans.append(physical_plan(df)) or materialize(df),
    )
    assert not any(
        "forecasts" in str(file)
        for file in input_files(QUERIES["forecast_wind"](spark, messy))
    )
    [plan] = plans
    assert [
        plan.count(f") {operator}")
        for operator in ("Scan parquet", "Exchange", "WindowGroupLimit")
    ] == [1, 1, 2]


def test_cleaning_distributes_skewed_generator_across_tasks(spark, uncoalesced):
    times = half_hours(200 * 48)
    tables = make_tables(
        spark,
        generators=[(1, None, None, None, None)],
        generator_locations=[(1, 1, 1)],
        locations=[(1, None)],
        forecasts=[
            (1, time, time - timedelta(hours=1), 5, i) for i, time in enumerate(times)
        ],
        meter_readings=[(1, str(time), i, i, time) for i, time in enumerate(times)],
    )
    history_df = Fleet(tables, Settings()).history
    rows_per_task = [
        pq.read_metadata(file).num_rows for file in input_files(history_df)
    ]
    assert history_df.count() == len(times)
    assert max(rows_per_task) < len(times) / 4


def test_joins_on_skewed_location_and_station_are_distributed_across_tasks(spark, conf):
    conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    conf("spark.sql.adaptive.enabled", "false")
    gen_ids, time = range(2000), datetime(2020, 1, 1)
    tables = make_tables(
        spark,
        generators=[(gen_id, None, None, None, None) for gen_id in gen_ids],
        generator_locations=[(gen_id, 1, 1) for gen_id in gen_ids],
        locations=[(1, None)],
        location_stations=[(1, 7)],
        stations=[(7, None, None)],
        meter_readings=[(gen_id, str(time), 1, gen_id, time) for gen_id in gen_ids],
    )
    for df in (
        build_generator_lookup(tables),
        build_generator_roster(tables, Settings()),
    ):
        assert collect_sorted(df, "gen_id", "station_id") == [
            (gen_id, 7) for gen_id in gen_ids
        ]
        assert max_partition_share(df) < 0.4


def test_rolling_window_splits_series_across_partitions(spark, uncoalesced):
    times = half_hours(10_000)
    series_df = make_df(
        spark,
        "gen_id bigint, datetime timestamp_ntz, gen_mw double",
        [(1, time, 1) for time in times],
    )
    rolling_df = rolling_output(series_df, timedelta(hours=1))
    assert collect_sorted(rolling_df, "n_readings") == [(1,)] + [(2,)] * 9999
    assert max_partition_share(rolling_df.filter("n_readings > 0")) < 0.25


def test_latest_vintage_uses_skew_join_for_large_tie_group(spark, conf):
    conf("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
    conf("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    df = spark.range(0, 30_000, numPartitions=8).selectExpr(
        "greatest(id, 27000) AS key", "id % 2 AS issue", "id"
    )
    assert "skew=true" in executed_plan(keep_latest_vintage(df, ["key"], "issue"))


def test_peer_comparison_is_independent_of_max_copies(spark, messy):
    fleet = Fleet.open(spark, messy, Settings(datetime(2011, 4, 1)))
    inputs = (
        fleet.meter_series,
        fleet.tables["generators"],
        fleet.tables["generator_locations"],
    )
    assert_matches(
        peer_comparison(*inputs, max_copies=1), peer_comparison(*inputs).toArrow()
    )


def rewritten_share(table, apply_change):
    files_before = set(input_files(table.read()))
    apply_change()
    new_files = set(input_files(table.read())) - files_before
    return (
        sum(pq.read_metadata(file).num_rows for file in new_files)
        / table.read().count()
    )


def test_late_reading_rewrites_under_two_percent_of_table(spark, tmp_path):
    current_readings = CurrentReadings(spark, str(tmp_path), APRIL_2011)
    current_readings.merge(
        spark.read.parquet(
            f"{os.environ['TEST_DATA_DIR']}/sf0.1/meter_readings.parquet"
        )
    )
    late_df = make_df(
        spark,
        "meter_readings",
        [(1001, "2011-03-28 12:00:00", 1.0, 2**60, datetime(2011, 4, 9))],
    )
    assert (
        0
        < rewritten_share(
            current_readings.table, lambda: current_readings.merge(late_df)
        )
        < 0.02
    )
    sizes = [
        pq.read_metadata(file).num_rows
        for file in input_files(current_readings.table.read())
    ]
    assert max(sizes) < 0.02 * sum(sizes)


def test_replacing_one_generator_rewrites_one_auto_sized_bucket(spark, tmp_path):
    columns = (
        "TIMESTAMP_NTZ '2011-03-01' + id % 600 * INTERVAL 1 HOUR AS datetime",
        "id div 600 AS gen_id",
    )
    df = spark.range(600_000).selectExpr(
        *columns, "5D AS ws", "1D AS gen_mw", "9D AS capacity"
    )
    store = open_history_store(spark, tmp_path)
    generator_df = df.filter("gen_id = 7")
    store.replace(df)
    assert store.last_commit().layout == {"201103": [16, 600_000]}
    assert (
        rewritten_share(
            store,
            lambda: store.replace_keys(
                generator_df.filter("day(datetime) = 1"), generator_df
            ),
        )
        < 0.1
    )
    assert store.last_commit().layout == {"201103": [16, 600_000 - 576]}


@pytest.mark.parametrize("name", ["run_report", "cleaning_funnel"])
def test_reports_match_with_and_without_materialized_pairs(
    spark, messy, fleet_of, name
):
    cleaned_fleet = fleet_of(messy)
    assert not cleaned_fleet.history.isEmpty()
    report_df = QUERIES[name](spark, messy)
    assert not any("pairs" in file.parent.name for file in input_files(report_df))
    assert_matches(report_df, QUERIES[name](spark, cleaned_fleet).toArrow())


def test_with_previous_distributes_single_day_hot_key_across_tasks(
    spark, conf, either_join
):
    conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    time_expr = "TIMESTAMP_NTZ '2011-03-01' + id * INTERVAL 1 SECOND AS time"
    df = spark.range(20_000).selectExpr(
        "id", "if(id < 18000, 0, id div 4) AS key", time_expr
    )
    lagged_df = with_previous(df, "key", ["time"], "id", max_block_rows=100)
    first_ids = {0, *range(18_000, 20_000, 4)}
    assert collect_sorted(lagged_df, "id", "id_before") == [
        (n, None if n in first_ids else n - 1) for n in range(20_000)
    ]
    assert (
        max(
            pq.read_metadata(file).num_rows
            for file in input_files(materialize(lagged_df))
        )
        < 10_000
    )


@pytest.mark.parametrize("data", ["sample", "messy"])
def test_forecast_revisions_match_when_targets_are_split_into_blocks(
    spark, request, fleet_of, data
):
    forecasts_df = fleet_of(request.getfixturevalue(data)).tables["forecasts"]
    expected = summarize_forecast_revisions(forecasts_df).toArrow()
    assert max(expected["n_issues"].to_pylist()) > 2
    assert_matches(summarize_forecast_revisions(forecasts_df, max_issues=2), expected)

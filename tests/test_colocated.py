"""Tests that stored wind data is joined without being shuffled, and that file and task counts scale with its size."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tests.support import input_files, make_df, half_hours, sort_rows, collect_sorted
from windsift import Fleet, Tables
from windsift.jobs import refresh
from windsift.jobs.rebuild import rebuild
from windsift.plans import history
from windsift.settings import APRIL_2011
from windsift.storage import bucketed
from windsift.storage.bucketed import BucketedTable, partition_by_month
from windsift.storage.colocated import ColocatedTable

WIND = "source_id bigint, observed boolean, datetime timestamp_ntz, ws double"
TIMES = half_hours(8, datetime(2020, 1, 31, 22))
PAIR_COLUMNS = ("gen_id", "source_id", "datetime", "ws")


def wind_rows(sources, times=TIMES):
    return [
        (source, True, time, float(source + n))
        for source in sources
        for n, time in enumerate(times)
    ]


@pytest.fixture(autouse=True)
def tiny_buckets(monkeypatch):
    monkeypatch.setattr(bucketed, "SMALL_PARTITION_ROWS", 4)


@pytest.fixture
def stored(spark, tmp_path):
    table = ColocatedTable(
        spark, str(tmp_path / "it's 100% here" / "wind"), WIND, "source_id"
    )
    table.replace(make_df(spark, WIND, wind_rows(range(20))))
    return table


def read_all_in_place(table):
    return table.in_place(table.last_commit().partitions)


def pair_with_wind(spark, wind_df, farm_sources, **options):
    farms = {farm for farm, _ in farm_sources}
    readings_df = make_df(
        spark,
        "gen_id bigint, datetime timestamp_ntz",
        [(farm, time) for farm in farms for time in TIMES],
    )
    candidates_df = make_df(
        spark,
        "gen_id bigint, source_id bigint, observed boolean",
        [(*x, True) for x in farm_sources],
    )
    return history.pair_with_stored_wind(readings_df, candidates_df, wind_df, **options)


def reference_pairs(rows, farm_sources):
    matches = [
        (farm, source, time, ws)
        for farm, source in farm_sources
        for wind_source, _, time, ws in rows
        if wind_source == source
    ]
    return sort_rows(match for match in matches if match[2] in TIMES)


def count_wind_shuffles(df):
    """Run the query and return the number of shuffles downstream of each bucketed wind table scan."""

    def visit(node, shuffles):
        node_type = node.getClass().getSimpleName()
        if node_type == "AdaptiveSparkPlanExec":
            return visit(node.executedPlan(), shuffles)
        if node_type.endswith("QueryStageExec"):
            return visit(node.plan(), shuffles)
        if node_type == "FileSourceScanExec":
            return [shuffles] if node.relation().bucketSpec().isDefined() else []
        children, shuffles = node.children(), shuffles + (
            node_type == "ShuffleExchangeExec"
        )
        return [
            count
            for n in range(children.size())
            for count in visit(children.apply(n), shuffles)
        ]

    df.collect()
    return visit(df._jdf.queryExecution().executedPlan(), 0)


def test_join_does_not_shuffle_stored_wind(spark, stored, either_join):
    farm_sources = [(farm, farm % 23) for farm in range(40)] + [(0, 7), (1, None)]
    with read_all_in_place(stored) as wind_df:
        pairs_df = pair_with_wind(spark, wind_df, farm_sources)
        assert count_wind_shuffles(pairs_df) == [0]
        assert collect_sorted(pairs_df, *PAIR_COLUMNS) == reference_pairs(
            wind_rows(range(20)), farm_sources
        )


def test_only_skewed_sources_are_split_across_tasks(spark, stored, either_join, conf):
    conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    farm_sources = [(farm, 3 if farm < 30 else farm % 20) for farm in range(90)] + [
        (0, 4)
    ]
    with read_all_in_place(stored) as wind_df:
        pairs_df = pair_with_wind(spark, wind_df, farm_sources, max_farms=8)
        assert count_wind_shuffles(pairs_df) == [0, 1]
        assert collect_sorted(pairs_df, *PAIR_COLUMNS) == reference_pairs(
            wind_rows(range(20)), farm_sources
        )
        source_partitions = set(
            collect_sorted(pairs_df, "source_id", F.spark_partition_id())
        )
    assert sum(source == 3 for source, _ in source_partitions) > 3
    assert sum(source == 4 for source, _ in source_partitions) == 1


def test_bucket_count_scales_with_largest_month_with_one_file_per_bucket(spark, stored):
    rows = wind_rows(range(20))
    farm_sources = [(farm, farm) for farm in range(100)]
    march_rows = wind_rows([1, 2], half_hours(2, datetime(2020, 3, 1)))
    for batch, expected_buckets in [
        (wind_rows([21]), 4),
        (march_rows, 4),
        (wind_rows(range(30, 99), TIMES[:4]), 8),
    ]:
        stored.merge(make_df(spark, WIND, batch), lambda df: df.distinct())
        rows += batch
        commit = stored.last_commit()
        assert {count for count, _ in commit.layout.values()} == {expected_buckets}
        assert len(input_files(stored.read())) == len(commit.partitions)
        with read_all_in_place(stored) as wind_df:
            assert collect_sorted(wind_df) == sort_rows(rows)
            assert collect_sorted(
                pair_with_wind(spark, wind_df, farm_sources), *PAIR_COLUMNS
            ) == reference_pairs(rows, farm_sources)


def test_single_source_merge_and_read_touch_one_file_per_month(spark, stored):
    files_before = set(input_files(stored.read()))
    late_df = make_df(spark, WIND, wind_rows([21]))
    stored.merge(late_df, lambda df: df.distinct())
    with stored.in_place(stored.partitions_of(late_df)) as wind_df:
        assert (
            set(input_files(wind_df)) == set(input_files(stored.read())) - files_before
        )
        assert len(input_files(wind_df)) == 2


def test_failed_join_leaves_data_catalog_and_session_config_unchanged(spark, stored):
    conf_key = "spark.sql.requireAllClusterKeysForCoPartition"
    before = (
        spark.catalog.listTables(),
        spark.conf.get(conf_key),
        collect_sorted(stored.read()),
    )
    with pytest.raises(InterruptedError), read_all_in_place(stored):
        raise InterruptedError
    assert (
        spark.catalog.listTables(),
        spark.conf.get(conf_key),
        collect_sorted(stored.read()),
    ) == before


def test_missing_partitions_and_empty_tables_return_no_rows(spark, stored):
    with stored.in_place({"bucket=0/month=199901"}) as wind_df:
        assert collect_sorted(pair_with_wind(spark, wind_df, [(1, 1)])) == []
    stored.replace(make_df(spark, WIND, []))
    with read_all_in_place(stored) as wind_df:
        assert (wind_df.columns, collect_sorted(wind_df)) == (stored.schema.names, [])


def test_refresh_migrates_wind_to_colocated_layout_and_joins_without_shuffling_it(
    spark, messy, tmp_path, monkeypatch
):
    tables = Tables.open(spark, messy)
    shuffles = []
    original_pair = history.pair_with_stored_wind
    with monkeypatch.context() as patch:
        patch.setattr(
            refresh,
            "ColocatedTable",
            lambda *args: BucketedTable(*args, partition_by_month()),
        )
        initial_tables = tables.replace(
            meter_readings=tables["meter_readings"].filter("seq % 2 = 0")
        )
        store = rebuild(initial_tables, str(tmp_path), APRIL_2011, refreshable=True)

    def pair_spy(*args):
        shuffles.extend(count_wind_shuffles(original_pair(*args)))
        return original_pair(*args)

    job = refresh.HistoryRefresher(tables, str(tmp_path), APRIL_2011)
    with pytest.raises(ValueError, match="adopt it first"), read_all_in_place(
        job._state.wind
    ):
        pass
    monkeypatch.setattr(history, "pair_with_stored_wind", pair_spy)
    job.merge(tables["meter_readings"].filter("seq % 2 <> 0"))
    assert set(shuffles) == {0}
    assert collect_sorted(store.read()) == collect_sorted(
        Fleet(tables, APRIL_2011).history
    )

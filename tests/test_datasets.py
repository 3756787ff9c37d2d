"""Tests that export cost scales with row count rather than farm count, and that the output is plain Parquet."""

import pyarrow.parquet as pq

from tests.support import at, make_df, half_hours, sort_rows, collect_sorted, work_done
from windsift.jobs.export import export_histories
from windsift.storage.export import read_all_keys, read_by_key, write_by_key
from windsift.storage.series import HISTORY_SCHEMA


def test_export_task_count_does_not_grow_with_farm_count(spark, tmp_path):
    farms = range(600)
    history_df = make_df(
        spark, HISTORY_SCHEMA, [(at("12:00"), 1.0, 2.0, farm, 9.0) for farm in farms]
    )
    with work_done(spark) as metrics:
        report = collect_sorted(export_histories(history_df, str(tmp_path / "export")))
    assert report == [(farm, "created", 0, 1, at("12:00"), 2.0) for farm in farms]
    assert 0 < metrics["tasks"] < len(farms) / 2


def test_null_keys_and_multi_batch_series_are_consistent_across_readers(
    spark, conf, tmp_path
):
    conf("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    rows = [
        (time, None, 1.0, farm, None)
        for farm in (None, -3, 2**62 + 1)
        for time in half_hours(90)
    ]
    path = tmp_path / "it's 100% here"
    write_by_key(
        make_df(spark, HISTORY_SCHEMA, rows[::-1]), str(path), "gen_id", ["datetime"]
    )
    assert collect_sorted(read_by_key(spark, str(path), HISTORY_SCHEMA)) == sort_rows(
        rows
    )
    assert collect_sorted(
        read_all_keys(spark, str(path), HISTORY_SCHEMA, "gen_id")
    ) == sort_rows(rows)
    assert pq.read_table(path / "gen_id=-3")["datetime"].to_pylist() == half_hours(90)

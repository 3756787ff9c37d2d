from datetime import date, datetime, timedelta
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from tests.support import (
    at,
    input_files,
    make_df,
    half_hours,
    sort_rows,
    collect_sorted,
)
from windsift.functions.times import month_number
from windsift.operators.versions import keep_last
from windsift.session import run_concurrently
from windsift.storage.bucketed import (
    MAX_PARTITION_ROWS,
    BucketedTable,
    compute_bucket_count,
    partition_by_day,
)
from windsift.storage.export import read_by_key, write_by_key
from windsift.storage.scratch import materialize, scratch_scope, get_scratch_root
from windsift.storage.series import HISTORY_SCHEMA, open_history_store
from windsift.storage.table import StoredTable

ROW_SCHEMA = "key bigint, datetime timestamp_ntz, seq bigint"
JANUARY = datetime(2020, 1, 31, 23, 30)
FEBRUARY = datetime(2020, 2, 1)


class SimulatedCrash(Exception):
    pass


def stop(written):
    raise SimulatedCrash


def monthly_table(spark, path, schema):
    return StoredTable(spark, path, schema, {"month": month_number("datetime")})


def test_replace_overwrites_rows_and_preserves_reader_snapshots(spark, tmp_path):
    table = StoredTable(spark, tmp_path, ROW_SCHEMA)
    assert not table.exists() and collect_sorted(table.read()) == []
    table.replace(make_df(spark, ROW_SCHEMA, [(1, JANUARY, 1)]))
    snapshot_df = table.read()
    table.replace(make_df(spark, ROW_SCHEMA, [(2**62, None, 2)]))
    assert collect_sorted(table.read()) == [(2**62, None, 2)]
    assert collect_sorted(snapshot_df) == [(1, JANUARY, 1)]
    assert table.superseded() == [str(input_files(snapshot_df)[0].parent)]


def test_reads_latest_commit_after_older_commits_expire(spark, tmp_path):
    table = StoredTable(spark, tmp_path, ROW_SCHEMA)
    for seq in range(12):
        table.replace(make_df(spark, ROW_SCHEMA, [(1, None, seq)]))
    for commit_file in sorted((tmp_path / "commits").glob("*.json"))[:4]:
        commit_file.unlink()
    assert table.exists() and collect_sorted(table.read()) == [(1, None, 11)]


def test_writer_expires_only_its_own_superseded_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("windsift.storage.table.READER_GRACE", timedelta(0))
    previous_writer = monthly_table(spark, tmp_path, ROW_SCHEMA)
    previous_writer.replace(make_df(spark, ROW_SCHEMA, [(1, FEBRUARY, 0)]))
    files = input_files(previous_writer.read())
    table = monthly_table(spark, tmp_path, ROW_SCHEMA)
    table.replace(make_df(spark, ROW_SCHEMA, [(1, JANUARY, 1)]), ["month=202001"])
    for seq in (2, 3, 4):
        table.replace(
            make_df(spark, ROW_SCHEMA, [(1, FEBRUARY, seq)]), ["month=202002"]
        )
        files += input_files(table.read(["month=202002"]))
        assert table.last_commit().number == seq + 1
    assert [file.exists() for file in files] == [True, False, True, True]
    assert collect_sorted(table.read(), "seq") == [(1,), (4,)]


def test_failed_or_interrupted_write_preserves_previous_state(spark, tmp_path):
    table = monthly_table(spark, tmp_path, ROW_SCHEMA)
    df = make_df(spark, ROW_SCHEMA, [(1, JANUARY, 1)])
    table.replace(df)
    with pytest.raises(SimulatedCrash):
        table.replace(make_df(spark, ROW_SCHEMA, [(2, JANUARY, 2)]), audit=stop)
    with pytest.raises(Exception, match="task failed"):
        table.merge(
            df,
            lambda combined_df: combined_df.filter(
                "assert_true(seq < 0, 'task failed') IS NULL"
            ),
        )
    assert collect_sorted(table.read()) == [(1, JANUARY, 1)]


def test_concurrent_write_conflict_fails_later_commit(spark, tmp_path):
    table = StoredTable(spark, tmp_path, ROW_SCHEMA)
    with pytest.raises(FileExistsError):
        table.replace(
            make_df(spark, ROW_SCHEMA, []),
            audit=lambda _: table.replace(make_df(spark, ROW_SCHEMA, [(1, None, 1)])),
        )
    assert collect_sorted(table.read()) == [(1, None, 1)]


def test_merge_rewrites_only_affected_partitions(spark, tmp_path):
    table = monthly_table(spark, tmp_path, ROW_SCHEMA)
    table.replace(make_df(spark, ROW_SCHEMA, [(1, JANUARY, 1), (1, FEBRUARY, 2)]))
    january_files = input_files(table.read(["month=202001"]))
    affected_partitions = table.merge(
        make_df(spark, ROW_SCHEMA, [(1, FEBRUARY, 3)]),
        lambda df: keep_last(df, ["key"], ["seq"]),
    )
    assert affected_partitions == {"month=202002"}
    assert collect_sorted(table.read()) == [(1, JANUARY, 1), (1, FEBRUARY, 3)]
    assert input_files(table.read(["month=202001"])) == january_files
    with pytest.raises(ValueError, match="month=202001"):
        table.replace(
            make_df(spark, ROW_SCHEMA, [(5, JANUARY, 5)]), affected_partitions
        )


def test_append_skips_existing_keys_and_compacts_small_files(
    spark, either_join, tmp_path, monkeypatch
):
    monkeypatch.setattr("windsift.storage.table.MAX_PIECES", 2)
    table = monthly_table(spark, tmp_path, ROW_SCHEMA)
    files = []
    for batch in ([], [1, 1], [1], [1, 2], [2, 3]):
        table.append_new(
            make_df(spark, ROW_SCHEMA, [(None, JANUARY, seq) for seq in batch]), ["seq"]
        )
        files.append(set(input_files(table.read())))
    assert collect_sorted(table.read()) == [(None, JANUARY, seq) for seq in (1, 2, 3)]
    assert files[0] < files[1] == files[2] < files[3]
    assert not files[3] & files[4] and len(table.last_commit().writes) == 1


@pytest.fixture
def histories():
    times = half_hours(300, datetime(2020, 1, 29))
    return [
        (time, 1.0, None, gen_id, 5.0)
        for gen_id in [*range(-3, 12), 2**62]
        for time in reversed(times)
    ]


def test_read_one_scans_single_bucket_sorted_by_time(spark, conf, tmp_path, histories):
    conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    open_history_store(spark, tmp_path, buckets=3).replace(
        make_df(spark, HISTORY_SCHEMA, histories)
    )
    for gen_id in (4, 2**62):
        generator_df = open_history_store(spark, tmp_path, buckets=50).read_one(gen_id)
        expected = sorted(row for row in histories if row[3] == gen_id)
        assert [
            tuple(row.values()) for row in generator_df.toArrow().to_pylist()
        ] == expected
        assert len({file.parent.parent for file in input_files(generator_df)}) == 1
        stored_rows = [
            row
            for file in input_files(generator_df)
            for row in pq.ParquetFile(file).read().to_pylist()
        ]
        assert [
            tuple(row.values()) for row in stored_rows if row["gen_id"] == gen_id
        ] == expected


def test_export_is_partitioned_by_generator_and_sorted_by_time(
    spark, conf, tmp_path, histories
):
    conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    long_series = [(time, None, 1.0, 99, None) for time in half_hours(4000)]
    df = make_df(spark, HISTORY_SCHEMA, histories + long_series[::-1])
    path = tmp_path / "export"
    with pytest.raises(FileNotFoundError):
        read_by_key(spark, str(path), HISTORY_SCHEMA)
    write_by_key(df, str(path), "gen_id", ["datetime"])

    assert collect_sorted(read_by_key(spark, str(path), HISTORY_SCHEMA)) == sort_rows(
        histories + long_series
    )
    files = sorted((path / "gen_id=99").glob("*.parquet"))
    assert len(files) > 1
    assert [
        time for file in files for time in pq.read_table(file)["datetime"].to_pylist()
    ] == half_hours(4000)
    with pytest.raises(FileExistsError):
        write_by_key(df, str(path), "gen_id", ["datetime"])


def test_export_is_fully_overwritten_even_after_failed_write(spark, tmp_path):
    path = str(tmp_path / "export")

    def export_and_read(df):
        write_by_key(df, path, "gen_id", ["datetime"], replace=True)
        return collect_sorted(
            read_by_key(spark, path, HISTORY_SCHEMA), "gen_id", "gen_mw"
        )

    initial_rows = export_and_read(history(spark, (1, 1.0, 1.0), (2, 1.0, 1.0)))
    replacement_df = history(spark, (2, 1.0, 5.0), (3, 1.0, 5.0))
    with pytest.raises(Exception, match="task failed"):
        export_and_read(
            replacement_df.repartition(2).filter(
                "assert_true(rand() < 0, 'task failed') IS NULL"
            )
        )
    assert (
        collect_sorted(read_by_key(spark, path, HISTORY_SCHEMA), "gen_id", "gen_mw")
        == initial_rows
    )
    assert (
        export_and_read(replacement_df)
        == export_and_read(replacement_df)
        == [(2, 5.0), (3, 5.0)]
    )
    assert len(list(tmp_path.glob("export.archive/*/gen_id=1/*.parquet"))) == 1

    (tmp_path / "export" / "notes.txt").touch()
    with pytest.raises(FileExistsError, match="notes.txt"):
        export_and_read(replacement_df)


@pytest.mark.parametrize("rows", [0, 8191, 8192, 10**6, 10**9, 10**13])
def test_bucket_count_keeps_partition_size_within_bounds(rows):
    assert min(rows, 2048) <= rows / compute_bucket_count(rows) <= MAX_PARTITION_ROWS


@pytest.mark.parametrize("way", ["merge", "append_new"])
def test_period_is_rebucketed_when_it_outgrows_its_buckets(spark, tmp_path, way):
    table = BucketedTable(spark, tmp_path, ROW_SCHEMA, "key", partition_by_day())
    for time, keys in [
        (JANUARY, range(10)),
        (FEBRUARY, range(5000)),
        (FEBRUARY, range(4000, 40_000)),
    ]:
        df = make_df(spark, ROW_SCHEMA, [(key, time, key) for key in keys])
        getattr(table, way)(
            df,
            (
                ["seq"]
                if way == "append_new"
                else lambda combined_df: combined_df.distinct()
            ),
        )
    assert {
        day: buckets for day, (buckets, _) in table.last_commit().layout.items()
    } == {"20200131": 1, "20200201": 4}
    assert table.read().count() == 40_010
    result_df = table.read_keys(make_df(spark, "key int", [(7,)]))
    assert (
        collect_sorted(result_df) == [(7, JANUARY, 7), (7, FEBRUARY, 7)]
        and len(input_files(result_df)) == 2
    )


def test_replace_keys_leaves_other_keys_unchanged(spark, tmp_path, histories):
    store = open_history_store(spark, tmp_path, buckets=16)
    store.replace(make_df(spark, HISTORY_SCHEMA, histories))
    new_rows = [
        (at("00:00", "2021-06-01"), 2.0, 3.0, gen_id, 5.0) for gen_id in (1, 77)
    ]
    store.replace_keys(
        make_df(spark, HISTORY_SCHEMA, new_rows),
        make_df(spark, "gen_id int", [(1,), (1,), (2,), (77,), (None,)]),
    )
    assert collect_sorted(store.read()) == sort_rows(
        [row for row in histories if row[3] not in (1, 2)] + new_rows
    )


def history(spark, *rows):
    return make_df(
        spark,
        HISTORY_SCHEMA,
        [(at("00:00"), ws, gen_mw, gen_id, 9.0) for gen_id, ws, gen_mw in rows],
    )


def test_scratch_scope_cleans_up_only_its_own_tables(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope(spark):
        [scoped_df] = run_concurrently(spark, [lambda: materialize(spark.range(3))])
        assert all(file.exists() for file in input_files(scoped_df))
    assert not any(file.exists() for file in input_files(scoped_df))
    assert outer_df.count() == 3
    assert input_files(outer_df)[0].is_relative_to(
        urlparse(get_scratch_root(spark)).path
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_root_requires_checkpoint_dir_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "/shared"}, sparkContext=context
    )
    assert get_scratch_root(configured_session) == "/shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(conf={}, sparkContext=context))

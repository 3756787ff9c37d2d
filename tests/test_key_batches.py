"""Tests that JDBC key pushdown fetches only the matching rows, each exactly once, for any number of keys."""

import random
from datetime import datetime

import pytest
from pyspark.sql import DataFrameReader

from tests.support import make_df, make_tables, collect_sorted
from windsift import Settings
from windsift.jobs.fetch import fetch_needed, fetch_usable
from windsift.sources.predicates import iter_key_batches

READINGS_SETUP_SQL = [
    "CREATE TABLE meter_readings (gen_id BIGINT, metered_datetime VARCHAR(19), gen_mw REAL, seq INT, loaded_at DATE)",
    "CREATE TABLE digits (d INT)",
    "INSERT INTO digits VALUES " + ", ".join(map(str, range(50))),
]
GENERATOR_INDEX_SQL = "CREATE INDEX by_generator ON meter_readings (gen_id)"


def insert_readings_sql(gen_id_expr, count, time="2011-01-01 00:00:00"):
    """Build an INSERT statement that adds one reading for each integer `n` below `count`."""
    numbers_sql = "(SELECT a.d * 2500 + b.d * 50 + c.d AS n FROM digits a, digits b, digits c) numbers"
    return f"INSERT INTO meter_readings SELECT {gen_id_expr}, '{time}', 1, n, CURRENT_DATE FROM {numbers_sql} WHERE n < {count}"


@pytest.fixture
def sent(monkeypatch):
    """Record the DataFrames returned by full-row JDBC reads, before any Spark-side filtering."""
    recorded_dfs = []
    original_jdbc = DataFrameReader.jdbc

    def recording_jdbc(reader, url, table, **options):
        df = original_jdbc(reader, url, table, **options)
        if options and not table.startswith("("):
            recorded_dfs.append(df)
        return df

    monkeypatch.setattr(DataFrameReader, "jdbc", recording_jdbc)
    return recorded_dfs


def test_pushdown_of_fifty_thousand_keys_fetches_only_matching_rows(
    spark, database, sent
):
    source = database(
        *READINGS_SETUP_SQL,
        insert_readings_sql("n", 80_000),
        GENERATOR_INDEX_SQL,
        connections=4,
    )
    gen_ids = sorted(
        [*random.Random(0).sample(range(70_000), 45_000), *range(72_000, 77_000)]
    )
    tables = make_tables(
        spark, generators=[(gen_id, None, None, 9, None) for gen_id in range(80_000)]
    )
    tables = tables.replace(meter_readings=source)
    fetched_df = fetch_needed(
        tables, Settings(), make_df(spark, "gen_id bigint", zip(gen_ids))
    )["meter_readings"]
    assert (
        collect_sorted(sent[-1], "gen_id")
        == collect_sorted(fetched_df.filter("seq IS NOT NULL"), "gen_id")
        == list(zip(gen_ids))
    )


def test_hot_key_batch_is_split_across_connections(spark, database):
    insert_sql = insert_readings_sql("CASE WHEN MOD(n, 2) = 0 THEN 7 ELSE n END", 4000)
    source = database(
        *READINGS_SETUP_SQL,
        insert_sql,
        GENERATOR_INDEX_SQL,
        connections=4,
        keys_per_statement=100,
    )
    partition_sizes = (
        source.read_keys("meter_readings", "gen_id", spark.range(1, 4000, 2))
        .rdd.glom()
        .map(len)
        .collect()
    )
    assert (
        len(partition_sizes) == 4
        and sum(partition_sizes) == 4000
        and max(partition_sizes) < 1250
    )


def test_keys_equal_under_database_collation_do_not_duplicate_or_add_rows(
    spark, database
):
    stored_keys = ["A", "A ", "A  ", "a", "K's", "B\\", "Bx", "É", ""]
    source = database(
        "CREATE TABLE acceptances (bmu_id VARCHAR(9), sett_date DATE, sett_period INT, qab DOUBLE)",
        *(
            "INSERT INTO acceptances (bmu_id) VALUES '{}'".format(
                bmu_id.replace("'", "''")
            )
            for bmu_id in stored_keys * 2
        ),
        keys_per_statement=1,
    )
    requested_keys = ["", "A", "A ", "B\\", "K's", "É"]
    keys_df = make_df(spark, "name string", zip([*requested_keys, "A", None, "absent"]))
    assert collect_sorted(
        source.read_keys("acceptances", "bmu_id", keys_df), "bmu_id"
    ) == sorted(zip(requested_keys * 2))
    assert (
        collect_sorted(source.read_keys("acceptances", "bmu_id", keys_df.limit(0)))
        == []
    )


def test_batches_are_size_limited_and_consecutive_keys_collapse_to_a_range(spark):
    keys_df = make_df(
        spark, "id bigint", zip([*range(-9, 100, 2), *range(1000, 200_000), 2**62])
    )
    first_batch, second_batch = iter_key_batches(keys_df, "bigint", 60)
    assert first_batch == (f"id IN ({', '.join(map(str, range(-9, 100, 2)))})", -9, 99)
    assert second_batch == (
        f"id IN ({2**62}) OR id BETWEEN 1000 AND 199999",
        1000,
        2**62,
    )


def test_fetch_usable_reads_all_keys_but_excludes_unusable_rows(spark, database, sent):
    source = database(
        *READINGS_SETUP_SQL,
        insert_readings_sql("n", 3),
        insert_readings_sql("n", 3, datetime(2010, 12, 31)),
    )
    fetched_tables = fetch_usable(
        make_tables(spark).replace(meter_readings=source), Settings()
    )
    assert (
        collect_sorted(sent[-1], "gen_id")
        == collect_sorted(fetched_tables["meter_readings"], "gen_id")
        == [(0,), (1,), (2,)]
    )

"""Tests for joining rows to a per-key aggregate when one hot key holds a third of the rows."""

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import with_clashing_columns
from tests.support import physical_plan, collect_sorted
from windsift.llm.runtime import join_skewed_lookup

NUM_ROWS = 6000
NUM_TASKS = 24


@pytest.fixture(autouse=True)
def plain_shuffles(conf):
    conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    conf("spark.sql.adaptive.enabled", "false")
    conf("spark.sql.shuffle.partitions", str(NUM_TASKS))


def make_skewed_df(spark, hot_member="id"):
    """Build a DataFrame where a third of the rows have key 0, a few have a null key, and other keys have two rows each."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 0 WHEN id > 5 THEN id div 3 END AS key"
    return spark.range(NUM_ROWS, numPartitions=12).selectExpr(
        key_expr, f"if(id % 3 = 0, {hot_member}, id) AS member"
    )


def max_partition_size(df):
    return max(
        size for _, size in collect_sorted(df.groupBy(F.spark_partition_id()).count())
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
@pytest.mark.parametrize("counted", [None, "count"])
def test_salted_join_matches_plain_join_rows_and_schema(spark, how, counted):
    df = with_clashing_columns(make_skewed_df(spark), ["_lane", "_lanes", "rows"])
    lookup_df = df.groupBy("key").count().filter("key % 2 = 0")
    actual_df = join_skewed_lookup(
        df, lookup_df, "key", how, spread="member", counted=counted
    )
    expected_df = df.join(lookup_df, "key", how)
    assert actual_df.dtypes == expected_df.dtypes
    assert collect_sorted(actual_df) == collect_sorted(expected_df)


@pytest.mark.parametrize(
    "hot_member", ["id", "0"], ids=["different rows", "one repeated row"]
)
@pytest.mark.parametrize(
    "summarised", ["key >= 0", "key > 0"], ids=["with summary", "without"]
)
def test_hot_key_is_split_across_partitions(spark, hot_member, summarised):
    df = make_skewed_df(spark, hot_member)
    lookup_df = df.groupBy("key").count().filter(summarised)
    assert max_partition_size(df.repartition("key")) >= NUM_ROWS / 3
    assert (
        max_partition_size(
            join_skewed_lookup(df, lookup_df, "key", "left", spread="member")
        )
        < NUM_ROWS / 5
    )


@pytest.mark.parametrize("count", [0, NUM_ROWS])
def test_skips_salting_for_uniform_keys_and_empty_input(spark, count):
    df = spark.range(count).selectExpr("id div 2 AS key", "id AS member")
    result_df = join_skewed_lookup(
        df, df.groupBy("key").count(), "key", spread="member", counted="count"
    )
    assert "_lane" not in physical_plan(result_df)
    assert result_df.count() == count

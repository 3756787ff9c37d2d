"""Tests that the broadcast size of a group filter does not grow with the number of days per key."""

import pytest
from pyspark.sql import functions as F

from tests.support import executed_plan, collect_sorted
from windsift.storage.bucketed import BucketedTable, partition_by_month, in_groups
from windsift.storage.scratch import materialize


@pytest.fixture
def days(spark):
    return materialize(
        spark.range(900).selectExpr(
            "id div 90 AS key", "DATE '2020-01-01' + int(id % 90) AS day"
        )
    )


def broadcast_row_counts(plan):
    if plan.nodeName() == "BroadcastExchange":
        yield plan.metrics().apply("numOutputRows").value()
    for child_index in range(plan.children().size()):
        yield from broadcast_row_counts(plan.children().apply(child_index))


def test_in_groups_broadcasts_only_distinct_keys(conf, days):
    conf("spark.sql.adaptive.enabled", "false")
    filtered_df = in_groups(days, days, "key", F.lit(0))
    assert len(filtered_df.collect()) == 900
    assert list(
        broadcast_row_counts(filtered_df._jdf.queryExecution().executedPlan())
    ) == [10]


def test_replace_groups_does_not_broadcast_days_even_for_small_files(
    spark, days, tmp_path, monkeypatch
):
    table = BucketedTable(
        spark, str(tmp_path), "key bigint, day date", "key", partition_by_month("day")
    )
    plans = []
    table.replace(days)
    original_swap = table._swap

    def recording_swap(previous_commit, df, *args):
        plans.append(executed_plan(df))
        original_swap(previous_commit, df, *args)

    monkeypatch.setattr(table, "_swap", recording_swap)
    table.replace_groups(
        days.filter("day(day) = 1"), days.filter("day(day) < 3"), F.col("day")
    )
    assert collect_sorted(table.read()) == collect_sorted(days.filter("day(day) <> 2"))
    assert len(plans) == 1 and "Broadcast" not in plans[0]

"""Tests that appends deduplicate and bucket rows in a single shuffle."""

from tests.support import collect_sorted, work_done
from windsift.storage.bucketed import BucketedTable


def test_new_rows_and_stored_keys_are_shuffled_once(spark, tmp_path):
    table = BucketedTable(
        spark, str(tmp_path), "key bigint, seq bigint", "key", buckets=4
    )
    df = spark.range(3000).selectExpr("id % 50 AS key", "id AS seq")
    table.append_new(df.filter("seq < 1000"), ["seq"])
    with work_done(spark) as metrics:
        table.append_new(df.union(df.filter("seq >= 2900")), ["seq"])
    assert collect_sorted(table.read()) == collect_sorted(df)
    assert 0 < metrics["rows"] < 1.2 * (3100 + 1000)

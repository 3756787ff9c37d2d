"""Test that a join to a summary table salts only the skewed keys."""

from pyspark.sql import functions as F

from tests.support import collect_sorted
from windsift.operators import joins


def test_skewed_key_is_distributed_across_partitions(spark, conf):
    conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    facts_df = spark.range(3000).selectExpr(
        "id", "nullif(greatest(id, 2900), 2999) AS key"
    )
    summary_df = facts_df.groupBy("key").agg(F.count("*").alias("n_rows"))
    joined_df = joins.join_summary(
        facts_df, summary_df, ["key"], "left", ["id"], max_rows=50
    )
    rows = collect_sorted(joined_df, "id", "n_rows", F.spark_partition_id())
    assert [size for _, size, _ in rows] == [2901] * 2901 + [1] * 98 + [None]
    assert len({partition_id for _, size, partition_id in rows if size == 2901}) > 4

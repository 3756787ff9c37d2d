"""Export each farm's history as a standalone dataset for modellers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windsift.plans.metering import output_totals
from windsift.storage.export import read_all_keys, write_by_key
from windsift.storage.scratch import materialize
from windsift.storage.series import HISTORY_SCHEMA


def export_histories(
    history_df: DataFrame, path: str, replace: bool = False
) -> DataFrame:
    """Write each farm's history to `<path>/gen_id=<id>` and return a per-farm change report built from the files.

    `action` is `created`, `replaced` or, if the farm no longer has a history, `withdrawn`. The previous export is
    archived as described in `write_by_key`. The baseline is the last reported export, so retrying an interrupted
    run produces the same report. The report is materialized eagerly, so later exports cannot change it.
    """
    spark = history_df.sparkSession
    archive_path = write_by_key(history_df, path, "gen_id", ["datetime"], replace)
    previous_df = (
        read_all_keys(spark, archive_path, HISTORY_SCHEMA, "gen_id")
        if archive_path
        else history_df.limit(0)
    )
    old_counts_df = previous_df.groupBy("gen_id").agg(F.count("*").alias("n_before"))
    exported_df = read_all_keys(spark, path, HISTORY_SCHEMA, "gen_id")
    new_totals_df = output_totals(exported_df, "gen_id").withColumnRenamed(
        "n_rows", "n_after"
    )

    action = (
        F.when(F.isnull("n_before"), "created")
        .when(F.isnull("n_after"), "withdrawn")
        .otherwise("replaced")
    )
    report_df = (
        old_counts_df.join(new_totals_df, "gen_id", "full")
        .select(
            "gen_id",
            action.alias("action"),
            "n_before",
            "n_after",
            "last_datetime",
            "sum_mw",
        )
        .fillna(0, ["n_before", "n_after"])
    )
    return materialize(report_df, "report")

"""Checks for orphaned foreign keys and invalid unit registrations, which silently drop rows from the rebuild."""

from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windsift.functions.times import shift_time
from windsift.operators.scans import max_before, scan_rows
from windsift.sources.tables import Tables

# Maps each foreign key column to the column it references.
FOREIGN_KEYS = {
    "meter_readings.gen_id": "generators.gen_id",
    "generator_locations.gen_id": "generators.gen_id",
    "generator_locations.loc_id": "locations.loc_id",
    "forecasts.loc_id": "locations.loc_id",
    "location_stations.station_id": "stations.stnum",
    "observations.stnum": "stations.stnum",
    "generators.gen_name": "units.bmu_id",
    "acceptances.bmu_id": "units.bmu_id",
    "constraint_bids.bmu_id": "units.bmu_id",
}


def count_orphan_keys(tables: Tables) -> DataFrame:
    """Count total rows, nulls, orphaned rows and distinct orphaned values for each foreign key.

    Fact rows are aggregated by key before the join, so each distinct value is looked up only once.
    """

    def select_key_values(qualified_column: str) -> DataFrame:
        table, column = qualified_column.split(".")
        return tables[table].select(F.col(column).alias("value"))

    def audit_foreign_key(foreign_key: str) -> DataFrame:
        parent_keys = (
            select_key_values(FOREIGN_KEYS[foreign_key])
            .distinct()
            .withColumn("found", F.lit(True))
        )
        is_orphan = F.isnotnull("value") & F.isnull("found")
        return (
            select_key_values(foreign_key)
            .groupBy("value")
            .count()
            .join(parent_keys, "value", "left")
            .agg(
                F.lit(foreign_key).alias("link"),
                F.zeroifnull(F.sum("count")).alias("n_rows"),
                F.zeroifnull(F.sum(F.when(F.isnull("value"), F.col("count")))).alias(
                    "n_null"
                ),
                F.zeroifnull(F.sum(F.when(is_orphan, F.col("count")))).alias(
                    "n_orphan_rows"
                ),
                F.count_if(is_orphan).alias("n_orphan_keys"),
            )
        )

    return reduce(DataFrame.union, map(audit_foreign_key, FOREIGN_KEYS))


def find_validity_issues(units: DataFrame) -> DataFrame:
    """Find validity intervals that drop curtailments (`unbounded`, `inverted`, `gap`) or duplicate them (`overlap`).

    `covered_to` is the latest end time of the unit's preceding well-formed intervals. Bounds are inclusive, so a
    contiguous interval starts one second after it.
    """
    start = F.col("datetime_from")
    end = F.col("datetime_to")
    covered_to = F.col("covered_to")
    intervals = units.select("bmu_id", start, end).distinct()
    bounds_issue = F.when(start.isNull() | end.isNull(), "unbounded").when(
        start > end, "inverted"
    )
    continuity_issue = F.when(start <= covered_to, "overlap").when(
        start > shift_time(covered_to, timedelta(seconds=1)), "gap"
    )
    valid_intervals = scan_rows(
        intervals.filter(start <= end),
        "bmu_id",
        ["datetime_from", "datetime_to"],
        covered_to=max_before("datetime_to"),
    )
    return (
        intervals.withColumn("finding", bounds_issue)
        .unionByName(
            valid_intervals.withColumn("finding", continuity_issue),
            allowMissingColumns=True,
        )
        .filter(F.isnotnull("finding"))
    )

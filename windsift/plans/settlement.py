"""Find the half-hour settlement periods in which the system operator curtailed or constrained a farm."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windsift.functions.times import gmt_date, gmt_literal, shift_time
from windsift.operators.filters import filter_since
from windsift.operators.joins import (
    filter_groups_with_match,
    join_dimension,
    join_valid_at,
    semi_join,
)
from windsift.settings import Settings
from windsift.sources.tables import Tables

PERIOD_KEY = ("sett_date", "sett_period")
EXCLUSION_REASONS = ("curtailed", "constrained")


def resolve_periods(
    df: DataFrame, calendar: DataFrame, spread: Sequence[str] = ("bmu_id",)
) -> DataFrame:
    """Add `gmt_prd_dtm`, the start of each row's settlement period, dropping rows with unknown periods.

    Uses a calendar lookup rather than arithmetic because daylight saving transition days have 46 or 50 periods.
    """
    return join_dimension(df, calendar, PERIOD_KEY, spread=spread)


def _with_reading_time(df: DataFrame, settings: Settings) -> DataFrame:
    return df.withColumn(
        "datetime", shift_time(F.col("gmt_prd_dtm"), settings.period_shift)
    )


def get_accepted_bids(
    tables: Tables, settings: Settings, once: bool = True
) -> DataFrame:
    """Return the acceptances since the history start that bid a unit down while it was registered as wind.

    If `once` is false, an acceptance is repeated for every registration that covers it.
    """
    bids = resolve_periods(
        tables["acceptances"].filter(F.col("qab") < 0), tables["settlement_calendar"]
    )
    recent_bids = filter_since(bids, "gmt_prd_dtm", settings.history_start)
    wind_units = tables["units"].filter(F.col("fuel_i") == settings.fuel)
    how = "left_semi" if once else "inner"
    matched_bids = join_valid_at(
        recent_bids,
        wind_units,
        "bmu_id",
        "gmt_prd_dtm",
        "datetime_from",
        "datetime_to",
        how,
    )
    return matched_bids.select(recent_bids.columns)


def curtailed_periods(tables: Tables, settings: Settings) -> DataFrame:
    """Return the reading time of every accepted bid, once per registration that covers it."""
    return _with_reading_time(
        get_accepted_bids(tables, settings, once=False), settings
    ).select("bmu_id", "datetime")


def _filter_eligible_registrations(units: DataFrame, settings: Settings) -> DataFrame:
    unit_id = F.col("bmu_id")
    is_eligible_wind = (F.col("fuel_i") == settings.fuel) & ~unit_id.isin(
        *settings.deny_units
    )
    is_allowlisted = unit_id.isin(*settings.allow_units) & (
        F.col("datetime_from") <= gmt_literal(settings.run_time)
    )
    return units.filter(F.col("mapped") & (is_eligible_wind | is_allowlisted)).select(
        "bmu_id"
    )


def get_eligible_units(units: DataFrame, settings: Settings) -> DataFrame:
    """Return the mapped units whose constraint bids are eligible as exclusions.

    These are wind units not on the denylist, and allowlisted units whose registration has started by the run time.
    """
    return _filter_eligible_registrations(units, settings).distinct()


def compute_unit_fingerprints(units: DataFrame, settings: Settings) -> DataFrame:
    """Compute a fingerprint, `terms`, for each unit that can have exclusions.

    The hash covers every input to the unit's exclusions except the bids and the calendar.
    """
    validity_json = F.to_json(
        F.struct("datetime_from", "datetime_to").cast(
            "struct<since: string, until: string>"
        )
    )
    validity_ranges = units.filter(F.col("fuel_i") == settings.fuel).select(
        "bmu_id", validity_json.alias("term")
    )
    hash_inputs = validity_ranges.union(
        _filter_eligible_registrations(units, settings).withColumn(
            "term", F.lit("eligible")
        )
    ).distinct()
    settings_key = F.lit(f"{settings.period_shift} {settings.gate_constraints}")
    return hash_inputs.groupBy("bmu_id").agg(
        F.bit_xor(F.xxhash64("term", settings_key)).alias("terms")
    )


def get_eligible_constraint_bids(tables: Tables, settings: Settings) -> DataFrame:
    """Return eligible units' constraint bids in known periods with their reading time, regardless of date or volume."""
    eligible_units = _filter_eligible_registrations(tables["units"], settings)
    bids = semi_join(
        tables["constraint_bids"], eligible_units, ["bmu_id"], spread=PERIOD_KEY
    )
    return _with_reading_time(
        resolve_periods(bids, tables["settlement_calendar"]), settings
    )


def get_constrained_periods(tables: Tables, settings: Settings) -> DataFrame:
    """Return the reading time, constraint group, volume and price of every eligible constraint bid."""
    return get_eligible_constraint_bids(tables, settings).select(
        "bmu_id", "datetime", "cst_group", "cvol", "vwa_pb"
    )


def build_unit_excluded_days(tables: Tables, settings: Settings) -> DataFrame:
    """Collect the `curtailed` and `constrained` reading times into arrays per unit and GMT `day`.

    Each array is bounded by the day's 48 periods, regardless of the number of bids.
    If `settings.gate_constraints` is set, units that were never curtailed are dropped.
    """
    curtailed = _with_reading_time(
        get_accepted_bids(tables, settings), settings
    ).withColumn("curtailed", F.col("datetime"))
    constrained = get_eligible_constraint_bids(tables, settings).withColumn(
        "constrained", F.col("datetime")
    )
    days = (
        curtailed.unionByName(constrained, allowMissingColumns=True)
        .groupBy("bmu_id", gmt_date("datetime").alias("day"))
        .agg(*[F.collect_set(reason).alias(reason) for reason in EXCLUSION_REASONS])
    )
    return (
        filter_groups_with_match(days, "bmu_id", F.size("curtailed") > 0)
        if settings.gate_constraints
        else days
    )


def excluded_days(
    generators: DataFrame, tables: Tables, settings: Settings
) -> DataFrame:
    """Join `build_unit_excluded_days` to `generators` on an exact match of unit ID and generator name."""
    generator_units = generators.select("gen_id", F.col("gen_name").alias("bmu_id"))
    return join_dimension(
        build_unit_excluded_days(tables, settings),
        generator_units,
        ["bmu_id"],
        spread=["day"],
    ).drop("bmu_id")


def explode_excluded_days(days: DataFrame) -> DataFrame:
    """Explode excluded days into one row per `datetime`, flagged as `curtailed`, `constrained` or both."""
    return flag_exclusion_reasons(
        days.withColumn("datetime", F.explode(F.array_union(*EXCLUSION_REASONS)))
    ).drop("day")


def mark_excluded(series: DataFrame, days: DataFrame) -> DataFrame:
    """Add `day`, `curtailed` and `constrained` to rows with `gen_id` and `datetime`, from their `excluded_days`.

    If this join shuffles, it leaves the rows partitioned by generator and day, as the subsequent lag requires.
    """
    return flag_exclusion_reasons(
        series.withColumn("day", gmt_date("datetime")).join(
            days, ["gen_id", "day"], "left"
        )
    )


def flag_exclusion_reasons(df: DataFrame) -> DataFrame:
    """Replace the `curtailed` and `constrained` arrays with flags for whether they contain the row's `datetime`."""
    flags = [
        F.array_contains(reason, F.col("datetime")).eqNullSafe(True).alias(reason)
        for reason in EXCLUSION_REASONS
    ]
    return df.select(*df.drop(*EXCLUSION_REASONS).columns, *flags)

"""Audit reports on the rows that the rebuild kept and dropped."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windsift.functions.measures import plausible_speed
from windsift.functions.times import gmt_literal, text_timestamp
from windsift.operators.joins import align_series, join_dimension
from windsift.plans.fleet import Fleet
from windsift.plans.history import CANDIDATE_KEYS, select_best_mappings
from windsift.plans.metering import READING_KEYS, with_capacity
from windsift.plans.roster import MAPPING_COLUMNS, get_weather_mappings
from windsift.plans.wind import route_source
from windsift.storage.scratch import materialize


def _generators_with_location(fleet: Fleet) -> DataFrame:
    return (
        fleet.candidates.select("gen_id").distinct().withColumn("located", F.lit(True))
    )


def run_report(fleet: Fleet) -> DataFrame:
    """Report the rebuild status and clean row count for each active generator.

    `no_location` means it has no usable weather mapping, and `no_overlap` means its wind and output have no
    timestamps in common. A generator whose rows were all excluded is still `ok`.
    """
    status = (
        F.when(F.isnull("located"), "no_location")
        .when(F.isnull("n_aligned"), "no_overlap")
        .otherwise("ok")
    )
    return (
        fleet.active_generators.join(_generators_with_location(fleet), "gen_id", "left")
        .join(fleet.stage_counts, "gen_id", "left")
        .select(
            "gen_id", status.alias("status"), F.zeroifnull("n_clean").alias("n_rows")
        )
    )


def cleaning_funnel(fleet: Fleet) -> DataFrame:
    """Count each active generator's rows remaining after each stage, from raw to clean."""
    timestamp = text_timestamp(F.col("metered_datetime"))
    is_valid = F.col("datetime") >= gmt_literal(fleet.settings.history_start)
    reading_counts = (
        fleet.tables["meter_readings"]
        .groupBy("gen_id", timestamp.alias("datetime"))
        .count()
        .groupBy("gen_id")
        .agg(
            F.sum("count").alias("n_raw"),
            F.sum(F.when(is_valid, F.col("count"))).alias("n_valid"),
            F.count_if(is_valid).alias("n_distinct"),
        )
    )
    active_counts = fleet.open_generators.select("gen_id").join(
        reading_counts, "gen_id"
    )
    return active_counts.join(fleet.stage_counts, "gen_id", "left").fillna(0)


def removed_readings(fleet: Fleet) -> DataFrame:
    """Return the deduplicated readings missing from the clean history, with the first stage that dropped each."""
    generator_status = (
        fleet.open_generators.select("gen_id", F.lit(True).alias("active"))
        .join(_generators_with_location(fleet), "gen_id", "left")
        .transform(materialize, "standing")
    )
    reason = (
        F.when(F.isnull("active"), "inactive")
        .when(F.isnull("located"), "no_location")
        .when(F.isnull("moving"), "no_wind")
        .when(~F.col("moving"), "flat")
        .when(F.col("curtailed"), "curtailed")
        .when(F.col("constrained"), "constrained")
    )
    cleaning_flags = fleet.verdicts.select(
        *READING_KEYS, "moving", "curtailed", "constrained"
    )
    flagged_readings = align_series(
        fleet.meter_series, cleaning_flags, READING_KEYS, "left"
    )
    return (
        join_dimension(flagged_readings, generator_status, ["gen_id"], "left")
        .select(*READING_KEYS, "gen_mw", reason.alias("reason"))
        .filter(F.isnotnull("reason"))
    )


def mapping_fit(fleet: Fleet) -> DataFrame:
    """Correlate output with wind speed for each of a generator's mappings, and flag the selected mapping.

    The rebuild selects a mapping by its IDs alone, so an alternative with a much higher correlation is worth reviewing.
    """
    is_plausible = plausible_speed(F.col("ws")) & (F.col("gen_mw") <= F.col("capacity"))
    ws = F.when(is_plausible, F.col("ws"))
    mw = F.when(is_plausible, F.col("gen_mw"))
    has_variance = (F.min(ws) < F.max(ws)) & (F.min(mw) < F.max(mw))
    correlation = F.try_divide(F.covar_pop(ws, mw), F.stddev_pop(ws) * F.stddev_pop(mw))
    fit_stats = (
        with_capacity(fleet.pairs, fleet.open_generators)
        .groupBy(*CANDIDATE_KEYS)
        .agg(
            F.count_if(is_plausible).alias("n_pairs"),
            F.when(has_variance, correlation).alias("correlation"),
        )
        .transform(materialize, "fits")
    )
    selected_mappings = select_best_mappings(fit_stats, fleet.candidates).select(
        "gen_id", F.struct(*MAPPING_COLUMNS).alias("in_use")
    )
    return (
        route_source(get_weather_mappings(fleet.open_generators, fleet.tables))
        .join(fit_stats.filter(F.col("n_pairs") > 0), list(CANDIDATE_KEYS))
        .join(selected_mappings, "gen_id")
        .withColumn("chosen", F.struct(*MAPPING_COLUMNS) == F.col("in_use"))
        .select("gen_id", *MAPPING_COLUMNS, "n_pairs", "correlation", "chosen")
    )

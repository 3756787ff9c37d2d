"""Metered output reports. Each expects a meter series deduplicated by generator and timestamp."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from windsift.functions.measures import PERIOD_HOURS
from windsift.functions.times import (
    HALF_HOUR,
    gmt_date,
    ceil_half_hour_index,
    floor_half_hour_index,
    half_hour_index_to_time,
    on_half_hour,
    shift_time,
)
from windsift.operators.filters import filter_keys
from windsift.operators.joins import (
    MAX_COPIES,
    align_series,
    find_high_fanout_keys,
    join_dimension,
)
from windsift.operators.sliding import with_trailing_aggregates
from windsift.plans.metering import READING_KEYS, with_capacity, with_load_factor
from windsift.plans.settlement import PERIOD_KEY
from windsift.storage.scratch import materialize

# Aggregation levels of the generator/month cube, indexed by grouping ID.
GRAINS = ("generator_month", "generator", "month", "fleet")


def period_energy(meter_df: DataFrame, calendar_df: DataFrame) -> DataFrame:
    """Compute the fleet's metered energy per settlement period. Readings are timestamped at period end.

    Readings are averaged per generator first, so generators that report more often are not overweighted.
    """
    start = F.col("gmt_prd_dtm")
    end = shift_time(start, HALF_HOUR)
    periods_df = calendar_df.withColumn(
        "mark",
        F.explode(
            F.sequence(floor_half_hour_index(start) + 1, ceil_half_hour_index(end))
        ),
    )
    readings_df = meter_df.filter(F.isnotnull("gen_mw")).withColumn(
        "mark", ceil_half_hour_index(F.col("datetime"))
    )
    in_period = (F.col("datetime") > start) & (F.col("datetime") <= end)
    totals_df = (
        join_dimension(
            readings_df, periods_df, ["mark"], spread=["gen_id"], where=in_period
        )
        .groupBy(*PERIOD_KEY, "gen_id")
        .agg((F.avg("gen_mw") * PERIOD_HOURS).alias("energy"))
        .groupBy(*PERIOD_KEY)
        .agg(F.count("*").alias("n_generators"), F.sum("energy").alias("energy_mwh"))
    )
    return (
        calendar_df.select(*PERIOD_KEY)
        .join(totals_df, list(PERIOD_KEY), "left")
        .fillna(0)
    )


def load_factor_rollup(meter_df: DataFrame, generators_df: DataFrame) -> DataFrame:
    """Aggregate half-hourly readings into energy and load factor by farm and month, with all subtotals."""
    half_hourly_df = with_load_factor(
        with_capacity(meter_df.filter(on_half_hour(F.col("datetime"))), generators_df)
    )
    # Pre-aggregate by month, because the cube expands each input row into four.
    monthly_df = half_hourly_df.groupBy(
        "gen_id", F.trunc(gmt_date("datetime"), "month").alias("month_start")
    ).agg(
        F.count("*").alias("n_readings"),
        F.sum("gen_mw").alias("output"),
        F.sum("capacity").alias("possible"),
    )
    return (
        monthly_df.cube("gen_id", "month_start")
        .agg(
            F.lit(list(GRAINS))[F.grouping_id()].alias("grain"),
            F.sum("n_readings").alias("n_readings"),
            (F.sum("output") * PERIOD_HOURS).alias("energy_mwh"),
            (F.sum("output") / F.sum("possible")).alias("load_factor"),
        )
        .select(
            "grain", "gen_id", "month_start", "n_readings", "energy_mwh", "load_factor"
        )
    )


def largest_ramps(
    meter_df: DataFrame, generators_df: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return each farm's `top_n` largest output changes between valid readings exactly 30 minutes apart.

    Spark applies the limit within each task before the shuffle, so no task sorts all of a generator's rows.
    """
    valid_df = with_capacity(meter_df, generators_df).filter(
        F.col("gen_mw") <= F.col("capacity")
    )
    readings_df = valid_df.select(*READING_KEYS, F.col("gen_mw").alias("to_mw"))
    rank_window = Window.partitionBy("gen_id").orderBy(
        F.abs("ramp_mw").desc(), "datetime"
    )
    return (
        with_trailing_aggregates(
            readings_df,
            *READING_KEYS,
            farthest=HALF_HOUR,
            nearest=HALF_HOUR,
            from_mw=F.max("to_mw"),
        )
        .withColumn("ramp_mw", F.col("to_mw") - F.col("from_mw"))
        .filter(F.col("ramp_mw") != 0)
        .select(
            "gen_id",
            F.row_number().over(rank_window).alias("place"),
            "datetime",
            "from_mw",
            "to_mw",
            "ramp_mw",
        )
        .filter(F.col("place") <= top_n)
    )


def rolling_output(
    meter_df: DataFrame, span: timedelta = timedelta(hours=24)
) -> DataFrame:
    """Compute the count, mean and max of non-null output over the trailing `span` at each half-hourly reading.

    Readings are pre-aggregated into half-hour buckets labelled by end time, so the sliding window processes
    only 48 rows per day even for a meter that reports every second.
    """
    if span < HALF_HOUR or span % HALF_HOUR:
        raise ValueError(f"span must be a whole number of half-hours, not {span}")
    buckets_df = meter_df.groupBy(
        "gen_id",
        half_hour_index_to_time(ceil_half_hour_index(F.col("datetime"))).alias("mark"),
    ).agg(
        F.max("datetime").alias("datetime"),
        F.count("gen_mw").alias("n"),
        F.sum("gen_mw").alias("total"),
        F.max("gen_mw").alias("peak"),
    )
    agg_exprs = {
        "n_readings": F.sum("n"),
        "sum_mw": F.sum("total"),
        "max_mw": F.max("peak"),
    }
    return (
        with_trailing_aggregates(
            buckets_df,
            "gen_id",
            "mark",
            farthest=span - timedelta(seconds=1),
            **agg_exprs,
        )
        .filter(F.col("datetime") == F.col("mark"))
        .select(
            *READING_KEYS,
            "n_readings",
            F.try_divide("sum_mw", "n_readings").alias("mean_mw"),
            "max_mw",
        )
    )


def peer_comparison(
    meter_df: DataFrame,
    generators_df: DataFrame,
    generator_locations_df: DataFrame,
    max_copies: int = MAX_COPIES,
) -> DataFrame:
    """Compare each farm's daily load factor with the other farms at its location, over matching timestamps.

    The peer average is derived from the location total minus the farm's own value, which avoids a pairwise self-join.
    Each reading fans out to all of its farm's locations. If any farm has more than `max_copies` locations, an
    extra pass first filters out timestamps at which only one farm reported, since those rows cannot have a peer.
    """
    mappings_df = generator_locations_df.select("gen_id", "loc_id").dropna().distinct()
    valid_df = with_load_factor(with_capacity(meter_df, generators_df)).select(
        *READING_KEYS, "load_factor"
    )
    if not find_high_fanout_keys(mappings_df, "gen_id", max_copies).isEmpty():
        shared_times_df = materialize(
            valid_df.groupBy("datetime").count().filter(F.col("count") > 1), "instants"
        )
        valid_df = filter_keys(valid_df, "datetime", shared_times_df, spread=["gen_id"])
    readings_df = join_dimension(valid_df, mappings_df, ["gen_id"])
    location_totals_df = (
        readings_df.groupBy("loc_id", "datetime")
        .agg((F.count("*") - 1).alias("n_peers"), F.sum("load_factor").alias("total"))
        .filter(F.col("n_peers") > 0)
    )
    return (
        align_series(readings_df, location_totals_df, ["loc_id", "datetime"])
        .groupBy("loc_id", "gen_id", gmt_date("datetime").alias("reading_date"))
        .agg(
            F.count("*").alias("n_readings"),
            F.avg("load_factor").alias("load_factor"),
            F.avg((F.col("total") - F.col("load_factor")) / F.col("n_peers")).alias(
                "peer_load_factor"
            ),
        )
    )

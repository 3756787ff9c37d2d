"""Join wind speed to metered output and clean the resulting history.

Pairs are keyed by generator and wind source. The remaining mapping columns are joined only after
a source has been selected, which keeps the rows narrow through the shuffles.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from windsift.functions.times import gmt_date
from windsift.operators.days import group_day_chunks, align_on_seconds, unpack_days
from windsift.operators.joins import (
    MAX_COPIES,
    align_series,
    find_high_fanout_keys,
    join_dimension,
    prefilter_facts,
    bloom_filtered_join,
)
from windsift.operators.neighbours import lag_across_days, lag_within_days
from windsift.operators.pieces import full_join_series
from windsift.operators.versions import keep_greatest
from windsift.plans.metering import OUTPUT_MEASURE, READING_KEYS
from windsift.plans.roster import MAPPING_COLUMNS
from windsift.plans.settlement import flag_exclusion_reasons, mark_excluded
from windsift.plans.wind import (
    SOURCE_KEY,
    SPEED_MEASURE,
    may_have_wind_at,
    route_source,
)
from windsift.storage.scratch import materialize

CANDIDATE_KEYS = ("gen_id", *SOURCE_KEY)
# Non-key columns of a candidate mapping.
MAPPING_ATTRIBUTES = (*MAPPING_COLUMNS, "capacity")
HISTORY_COLUMNS = ("datetime", "ws", "gen_mw", "gen_id", "capacity")
# Maximum number of generators whose readings may be shuffled to the single task holding a stored source.
MAX_FARMS_PER_SOURCE = 64

_PAIR_ARRAYS = ("seconds", "ws", "gen_mw")
_CLEAN_CONDITION = "moving AND NOT curtailed AND NOT constrained"


def candidate_mappings(mappings: DataFrame) -> DataFrame:
    """Return the highest-ranked mapping per generator and wind source.

    The others would produce the same pairs and never be selected.
    """
    return keep_greatest(route_source(mappings), CANDIDATE_KEYS, MAPPING_COLUMNS)


def pair_with_wind(
    meter_series: DataFrame,
    candidates: DataFrame,
    sources: DataFrame,
    max_copies: int = MAX_COPIES,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Join each reading to the wind speed `ws` at the same timestamp, once per matching candidate source.

    Readings are replicated per source of their generator, so a station that serves a third of the fleet is never
    replicated. For a generator with more than `max_copies` sources, the wind rows are replicated instead.
    The candidate columns listed in `carry` are included in the result.
    """
    routes = candidates.select(*CANDIDATE_KEYS, *carry)
    may_have_wind = may_have_wind_at(F.col("datetime"))
    wind = prefilter_facts(sources, routes, SOURCE_KEY)

    def join_replicating_readings(routes: DataFrame) -> DataFrame:
        readings = prefilter_facts(meter_series, routes, ["gen_id"], may_have_wind)
        return align_series(
            join_dimension(readings, routes, ["gen_id"], where=may_have_wind),
            wind,
            ["datetime", *SOURCE_KEY],
        )

    def join_replicating_wind(routes: DataFrame) -> DataFrame:
        return align_series(
            join_dimension(wind, routes, SOURCE_KEY),
            prefilter_facts(meter_series, routes, ["gen_id"]),
            READING_KEYS,
        )

    high_fanout_keys = find_high_fanout_keys(routes, "gen_id", max_copies)
    if high_fanout_keys.isEmpty():
        return join_replicating_readings(routes)
    low_fanout_pairs = join_replicating_readings(
        routes.join(high_fanout_keys, "gen_id", "left_anti")
    )
    return low_fanout_pairs.unionByName(
        join_replicating_wind(routes.join(high_fanout_keys, "gen_id", "left_semi"))
    )


def pair_with_stored_wind(
    meter_series: DataFrame,
    candidates: DataFrame,
    sources: DataFrame,
    pair: Callable[[DataFrame, DataFrame, DataFrame], DataFrame] = pair_with_wind,
    time: str = "datetime",
    max_farms: int = MAX_FARMS_PER_SOURCE,
) -> DataFrame:
    """Apply `pair` to wind data bucketed by `source_id`, shuffling the readings rather than the wind.

    A station that serves a third of the fleet would send a third of the readings to one task. To avoid this skew,
    only the sources with more than `max_farms` generators are repartitioned by their `time` column and source key.
    """
    hot_keys = find_high_fanout_keys(candidates, "source_id", max_farms)
    if hot_keys.isEmpty():
        return pair(meter_series, candidates, sources)
    hot_keys = materialize(hot_keys, "popular")
    regular_candidates, skewed_candidates = (
        materialize(
            join_dimension(candidates, hot_keys, ["source_id"], how, ["gen_id"]),
            "candidates",
        )
        for how in ("left_anti", "left_semi")
    )
    repartitioned_wind = prefilter_facts(sources, hot_keys, ["source_id"]).repartition(
        time, *SOURCE_KEY
    )
    return pair(meter_series, regular_candidates, sources).unionByName(
        pair(meter_series, skewed_candidates, repartitioned_wind)
    )


def pair_days_with_wind(
    output: DataFrame,
    candidates: DataFrame,
    wind: DataFrame,
    excluded_days: DataFrame,
    max_copies: int = MAX_COPIES,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Apply the `pair_with_wind` logic to day chunks of output and packed days of wind.

    Returns one row per candidate and day, including its exclusions. A day's chunks and exclusions are grouped
    only after the join with the wind, so they are shuffled once.
    """
    routes = candidates.select(*CANDIDATE_KEYS, *carry)
    output = output.unionByName(excluded_days, allowMissingColumns=True)

    def join_days(
        replicated: DataFrame,
        routes: DataFrame,
        route_keys: Sequence[str],
        other: DataFrame,
        *join_keys: str
    ) -> DataFrame:
        joined = align_series(
            join_dimension(replicated, routes, route_keys, spread=["day"]),
            other,
            [*join_keys, "day"],
        )
        return align_on_seconds(
            group_day_chunks(joined, CANDIDATE_KEYS, OUTPUT_MEASURE),
            OUTPUT_MEASURE,
            SPEED_MEASURE,
        )

    high_fanout_keys = find_high_fanout_keys(routes, "gen_id", max_copies)
    if high_fanout_keys.isEmpty():
        return join_days(output, routes, ["gen_id"], wind, *SOURCE_KEY)
    low_fanout_days = join_days(
        output,
        routes.join(high_fanout_keys, "gen_id", "left_anti"),
        ["gen_id"],
        wind,
        *SOURCE_KEY,
    )
    high_fanout_routes = materialize(
        routes.join(high_fanout_keys, "gen_id", "left_semi"), "candidates"
    )
    return low_fanout_days.unionByName(
        join_days(
            wind,
            high_fanout_routes,
            SOURCE_KEY,
            prefilter_facts(output, high_fanout_routes, ["gen_id"]),
            "gen_id",
        )
    )


def last_pairs_per_day(paired_days: DataFrame) -> DataFrame:
    """Return the last pair for each candidate and day."""
    last_slices = [F.slice(name, -1, 1).alias(name) for name in _PAIR_ARRAYS]
    return unpack_days(
        paired_days.select(*CANDIDATE_KEYS, "day", *last_slices), ["ws", "gen_mw"]
    ).drop("day")


def select_best_mappings(pairs: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return each generator's highest-ranked candidate among those with at least one pair."""
    matched_candidates = candidates.join(
        pairs.select(*CANDIDATE_KEYS).distinct(), list(CANDIDATE_KEYS), "left_semi"
    )
    return keep_greatest(matched_candidates, ["gen_id"], MAPPING_COLUMNS)


def aligned_series(pairs: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return the pairs of the selected mappings, one per generator and timestamp. Mappings are never combined."""
    pairs = materialize(pairs, "pairs")
    aligned = join_dimension(
        pairs, select_best_mappings(pairs, candidates), CANDIDATE_KEYS
    )
    return aligned.select(*READING_KEYS, "ws", "gen_mw", "capacity", *MAPPING_COLUMNS)


def _is_not_flatline(first: Column, output: Column, before: Column) -> Column:
    """Return whether a row is the first, is at capacity, or differs from the previous row.

    Output can stay at full capacity for hours, but an exact repeat at any other level indicates a stuck meter.
    Comparisons with null are unknown, so neither a null nor the row after it counts as a change.
    """
    return F.coalesce(
        first | (output == F.col("capacity")) | (output != before), F.lit(False)
    )


def _flag_non_flatlines(dated_pairs: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return the aligned series with a `moving` flag.

    Day-boundary rows are used both to lag across days and to select the mapping.
    """
    lagged = materialize(
        lag_within_days(dated_pairs, CANDIDATE_KEYS, "datetime", ["gen_mw"]), "pairs"
    )
    is_boundary = F.col("opens_day") | F.col("closes_day")
    boundary_rows = materialize(
        lag_across_days(
            lagged.filter(is_boundary), CANDIDATE_KEYS, "datetime", ["gen_mw"]
        ),
        "edges",
    )
    interior_rows = (
        lagged.filter(~is_boundary)
        .withColumn("is_first", F.lit(False))
        .select(boundary_rows.columns)
    )
    return (
        join_dimension(
            interior_rows.union(boundary_rows),
            select_best_mappings(boundary_rows.filter("is_first"), candidates),
            CANDIDATE_KEYS,
        )
        .withColumn(
            "moving",
            _is_not_flatline(
                F.col("is_first"), F.col("gen_mw"), F.col("gen_mw_before")
            ),
        )
        .drop("gen_mw_before")
    )


def drop_flatlines(pairs: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return the aligned series without repeated readings from stuck meters."""
    dated_pairs = pairs.withColumn("day", gmt_date("datetime"))
    return (
        _flag_non_flatlines(dated_pairs, candidates)
        .filter("moving")
        .select(*HISTORY_COLUMNS)
    )


def verdicts(
    pairs: DataFrame, candidates: DataFrame, excluded_days: DataFrame
) -> DataFrame:
    """Return the aligned series with `moving`, `curtailed` and `constrained` flags, plus `kept` for clean rows.

    Excluded rows are still present during flatline detection, so each reading is compared with its true predecessor.
    """
    return _flag_non_flatlines(
        mark_excluded(pairs, excluded_days), candidates
    ).withColumn("kept", F.expr(_CLEAN_CONDITION))


def verdicts_from_paired_days(
    paired_days: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Compute `verdicts` from stored `pair_days_with_wind` output that includes the `MAPPING_ATTRIBUTES`.

    Only the first pair of each day is shuffled.
    """
    first_pairs = materialize(_first_pairs_per_day(paired_days), "edges")
    selected_keys = materialize(
        select_best_mappings(first_pairs.filter("is_first"), candidates).select(
            *CANDIDATE_KEYS
        ),
        "chosen",
    )
    days, first_pairs = (
        bloom_filtered_join(df, selected_keys, CANDIDATE_KEYS, "left_semi", ["day"])
        for df in (paired_days, first_pairs)
    )
    is_moving = _is_not_flatline(
        F.col("is_first"), F.col("gen_mw"), F.col("gen_mw_before")
    )
    flagged = (
        _remaining_pairs_per_day(days)
        .unionByName(first_pairs)
        .withColumn("moving", is_moving)
    )
    return flagged.withColumn("kept", F.expr(_CLEAN_CONDITION)).drop(
        "day", "gen_mw_before"
    )


def _first_pairs_per_day(paired_days: DataFrame) -> DataFrame:
    """Return each day's first pair, with `gen_mw_before` taken from the last pair of the candidate's previous day."""
    first_pair_cols = {name: F.slice(name, 1, 1) for name in _PAIR_ARRAYS} | {
        "closing_mw": F.element_at("gen_mw", -1)
    }
    window = Window.partitionBy(*CANDIDATE_KEYS).orderBy("day")
    lag_cols = {
        "gen_mw_before": F.lag("closing_mw").over(window),
        "is_first": F.row_number().over(window) == 1,
    }
    pairs = flag_exclusion_reasons(
        unpack_days(paired_days.withColumns(first_pair_cols), ["ws", "gen_mw"])
    )
    return pairs.withColumns(lag_cols).drop("closing_mw")


def _remaining_pairs_per_day(paired_days: DataFrame) -> DataFrame:
    """Return all pairs except the first of each day."""
    tail_length = F.size("seconds") - 1
    lag_cols = {
        "gen_mw_before": F.slice("gen_mw", 1, tail_length),
        "is_first": F.lit(False),
    }
    lagged = paired_days.withColumns(
        {name: F.slice(name, 2, tail_length) for name in _PAIR_ARRAYS} | lag_cols
    )
    return flag_exclusion_reasons(
        unpack_days(lagged, ["ws", "gen_mw", "gen_mw_before"])
    )


def count_rows_by_stage(
    flagged: DataFrame, keys: Sequence[str], rows: Column
) -> DataFrame:
    """Count the aligned rows remaining after each cleaning stage, weighting each row of `flagged` by `rows`."""
    stage_conditions = {
        "n_aligned": "true",
        "n_moving": "moving",
        "n_uncurtailed": "moving AND NOT curtailed",
        "n_clean": _CLEAN_CONDITION,
    }
    counts = [
        F.sum(F.when(F.expr(condition), rows).otherwise(0)).alias(name)
        for name, condition in stage_conditions.items()
    ]
    return flagged.groupBy(*keys).agg(*counts)


def stage_counts(paired_days: DataFrame, candidates: DataFrame) -> DataFrame:
    """Compute `count_rows_by_stage` over each generator's `verdicts` in one pass, without materializing.

    `paired_days` must include `capacity`. Rows with the same flags are pre-aggregated per candidate and day.
    Only a day's first row depends on the previous day, and the mapping is selected last, from the final counts.
    """
    tail_length = F.size("seconds") - 1
    boundary_flag = F.array(F.lit(True))
    lag_cols = {
        "gen_mw_before": F.concat(
            F.array(F.lit(None)), F.slice("gen_mw", 1, tail_length)
        ),
        "opens_day": F.concat(boundary_flag, F.array_repeat(F.lit(False), tail_length)),
        "closes_day": F.concat(
            F.array_repeat(F.lit(False), tail_length), boundary_flag
        ),
    }
    lagged = flag_exclusion_reasons(
        unpack_days(paired_days.withColumns(lag_cols), ["gen_mw", *lag_cols])
    )
    is_boundary = F.col("opens_day") | F.col("closes_day")
    partial_counts = lagged.groupBy(
        *CANDIDATE_KEYS,
        *("capacity", "day", "opens_day", "closes_day", "curtailed", "constrained"),
        F.when(is_boundary, F.col("gen_mw")).alias("gen_mw"),
        _is_not_flatline(F.lit(False), F.col("gen_mw"), F.col("gen_mw_before")).alias(
            "moving"
        ),
    ).count()

    window = Window.partitionBy(*CANDIDATE_KEYS).orderBy(
        "day", F.desc("opens_day"), "closes_day"
    )
    is_first_row_moving = _is_not_flatline(
        F.row_number().over(window) == 1, F.col("gen_mw"), F.lag("gen_mw").over(window)
    )
    flagged = partial_counts.withColumn(
        "moving",
        F.when(F.col("opens_day"), is_first_row_moving).otherwise(F.col("moving")),
    )
    counts = count_rows_by_stage(flagged, CANDIDATE_KEYS, F.col("count"))
    candidate_counts = counts.join(
        candidates.select(*CANDIDATE_KEYS, *MAPPING_COLUMNS), list(CANDIDATE_KEYS)
    )
    return keep_greatest(candidate_counts, ["gen_id"], MAPPING_COLUMNS).drop(
        *SOURCE_KEY, *MAPPING_COLUMNS
    )


def diff_histories(before: DataFrame, after: DataFrame) -> DataFrame:
    """Full outer join two histories and label each row's `change` as added, removed, changed or kept.

    Values come from `after` if the row exists there, and from `before` otherwise.
    """
    is_unchanged = F.equal_null("old.ws", "new.ws") & F.equal_null(
        "old.gen_mw", "new.gen_mw"
    )
    change = (
        F.when(F.isnull("old"), "added")
        .when(F.isnull("new"), "removed")
        .when(is_unchanged, "kept")
        .otherwise("changed")
    )
    joined = full_join_series(
        before, after, *READING_KEYS, ["ws", "gen_mw", "capacity"]
    )
    return joined.withColumns(
        {"change": change, "new": F.coalesce("new", "old")}
    ).select(*READING_KEYS, "change", "new.*")

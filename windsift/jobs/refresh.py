"""Incrementally refresh stored histories with new readings, weather and bids, or for a later run time."""

from collections.abc import Mapping
from dataclasses import replace
from datetime import datetime
from functools import partial, reduce
from uuid import uuid4

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from windsift.functions.times import gmt_date, month_number, is_whole_second
from windsift.jobs.fetch import KEY_COLUMNS, fact_keys_for_generators
from windsift.jobs.standing import BID_TABLES, ReferenceDataChanges, ReferenceData
from windsift.operators.days import (
    collect_day_chunks,
    pack_day_chunks,
    to_singleton_days,
)
from windsift.operators.filters import filter_keys
from windsift.operators.joins import align_series, join_dimension, prefilter_facts
from windsift.operators.versions import keep_last
from windsift.plans import history
from windsift.plans.fleet import Fleet
from windsift.plans.history import CANDIDATE_KEYS
from windsift.plans.metering import (
    OUTPUT_MEASURE,
    READING_KEYS,
    meter_series,
    metered_output,
    filter_pairable,
)
from windsift.plans.wind import SOURCE_KEY, SPEED_MEASURE, union_wind_versions
from windsift.session import run_concurrently
from windsift.settings import Settings
from windsift.sources.schemas import SCHEMAS, conform_to_schema
from windsift.sources.tables import Tables
from windsift.storage.bucketed import BucketedTable, partition_by_month, in_groups
from windsift.storage.colocated import ColocatedTable
from windsift.storage.scratch import materialize, scratch_scope
from windsift.storage.series import METERING_SCHEMA, SeriesStore, open_history_store
from windsift.storage.table import empty_dataframe

WEATHER_TABLES = ("observations", "forecasts")
FEED_TABLES = ("meter_readings", *WEATHER_TABLES, *BID_TABLES)

_BID_KEYS = ["bmu_id", "sett_date"]
_SOURCE_SCHEMA = "source_id bigint, observed boolean"
_WIND_SCHEMA = f"{_SOURCE_SCHEMA}, datetime timestamp_ntz, ws double, frcst_datetime timestamp_ntz, seq bigint"
_TAILS_SCHEMA = (
    f"gen_id bigint, {_SOURCE_SCHEMA}, datetime timestamp_ntz, ws double, gen_mw double"
)


class RefreshState:
    """State needed to reprocess late-arriving data, stored in `state/<name>` alongside the histories.

    It retains rows that cleaning drops, since late data can make them valid again. Every history commit records the
    name of its state. A rebuild creates a new state, so a merge from older rows can't revert it.

    Attributes:
        readings, wind: the latest version of every row ingested so far. Wind is read with a colocated join.
        standing: the reference data: bids, plus the mappings and exclusions used to clean the histories.
        tails: the last wind/output pair per candidate and month. This is all the context other months need: whether
            the source has any pairs, and the previous value to compare the next reading with.
    """

    def __init__(self, store: SeriesStore, name: str | None = None) -> None:
        self.spark = store.spark
        self.name = name or uuid4().hex
        folder = f"{store.folder.path}/state/{self.name}"

        def open_table(
            table_name: str, schema: str, bucket_key: str, time_col: str | None = None
        ) -> BucketedTable:
            return BucketedTable(
                self.spark,
                f"{folder}/{table_name}",
                schema,
                bucket_key,
                partition_by_month(time_col) if time_col else None,
            )

        self.readings = SeriesStore(
            self.spark, f"{folder}/readings", METERING_SCHEMA, "gen_id"
        )
        self.wind = ColocatedTable(
            self.spark, f"{folder}/wind", _WIND_SCHEMA, "source_id"
        )
        self.standing = ReferenceData(open_table)
        self.tails = open_table("tails", _TAILS_SCHEMA, "gen_id", "datetime")

    def properties(self, settings: Settings) -> dict[str, str]:
        """Return the commit properties that link the histories to this state."""
        return {
            "state": self.name,
            "run_time": settings.run_time.isoformat(),
            "kept_rows": _describe_row_filters(settings),
        }

    def seed(self, fleet: Fleet) -> None:
        """Initialize a new state with all the rows of a rebuild."""
        self.take_in({feed: fleet.tables[feed] for feed in FEED_TABLES}, fleet.settings)
        tails = _last_pairs_per_month(history.last_pairs_per_day(fleet.paired_days))
        writes = [
            partial(self.standing.seed, fleet),
            lambda: self.tails.replace(materialize(tails, "tails")),
        ]
        run_concurrently(self.spark, writes)

    def take_in(
        self, loads: Mapping[str, DataFrame], settings: Settings
    ) -> tuple[DataFrame, DataFrame]:
        """Upsert new source rows and return the usable readings and wind among them."""
        feed_dfs = {
            feed: empty_dataframe(self.spark, StructType.fromDDL(SCHEMAS[feed]))
            for feed in FEED_TABLES
        } | dict(loads)
        readings = metered_output(feed_dfs["meter_readings"], settings)
        wind = union_wind_versions(
            feed_dfs["observations"], feed_dfs["forecasts"], settings
        )
        merges = [
            partial(
                table.merge_by,
                loads[feed].dropna(subset=_BID_KEYS),
                _BID_KEYS,
                lambda bids, _: bids.distinct(),
            )
            for feed, table in self.standing.bids.items()
            if feed in loads
        ]
        if "meter_readings" in loads:
            merges.append(
                partial(self.readings.merge_versions, readings, READING_KEYS, ["seq"])
            )
        if loads.keys() & WEATHER_TABLES:
            merges.append(
                partial(
                    self.wind.merge_versions,
                    wind,
                    [*SOURCE_KEY, "datetime"],
                    ["frcst_datetime", "seq"],
                )
            )
        run_concurrently(self.spark, merges)
        return readings, wind


def is_refreshable(store: SeriesStore) -> bool:
    """Return whether the stored histories have a `RefreshState`."""
    return "state" in store.last_commit().properties


class HistoryRefresher:
    """Incrementally updates histories from rows in any order, always matching a full rebuild of the rows so far.

    `folder` is either the output of a refreshable rebuild or a new location. A new store is initialized with the
    weather and bids in `tables` and no readings; afterwards only their generators, maps, units and calendar are read.

    A merge recomputes only the generator-months that have new readings, wind or exclusions, or whose context from
    the previous month changed. A generator that closed is removed, and one whose capacity or mappings changed is
    fully recomputed. Exclusions are recomputed only for units with new bids or changed registrations.
    """

    def __init__(
        self, tables: Tables, folder: str, settings: Settings, buckets: int = 1
    ) -> None:
        self.spark = tables.spark
        self._tables = tables
        self._settings = settings
        self.history = open_history_store(self.spark, folder, buckets)
        self._state = RefreshState(self.history)
        self._standing_checked_for: dict[str, str] = {}
        self._open(settings.run_time)

    def merge(
        self,
        meter_readings: DataFrame | None = None,
        run_time: datetime | None = None,
        **loads: DataFrame,
    ) -> set[int]:
        """Merge new rows for any of the `FEED_TABLES` and return the recomputed months as YYYYMM.

        The histories advance to `run_time` (by default that of the settings) but never move backwards. Merges are
        idempotent, so an interrupted merge can be retried: tails and reference data are committed after the
        histories, so the retry detects the same stale months.
        """
        if unknown_feeds := sorted(loads.keys() - FEED_TABLES):
            raise ValueError(
                f"Rows of {', '.join(unknown_feeds)} can't be merged; change the table itself"
            )
        inputs = {"meter_readings": meter_readings, **loads}
        loads = {
            feed: conform_to_schema(df, feed)
            for feed, df in inputs.items()
            if df is not None
        }
        with scratch_scope(self.spark):
            stale_months, _ = self._advance(
                loads, self._open(run_time or self._settings.run_time)
            )
            return {
                month
                for (month,) in stale_months.select(month_number("datetime"))
                .distinct()
                .collect()
            }

    def apply_registry(self, tables: Tables) -> DataFrame:
        """Switch to the generators, maps, units and calendar in `tables`, and rewrite the affected histories.

        Affected farms are found by diffing against the registry used to clean the histories, and are returned as
        `gen_id` and `reason` (see `standing`). Only those farms' readings, wind and bids are read from the state.
        """
        self._tables, self._standing_checked_for = tables, {}
        _, changes = self._advance({}, self._open(self._settings.run_time))
        return changes.reasons

    def reload(self, fleet: Fleet) -> None:
        """Overwrite the readings of a fleet's active generators from its tables, and merge their weather and bids.

        Unlike a merge, this also drops readings that were deleted at the source. Other farms that share a station,
        location or unit also get its new rows, because the store must always match a full rebuild.
        """
        tables = fleet.tables
        settings = self._open(self._settings.run_time)
        with scratch_scope(self.spark):
            farms = materialize(fleet.open_generators, "farms")
            keys = {
                feed: materialize(
                    fact_keys_for_generators(feed, farms, tables).distinct(), "keys"
                )
                for feed in FEED_TABLES
            }
            loads = {
                feed: filter_keys(tables[feed], KEY_COLUMNS[feed], keys[feed])
                for feed in FEED_TABLES
            }
            self._state.readings.replace_keys(
                materialize(meter_series(loads.pop("meter_readings"), settings)), farms
            )
            stored_keys = [
                table.read_keys(farms).select(*READING_KEYS)
                for table in (self._state.readings, self._state.tails)
            ]
            self._advance(
                loads, settings, _distinct_months(reduce(DataFrame.union, stored_keys))
            )

    def _advance(
        self,
        loads: Mapping[str, DataFrame],
        settings: Settings,
        *forced_months: DataFrame,
    ) -> tuple[DataFrame, ReferenceDataChanges]:
        """Ingest the loads and recompute the stale months, plus any `forced_months`."""
        state = self._state
        reference_data = self._state.standing
        self.history.properties = state.properties(settings)
        state.wind.adopt()
        if not self.history.exists():
            state.take_in(
                {feed: self._tables[feed] for feed in (*WEATHER_TABLES, *BID_TABLES)},
                settings,
            )
        # An interrupted merge doesn't record which units had new bids, so recheck all units in that case.
        bid_units = (
            [self._tables["units"]]
            if reference_data.lags_behind_bids()
            else [loads[feed] for feed in BID_TABLES if feed in loads]
        )
        readings, wind = state.take_in(loads, settings)
        is_up_to_date = (
            not bid_units and self._standing_checked_for == self.history.properties
        )
        changes = (
            reference_data.unchanged()
            if is_up_to_date
            else reference_data.review(Fleet(self._tables, settings), bid_units)
        )

        reading_months = _distinct_months(readings).join(
            changes.candidates, "gen_id", "left_semi"
        )
        wind_months = join_dimension(
            _distinct_months(wind, *SOURCE_KEY), changes.candidates, SOURCE_KEY
        ).select(*READING_KEYS)
        month_dfs = [reading_months, wind_months, *forced_months]
        if changes.remapped is not None:
            month_dfs.append(
                _distinct_months(state.readings.read_keys(changes.remapped))
            )
        if changes.days is not None:
            month_dfs.append(_distinct_months(changes.days.toDF(*READING_KEYS)))

        stale_months = self._clean(
            materialize(reduce(DataFrame.union, month_dfs).distinct(), "months"),
            changes,
        )
        reference_data.commit(changes)
        self._standing_checked_for = self.history.properties
        return stale_months, changes

    def _open(self, run_time: datetime) -> Settings:
        """Open the state referenced by the latest history commit and return the settings to use for the merge."""
        commit = self.history.last_commit()
        settings = replace(self._settings, run_time=run_time)
        folder = self.history.folder.path
        if not commit.number:
            return settings
        if "state" not in commit.properties:
            raise ValueError(
                f"{folder} was written by another kind of job; rebuild it as refreshable"
            )
        if commit.properties["kept_rows"] != _describe_row_filters(settings):
            raise ValueError(
                f"{folder} holds only rows {commit.properties['kept_rows']}; rebuild it"
            )
        if commit.properties["state"] != self._state.name:
            self._state = RefreshState(self.history, commit.properties["state"])
        return replace(
            settings,
            run_time=max(
                settings.run_time, datetime.fromisoformat(commit.properties["run_time"])
            ),
        )

    def _clean(
        self, changed_months: DataFrame, changes: ReferenceDataChanges
    ) -> DataFrame:
        """Recompute the changed months and the months that depend on them, and return their union."""
        candidates = materialize(
            changes.candidates.join(changed_months, "gen_id", "left_semi"), "candidates"
        )
        pairs = self._pair(changed_months, candidates, changes)
        old_tails = self._state.tails.read_keys(changed_months)
        new_tails = _last_pairs_per_month(history.last_pairs_per_day(pairs))
        tails = materialize(
            _filter_by_months(old_tails, changed_months, "left_anti").unionByName(
                new_tails
            ),
            "tails",
        )

        dependent_months = _distinct_months(
            _cross_month_context(tails, candidates).subtract(
                _cross_month_context(old_tails, candidates)
            )
        )
        dependent_months = materialize(
            dependent_months.subtract(changed_months), "months"
        )
        if not dependent_months.isEmpty():
            pairs = pairs.unionByName(self._pair(dependent_months, candidates, changes))
        stale_months = changed_months.union(dependent_months)

        context = to_singleton_days(
            _filter_by_months(tails, stale_months, "left_anti"), ["ws", "gen_mw"]
        )
        days = pairs.withColumn("stale", F.lit(True)).unionByName(
            context, allowMissingColumns=True
        )
        flagged_df = history.verdicts_from_paired_days(days, candidates)
        self.history.replace_groups(flagged_df.filter("kept AND stale"), stale_months)
        self._state.tails.replace_groups(
            _filter_by_months(tails, changed_months), changed_months
        )
        return stale_months

    def _pair(
        self, months: DataFrame, candidates: DataFrame, changes: ReferenceDataChanges
    ) -> DataFrame:
        """Materialize the paired days of the given generator-months, reading only their wind sources' buckets."""
        state = self._state
        source_months = _distinct_months(months.join(candidates, "gen_id"), "source_id")
        reads = [
            partial(state.readings.read_groups, months),
            partial(state.wind.partitions_of, source_months),
            partial(state.standing.exclusions_in, changes, months),
        ]
        readings, partitions, exclusions = run_concurrently(self.spark, reads)

        def join_with_wind(
            output: DataFrame, mappings: DataFrame, wind: DataFrame
        ) -> DataFrame:
            chunks = pack_day_chunks(
                filter_pairable(output, mappings), ["gen_id"], OUTPUT_MEASURE
            )
            return history.pair_days_with_wind(
                chunks,
                mappings,
                prefilter_facts(wind, mappings, SOURCE_KEY),
                exclusions,
                carry=history.MAPPING_ATTRIBUTES,
            )

        with state.wind.in_place(partitions) as wind:
            wind_days = collect_day_chunks(
                wind.filter(is_whole_second(F.col("datetime"))),
                SOURCE_KEY,
                SPEED_MEASURE,
            )
            return materialize(
                history.pair_with_stored_wind(
                    readings, candidates, wind_days, join_with_wind, "day"
                ),
                "pairs",
            )


def mark_refreshed(after: DataFrame, before: DataFrame) -> DataFrame:
    """Add a `refreshed` flag to `after`, true for rows that are new or changed compared with `before`."""
    values = F.struct("ws", "gen_mw", "capacity")
    joined_df = align_series(
        after,
        before.select(*READING_KEYS, values.alias("before")),
        READING_KEYS,
        "left",
    )
    return joined_df.withColumn("refreshed", ~values.eqNullSafe(F.col("before"))).drop(
        "before"
    )


def _describe_row_filters(settings: Settings) -> str:
    return f"from {settings.history_start} and forecasts within {settings.forecast_horizon}"


def _distinct_months(rows: DataFrame, *keys: str) -> DataFrame:
    """Return the distinct combinations of `keys` (default `gen_id`) and month start date."""
    return rows.select(
        *keys or ["gen_id"], F.trunc(gmt_date("datetime"), "month").alias("datetime")
    ).distinct()


def _filter_by_months(
    rows: DataFrame, months: DataFrame, how: str = "left_semi"
) -> DataFrame:
    return in_groups(rows, months, "gen_id", month_number("datetime"), how)


def _last_pairs_per_month(pairs: DataFrame) -> DataFrame:
    pairs_with_month = pairs.withColumn("month", month_number("datetime"))
    return keep_last(pairs_with_month, [*CANDIDATE_KEYS, "month"], ["datetime"]).drop(
        "month"
    )


def _cross_month_context(tails: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return each month's cross-month inputs: whether its source is selected and, if so, the previous reading."""
    best_mappings = history.select_best_mappings(tails, candidates).withColumn(
        "chosen", F.lit(True)
    )
    previous_reading = F.lag(F.struct("gen_mw")).over(
        Window.partitionBy(*CANDIDATE_KEYS).orderBy("datetime")
    )
    return tails.join(best_mappings, list(CANDIDATE_KEYS), "left").select(
        *CANDIDATE_KEYS,
        "datetime",
        "chosen",
        F.when(F.col("chosen"), previous_reading).alias("before"),
    )

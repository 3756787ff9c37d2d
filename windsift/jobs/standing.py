"""Incrementally maintain, per farm and unit, the reference data: all history inputs other than readings and wind.

The *registry* consists of the generators, weather maps, unit registrations and calendar. It is small, so change
detection diffs it in full against a stored digest of the previous version. The bid tables are large, so bids are
read only for the units that may be affected.
"""

from collections.abc import Callable, Sequence
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windsift.functions.times import month_number
from windsift.operators.joins import semi_join
from windsift.plans import settlement
from windsift.plans.fleet import Fleet
from windsift.session import run_concurrently
from windsift.sources.schemas import SCHEMAS
from windsift.storage.bucketed import BucketedTable, in_groups
from windsift.storage.scratch import materialize

BID_TABLES = ("acceptances", "constraint_bids")
# Change reasons, in order: the farm opened, closed or changed capacity or weather mapping; its name, its unit's
# registrations or their rules changed; the calendar changed on days its unit has bids; or its unit has new bids.
FARM = "farm"
UNIT = "unit"
CALENDAR = "calendar"
NEW_BIDS = "bids"

_CANDIDATES_SCHEMA = (
    "gen_id bigint, source_id bigint, observed boolean, frcstr_id bigint, loc_id bigint, station_id bigint, "
    "capacity double"
)
_TERMS_SCHEMA = "gen_id bigint, gen_name string, terms bigint"
_EXCLUSIONS_SCHEMA = "gen_id bigint, day date, curtailed array<timestamp_ntz>, constrained array<timestamp_ntz>"


class ReferenceDataChanges(NamedTuple):
    """Changes to the reference data since it was last committed.

    Attributes:
        candidates: the current weather mappings of all active generators.
        reasons: one row per affected `gen_id` and `reason`; None if change detection was skipped.
        remapped: the generators whose candidates changed, if any.
        days, exclusions: if any unit was rechecked, the generator-days whose exclusions changed, and the new values.
        commits: the writes that persist the changes, as sequential steps whose actions may run concurrently.
    """

    candidates: DataFrame
    reasons: DataFrame | None = None
    remapped: DataFrame | None = None
    days: DataFrame | None = None
    exclusions: DataFrame | None = None
    commits: Sequence[Sequence[Callable[[], None]]] = ()


class ReferenceData:
    """The stored reference data used to clean the histories. `table` is a factory that opens each of its tables.

    Attributes:
        bids: all bids ingested so far, bucketed by unit.
        candidates, exclusions: the active generators' weather mappings, and their curtailed and constrained times.
        terms, calendar: the unit fingerprints and calendar that, with the bids, the exclusions were computed from.
    """

    def __init__(self, table: Callable[..., BucketedTable]) -> None:
        self.bids = {
            feed: table(feed, SCHEMAS[feed], "bmu_id", "sett_date")
            for feed in BID_TABLES
        }
        self.candidates = table("candidates", _CANDIDATES_SCHEMA, "gen_id")
        self.exclusions = table("exclusions", _EXCLUSIONS_SCHEMA, "gen_id", "day")
        self.terms = table("terms", _TERMS_SCHEMA, "gen_id")
        self.calendar = table("calendar", SCHEMAS["settlement_calendar"], "sett_date")
        self.spark = self.terms.spark

    def seed(self, fleet: Fleet) -> None:
        """Write the initial reference data for a rebuild. Its bids must already be ingested."""
        self.exclusions.properties = self._bid_versions()
        builders = {
            self.candidates: lambda: fleet.candidates,
            self.exclusions: lambda: _sort_exclusion_arrays(fleet.excluded_days),
            self.terms: lambda: _generator_terms(fleet),
            self.calendar: lambda: fleet.tables["settlement_calendar"],
        }
        run_concurrently(
            self.spark,
            [
                lambda table=table: table.replace(builders[table]())
                for table in builders
            ],
        )

    def lags_behind_bids(self) -> bool:
        """Return whether the exclusions are stale relative to the ingested bids, e.g. after an interrupted merge."""
        return self.exclusions.last_commit().properties != self._bid_versions()

    def unchanged(self) -> ReferenceDataChanges:
        """Return an empty change set for a merge that can skip change detection."""
        return ReferenceDataChanges(self.candidates.read())

    def review(
        self, fleet: Fleet, bid_units: Sequence[DataFrame]
    ) -> ReferenceDataChanges:
        """Diff against the registry of `fleet`, and recheck the units whose `bmu_id` appears in any of `bid_units`."""
        tasks = [
            lambda: fleet.candidates,
            partial(_generator_terms, fleet),
            partial(self._units_in_moved_periods, fleet),
        ]
        candidates, fingerprints, rescheduled_units = run_concurrently(
            self.spark, tasks
        )

        def farms_for_units(units: DataFrame) -> DataFrame:
            return semi_join(
                fingerprints,
                units.selectExpr("bmu_id AS gen_name").distinct(),
                ["gen_name"],
                ["gen_id"],
            )

        diffs = [
            (FARM, _symmetric_difference(self.candidates.read(), candidates)),
            (UNIT, _symmetric_difference(self.terms.read(), fingerprints)),
        ]
        diffs += [(CALENDAR, farms_for_units(units)) for units in rescheduled_units] + [
            (NEW_BIDS, farms_for_units(units)) for units in bid_units
        ]
        reason_dfs = [
            df.select("gen_id", F.lit(reason).alias("reason")) for reason, df in diffs
        ]
        reasons = materialize(reduce(DataFrame.union, reason_dfs).distinct(), "reasons")
        distinct_reasons = {
            reason for (reason,) in reasons.select("reason").distinct().collect()
        }

        def affected_farms(*reason_codes: str) -> DataFrame:
            return reasons.filter(F.col("reason").isin(*reason_codes)).select("gen_id")

        def make_overwrite(
            table: BucketedTable, df: DataFrame, reason_code: str
        ) -> partial:
            return partial(
                table.replace_groups,
                df.join(affected_farms(reason_code), "gen_id", "left_semi"),
                affected_farms(reason_code),
            )

        # Commit the fingerprints and calendar last, so that retrying an interrupted merge detects the same changes.
        changes = ReferenceDataChanges(candidates, reasons)
        first_writes = []
        last_writes = []
        if FARM in distinct_reasons:
            changes = changes._replace(remapped=affected_farms(FARM))
            first_writes.append(make_overwrite(self.candidates, candidates, FARM))
        if bid_units or distinct_reasons - {FARM}:
            days, exclusions = self._changed_exclusions(
                fleet, fingerprints, affected_farms(UNIT, CALENDAR, NEW_BIDS)
            )
            changes, self.exclusions.properties = (
                changes._replace(days=days, exclusions=exclusions),
                self._bid_versions(),
            )
            first_writes.append(
                partial(self.exclusions.replace_groups, exclusions, days, F.col("day"))
            )
        if UNIT in distinct_reasons:
            last_writes.append(make_overwrite(self.terms, fingerprints, UNIT))
        if rescheduled_units:
            last_writes.append(
                partial(self.calendar.replace, fleet.tables["settlement_calendar"])
            )
        return changes._replace(commits=[first_writes, last_writes])

    def exclusions_in(
        self, changes: ReferenceDataChanges, months: DataFrame
    ) -> DataFrame:
        """Return the exclusions with `changes` applied, for the months given as (generator, date) rows."""
        months = months.toDF("gen_id", "day")
        stored_df = self.exclusions.read_groups(months)
        if changes.days is None:
            return stored_df
        unchanged_df = in_groups(
            stored_df, changes.days, "gen_id", F.col("day"), "left_anti"
        )
        return unchanged_df.unionByName(
            in_groups(changes.exclusions, months, "gen_id", month_number("day"))
        )

    def commit(self, changes: ReferenceDataChanges) -> None:
        """Persist the changes. Call this only after the histories reflect them."""
        for step in changes.commits:
            run_concurrently(self.spark, step)

    def _changed_exclusions(
        self, fleet: Fleet, fingerprints: DataFrame, farms: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Return the days whose exclusions changed for the given farms, and the new exclusions.

        Bids are read for all months, because a unit's first curtailment makes its earlier constraints apply too.
        """
        generators = fingerprints.join(farms, "gen_id", "left_semi")
        units = generators.select(F.col("gen_name").alias("bmu_id")).dropna()
        reads = [partial(table.read_keys, units) for table in self.bids.values()]
        *bids, stored_df = run_concurrently(
            self.spark, [*reads, partial(self.exclusions.read_keys, farms)]
        )
        current_df = settlement.excluded_days(
            generators,
            fleet.tables.replace(**dict(zip(BID_TABLES, bids))),
            fleet.settings,
        )
        current_df = _sort_exclusion_arrays(current_df)
        changed_days = materialize(
            _symmetric_difference(stored_df, current_df)
            .select("gen_id", "day")
            .distinct(),
            "days",
        )
        return changed_days, current_df.join(
            changed_days, changed_days.columns, "left_semi"
        )

    def _units_in_moved_periods(self, fleet: Fleet) -> list[DataFrame]:
        """Return each feed's bids on days where the calendar changed, or an empty list if it is unchanged."""
        changed_days = _symmetric_difference(
            self.calendar.read(), fleet.tables["settlement_calendar"]
        ).select("sett_date")
        min_date, max_date = changed_days.agg(
            F.min("sett_date"), F.max("sett_date")
        ).first()
        if min_date is None:
            return []
        # Calendar changes usually append dates with no bids yet, so Parquet statistics let the range filter skip data.
        in_range, changed_days = F.col("sett_date").between(
            min_date, max_date
        ), materialize(changed_days.distinct(), "days")
        return [
            semi_join(
                table.read().filter(in_range), changed_days, ["sett_date"], ["bmu_id"]
            )
            for table in self.bids.values()
        ]

    def _bid_versions(self) -> dict[str, int]:
        return {feed: table.last_commit().number for feed, table in self.bids.items()}


def _generator_terms(fleet: Fleet) -> DataFrame:
    """Materialize each active generator with its unit's fingerprint from `compute_unit_fingerprints`."""
    fingerprints = settlement.compute_unit_fingerprints(
        fleet.tables["units"], fleet.settings
    ).withColumnRenamed("bmu_id", "gen_name")
    return materialize(
        fleet.open_generators.join(fingerprints, "gen_name", "left").select(
            "gen_id", "gen_name", "terms"
        )
    )


def _sort_exclusion_arrays(excluded_days: DataFrame) -> DataFrame:
    sorted_columns = {
        reason: F.sort_array(reason) for reason in settlement.EXCLUSION_REASONS
    }
    return materialize(excluded_days.withColumns(sorted_columns), "exclusions")


def _symmetric_difference(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the rows present in exactly one of two DataFrames. Neither input may contain duplicates."""
    return left.unionByName(right).groupBy(left.columns).count().filter("count = 1")

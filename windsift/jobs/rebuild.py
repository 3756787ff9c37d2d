"""Rebuild the clean histories from the full source data."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windsift.jobs.fetch import fetch_needed, fetch_usable
from windsift.jobs.refresh import HistoryRefresher, RefreshState, is_refreshable
from windsift.plans.fleet import Fleet
from windsift.plans.reports import run_report
from windsift.settings import Settings
from windsift.sources.tables import Tables
from windsift.storage.counts import SavedCounts
from windsift.storage.scratch import materialize, scratch_scope
from windsift.storage.series import SeriesStore, open_history_store
from windsift.storage.snapshots import Snapshots, label_of
from windsift.storage.table import AuditFn, StoredTable

REPORT_SCHEMA = "gen_id bigint, status string, n_rows bigint"

Generators = DataFrame | Iterable[int]


def stored_report(store: SeriesStore) -> StoredTable:
    """Return a history store's run report table, as written by the last full rebuild that used `with_report`."""
    return StoredTable(store.spark, f"{store.folder.path}/report", REPORT_SCHEMA)


def rebuild(
    tables: Tables,
    output_path: str,
    settings: Settings,
    audit: AuditFn | None = None,
    with_report: bool = False,
    refreshable: bool = False,
) -> SeriesStore:
    """Overwrite the histories in `output_path` with those of every generator that is active at the run time.

    An unreadable table fails the job. A generator without usable data just produces no rows, and
    `with_report` records the reason in `stored_report`. `audit` can inspect the new histories and raise to
    abort the commit. Filters are pushed down to database sources, so only the required rows are fetched.

    `refreshable` also writes the state that `HistoryRefresher` needs for incremental updates. Once a store is
    refreshable it stays refreshable, and later merges build on the latest rebuild.
    """
    store = open_history_store(tables.spark, output_path)
    with scratch_scope(tables.spark):
        fleet = _rebuild_all(tables, store, settings, audit, refreshable)
        if with_report:
            stored_report(store).replace(run_report(fleet))
    return store


def rebuild_generators(
    tables: Tables, output_path: str, settings: Settings, gen_ids: Generators
) -> SeriesStore:
    """Rebuild only the selected generators, given as a list of IDs or a DataFrame with a `gen_id` column.

    For a refreshable store this delegates to `HistoryRefresher.reload`, so that later merges don't revert it.
    """
    store = open_history_store(tables.spark, output_path)
    with scratch_scope(tables.spark):
        _rebuild_selected(tables, store, settings, gen_ids)
    return store


def rebuild_and_reconcile(
    tables: Tables,
    output_path: str,
    settings: Settings,
    gen_ids: Generators | None = None,
) -> DataFrame:
    """Rebuild all or selected generators, and reconcile each active one's source readings with its stored rows.

    The result has the run report's `status`, the number of usable readings fetched (`n_readings`), and the
    `n_rows`, `last_datetime`, `sum_ws` and `sum_mw` of the stored history.
    """
    store = open_history_store(tables.spark, output_path)
    if gen_ids is None:
        fleet = _rebuild_all(tables, store, settings)
    else:
        fleet = _rebuild_selected(tables, store, settings, gen_ids)
    source_counts = fleet.metered_output.groupBy("gen_id").agg(
        F.count("*").alias("n_readings")
    )
    stored_stats = (
        store.read_keys(fleet.open_generators)
        .groupBy("gen_id")
        .agg(
            F.count("*").alias("n_rows"),
            F.max("datetime").alias("last_datetime"),
            F.sum("ws").alias("sum_ws"),
            F.sum("gen_mw").alias("sum_mw"),
        )
    )
    reconciliation = (
        run_report(fleet)
        .drop("n_rows")
        .join(source_counts, "gen_id", "left")
        .join(stored_stats, "gen_id", "left")
    )
    return reconciliation.fillna(0, ["n_readings", "n_rows"])


def publish(
    tables: Tables,
    root: str,
    settings: Settings,
    audit: AuditFn | None = None,
    with_report: bool = False,
) -> Snapshots:
    """Rebuild the histories into the snapshot for the run date, leaving other dates' snapshots unchanged.

    Readers see the previous snapshot until this one is complete and has passed `audit`, if given.
    """
    snapshots = Snapshots(tables.spark, root)
    store = rebuild(
        tables,
        snapshots.path_of(label_of(settings.run_time.date())),
        settings,
        audit,
        with_report,
    )
    SavedCounts(store).save()
    return snapshots


def _rebuild_all(
    tables: Tables,
    store: SeriesStore,
    settings: Settings,
    audit: AuditFn | None = None,
    refreshable: bool = False,
) -> Fleet:
    if refreshable or is_refreshable(store):
        # Seed the state with rows for all keys, since a future mapping may reference rows that are unused today.
        fleet = Fleet(fetch_usable(tables, settings), settings)
        state = RefreshState(store)
        state.seed(fleet)
        store.properties = state.properties(settings)
    else:
        fleet = Fleet(fetch_needed(tables, settings), settings)
    store.replace(fleet.history, audit=audit)
    return fleet


def _rebuild_selected(
    tables: Tables, store: SeriesStore, settings: Settings, gen_ids: Generators
) -> Fleet:
    if isinstance(gen_ids, DataFrame):
        selected_ids = keys_df = materialize(
            gen_ids.select("gen_id").distinct(), "chosen"
        )
    else:
        selected_ids = list(gen_ids)
        keys_df = tables.spark.range(1).select(
            F.explode(F.lit(selected_ids).cast("array<bigint>")).alias("gen_id")
        )
    fleet = Fleet(fetch_needed(tables, settings, selected_ids), settings).only(
        selected_ids
    )
    if is_refreshable(store):
        HistoryRefresher(tables, store.folder.path, settings).reload(fleet)
    else:
        store.replace_keys(fleet.history, keys_df)
        SavedCounts(store).follow(keys_df)
    return fleet
